SELECT CASE WHEN en.name = 'nan' THEN NULL ELSE en.name END AS name,
       count(*) AS nominations, count(*) FILTER (WHERE n.won = '1.0') AS wins, en.entity_id
FROM entity en
JOIN nomination_entity l ON l.entity_id = en.entity_id
JOIN nomination n ON n.nomination_id = l.nomination_id
WHERE lower(en.entity_id) LIKE 'co%'
GROUP BY en.entity_id, en.name
HAVING count(*) FILTER (WHERE n.won = '1.0') >= 1
ORDER BY nominations DESC, wins DESC, en.entity_id
LIMIT 20
