SELECT en.entity_id, CASE WHEN en.name = 'nan' THEN NULL ELSE en.name END AS name,
       count(*) AS nominations
FROM entity en
JOIN nomination_entity l ON l.entity_id = en.entity_id
JOIN nomination n ON n.nomination_id = l.nomination_id
GROUP BY en.entity_id, en.name
HAVING count(*) FILTER (WHERE n.won = '1.0') = 0
ORDER BY nominations DESC, en.entity_id
LIMIT 50
