WITH named AS (
    SELECT l.nomination_id, string_agg(en.name, ', ' ORDER BY en.entity_id) AS names
    FROM nomination_entity l JOIN entity en ON en.entity_id = l.entity_id
    WHERE en.name IS NOT NULL AND en.name <> 'nan'
    GROUP BY l.nomination_id
)
SELECT n.nomination_id,
       CASE WHEN n.won = '1.0' THEN 'won' ELSE 'lost' END AS status,
       named.names,
       coalesce(named.names, CASE WHEN n.name = 'nan' THEN NULL ELSE n.name END, '-') AS display,
       CASE WHEN named.names IS NOT NULL AND f.title IS NOT NULL THEN named.names || ' (' || f.title || ')'
            WHEN named.names IS NOT NULL THEN named.names
            ELSE f.title END AS label
FROM nomination n
LEFT JOIN film f ON f.film_id = n.film_id
LEFT JOIN named ON named.nomination_id = n.nomination_id
