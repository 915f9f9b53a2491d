WITH w AS (
    SELECT en.entity_id, en.name, count(DISTINCT ce.category_id) AS c
    FROM entity en
    JOIN nomination_entity l ON l.entity_id = en.entity_id
    JOIN nomination n ON n.nomination_id = l.nomination_id
    JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
    WHERE n.won = '1.0' AND en.name IS NOT NULL AND en.name <> 'nan'
    GROUP BY en.entity_id, en.name
)
SELECT name, min(entity_id) AS entity_id, count(*) AS entities, sum(c)::BIGINT AS distinct_categories
FROM w GROUP BY name
ORDER BY distinct_categories DESC, name
LIMIT 20
