WITH w AS (
    SELECT en.entity_id, CASE WHEN en.name = 'nan' THEN NULL ELSE en.name END AS name,
           count(DISTINCT ce.category_id) AS distinct_categories
    FROM entity en
    JOIN nomination_entity l ON l.entity_id = en.entity_id
    JOIN nomination n ON n.nomination_id = l.nomination_id
    JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
    WHERE n.won = '1.0'
    GROUP BY en.entity_id, en.name
)
SELECT name, entity_id, distinct_categories FROM w
ORDER BY distinct_categories DESC, name ASC NULLS LAST, entity_id
LIMIT 20
