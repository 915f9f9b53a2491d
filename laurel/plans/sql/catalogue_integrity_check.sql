SELECT 'nomination' AS source_table, 'category_edition_id' AS source_column,
       CAST(n.category_edition_id AS VARCHAR) AS missing_value, count(*) AS row_count
FROM nomination n WHERE n.category_edition_id IS NOT NULL
  AND n.category_edition_id NOT IN (SELECT category_edition_id FROM category_edition WHERE category_edition_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'nomination', 'film_id', n.film_id, count(*) FROM nomination n
WHERE n.film_id IS NOT NULL AND n.film_id <> 'nan'
  AND n.film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'nomination_entity', 'entity_id', l.entity_id, count(*) FROM nomination_entity l
WHERE l.entity_id IS NOT NULL AND l.entity_id <> 'nan'
  AND l.entity_id NOT IN (SELECT entity_id FROM entity WHERE entity_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'nomination_entity', 'nomination_id', l.nomination_id, count(*) FROM nomination_entity l
WHERE l.nomination_id IS NOT NULL AND l.nomination_id <> 'nan'
  AND l.nomination_id NOT IN (SELECT nomination_id FROM nomination WHERE nomination_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'category_edition', 'category_id', CAST(ce.category_id AS VARCHAR), count(*) FROM category_edition ce
WHERE ce.category_id IS NOT NULL AND ce.category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'category_edition', 'edition_id', CAST(ce.edition_id AS VARCHAR), count(*) FROM category_edition ce
WHERE ce.edition_id IS NOT NULL AND ce.edition_id NOT IN (SELECT edition_id FROM edition WHERE edition_id IS NOT NULL)
GROUP BY 3
