WITH ce AS (
    SELECT ce.* FROM category_edition ce
    JOIN edition e ON e.edition_id = ce.edition_id
    JOIN category c ON c.category_id = ce.category_id
)
SELECT c.category_id, c.canonical, c.class,
       list(DISTINCT ce.label ORDER BY ce.label) AS labels,
       min(ce.edition_id) AS first_edition,
       (SELECT e.year FROM edition e WHERE e.edition_id = min(ce.edition_id)) AS first_year
FROM category c JOIN ce ON ce.category_id = c.category_id
GROUP BY c.category_id, c.canonical, c.class
