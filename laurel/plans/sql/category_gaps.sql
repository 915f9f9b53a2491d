WITH s AS (
    SELECT category_id, min(edition_id) AS first_edition, max(edition_id) AS last_edition
    FROM category_edition WHERE edition_id IS NOT NULL GROUP BY category_id
),
m AS (
    SELECT s.category_id, CAST(e AS INTEGER) AS e
    FROM s, range(s.first_edition + 1, s.last_edition) t(e)
    WHERE NOT EXISTS (SELECT 1 FROM category_edition ce
                      WHERE ce.category_id IS NOT DISTINCT FROM s.category_id AND ce.edition_id = e)
)
SELECT s.category_id, s.first_edition, s.last_edition, list(m.e ORDER BY m.e) AS missing_editions
FROM s JOIN m ON m.category_id IS NOT DISTINCT FROM s.category_id
GROUP BY s.category_id, s.first_edition, s.last_edition
