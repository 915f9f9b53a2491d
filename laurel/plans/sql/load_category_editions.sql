WITH cats AS (
    SELECT row_number() OVER (ORDER BY min(sheet_row)) AS category_id, canonical_category, class
    FROM award_sheet GROUP BY canonical_category, class
),
t AS (
    SELECT category, class, canonical_category, ceremony, min(sheet_row) AS first_row
    FROM award_sheet GROUP BY category, class, canonical_category, ceremony
)
SELECT row_number() OVER (ORDER BY t.first_row) AS category_edition_id, t.category AS label,
       c.category_id, t.ceremony AS edition_id
FROM t JOIN cats c ON c.canonical_category = t.canonical_category AND c.class = t.class
