WITH firsts AS (
    SELECT ceremony, arg_min(year, sheet_row) AS year, min(sheet_row) AS first_row
    FROM award_sheet GROUP BY ceremony
)
SELECT ceremony AS edition_id, year
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM firsts g WHERE g.year = f.year AND g.first_row < f.first_row)
