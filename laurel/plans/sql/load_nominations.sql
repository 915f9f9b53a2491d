WITH cats AS (
    SELECT row_number() OVER (ORDER BY min(sheet_row)) AS category_id, canonical_category, class
    FROM award_sheet GROUP BY canonical_category, class
),
ce AS (
    SELECT row_number() OVER (ORDER BY min(sheet_row)) AS category_edition_id,
           category, class, canonical_category, ceremony
    FROM award_sheet GROUP BY category, class, canonical_category, ceremony
),
s AS (
    SELECT *, coalesce(nom_id, 'anw-' || ceremony || '-' || sheet_row) AS nomination_id,
           row_number() OVER (PARTITION BY coalesce(nom_id, 'anw-' || ceremony || '-' || sheet_row)
                              ORDER BY sheet_row) AS k
    FROM award_sheet
)
SELECT s.nomination_id, ce.category_edition_id, s.film_id AS work_id, s.name AS display_name,
       coalesce(s.winner = 1.0, false) AS won, s.note, s.detail, s.citation,
       coalesce(s.multifilm_nomination = 1.0, false) AS multi_work
FROM s LEFT JOIN ce ON ce.category = s.category AND ce.class = s.class
     AND ce.canonical_category = s.canonical_category AND ce.ceremony = s.ceremony
WHERE s.k = 1
