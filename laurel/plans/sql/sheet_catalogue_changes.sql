WITH s AS (
    SELECT *, coalesce(nom_id, 'anw-' || ceremony || '-' || sheet_row) AS nomination_id,
           row_number() OVER (PARTITION BY coalesce(nom_id, 'anw-' || ceremony || '-' || sheet_row)
                              ORDER BY sheet_row) AS k
    FROM award_sheet
),
i AS (
    SELECT nomination_id, film_id AS work_id, name AS display_name, coalesce(winner = 1.0, false) AS won,
           note, detail, citation, coalesce(multifilm_nomination = 1.0, false) AS multi_work
    FROM s WHERE k = 1
),
st AS (
    SELECT nomination_id,
           CASE WHEN film_id = 'nan' THEN NULL ELSE film_id END AS work_id,
           CASE WHEN name = 'nan' THEN NULL ELSE name END AS display_name,
           coalesce(won = '1.0', false) AS won,
           CASE WHEN note = 'nan' THEN NULL ELSE note END AS note,
           CASE WHEN detail = 'nan' THEN NULL ELSE detail END AS detail,
           CASE WHEN citation = 'nan' THEN NULL ELSE citation END AS citation,
           coalesce(multi_film = '1.0', false) AS multi_work
    FROM nomination
)
SELECT i.nomination_id,
       CASE WHEN st.nomination_id IS NULL THEN 'new'
            WHEN i.work_id IS NOT DISTINCT FROM st.work_id AND i.display_name IS NOT DISTINCT FROM st.display_name
             AND i.won IS NOT DISTINCT FROM st.won AND i.note IS NOT DISTINCT FROM st.note
             AND i.detail IS NOT DISTINCT FROM st.detail AND i.citation IS NOT DISTINCT FROM st.citation
             AND i.multi_work IS NOT DISTINCT FROM st.multi_work THEN 'unchanged'
            ELSE 'changed' END AS change
FROM i LEFT JOIN st ON st.nomination_id = i.nomination_id
