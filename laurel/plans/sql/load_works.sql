SELECT film_id AS work_id, arg_min(film, sheet_row) AS title
FROM award_sheet WHERE film IS NOT NULL AND film_id IS NOT NULL
GROUP BY film_id
