SELECT nomination_id, category_edition_id,
       CASE WHEN film_id = 'nan' THEN NULL ELSE film_id END AS work_id,
       CASE WHEN name = 'nan' THEN NULL ELSE name END AS display_name,
       coalesce(won = '1.0', false) AS won,
       CASE WHEN note = 'nan' THEN NULL ELSE note END AS note,
       CASE WHEN detail = 'nan' THEN NULL ELSE detail END AS detail,
       CASE WHEN citation = 'nan' THEN NULL ELSE citation END AS citation,
       coalesce(multi_film = '1.0', false) AS multi_work
FROM nomination
