SELECT f.film_id AS work_id, f.title, count(*) AS nominations,
       count(*) FILTER (WHERE n.won = '1.0') AS wins,
       count(*) - count(*) FILTER (WHERE n.won = '1.0') AS losses,
       count(DISTINCT ce.edition_id) AS editions,
       min(ce.edition_id) AS first_edition, max(ce.edition_id) AS last_edition
FROM film f JOIN nomination n ON n.film_id = f.film_id
LEFT JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
GROUP BY f.film_id, f.title
