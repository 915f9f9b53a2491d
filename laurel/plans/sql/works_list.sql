WITH per AS (
    SELECT n.film_id, count(*) AS nominations, min(ce.edition_id) AS first_edition
    FROM nomination n LEFT JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
    GROUP BY n.film_id
)
SELECT f.film_id AS work_id, f.title, p.first_edition, e.year, p.nominations
FROM film f JOIN per p ON p.film_id = f.film_id
LEFT JOIN edition e ON e.edition_id = p.first_edition
