WITH per AS (
    SELECT n.film_id, count(*) AS nominations, min(ce.edition_id) AS first_edition
    FROM nomination n LEFT JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
    GROUP BY n.film_id
),
t AS (
    SELECT f.title, min(f.film_id) AS work_id, count(*) AS works,
           min(p.first_edition) AS first_edition, sum(p.nominations)::BIGINT AS nominations
    FROM film f JOIN per p ON p.film_id = f.film_id
    GROUP BY f.title
)
SELECT t.title, t.work_id, t.works, t.first_edition, e.year, t.nominations
FROM t LEFT JOIN edition e ON e.edition_id = t.first_edition
