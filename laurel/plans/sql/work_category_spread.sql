SELECT f.film_id AS work_id, f.title, count(DISTINCT ce.category_id) AS categories,
       count(DISTINCT CASE WHEN n.won = '1.0' THEN ce.category_id END) AS categories_won
FROM film f
JOIN nomination n ON n.film_id = f.film_id
JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
WHERE ce.category_id IS NOT NULL
GROUP BY f.film_id, f.title
ORDER BY categories DESC, categories_won DESC, work_id
LIMIT 20
