WITH l AS (
    SELECT title, film_id, length(title) AS len,
           row_number() OVER (ORDER BY length(title) DESC, film_id) AS rn FROM film
),
s AS (
    SELECT title, film_id, length(title) AS len,
           row_number() OVER (ORDER BY length(title), film_id) AS rn FROM film
)
SELECT CAST(l.rn AS INTEGER) AS rn, l.title AS long_title, l.film_id AS long_id, CAST(l.len AS INTEGER) AS long_len,
       s.title AS short_title, s.film_id AS short_id, CAST(s.len AS INTEGER) AS short_len
FROM l JOIN s ON s.rn = l.rn
WHERE l.rn <= 10
