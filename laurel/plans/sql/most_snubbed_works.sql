SELECT f.film_id AS work_id, f.title,
       count(*) FILTER (WHERE n.won = '1.0') AS wins, count(*) AS nominations,
       count(*) - count(*) FILTER (WHERE n.won = '1.0') AS losses
FROM film f JOIN nomination n ON n.film_id = f.film_id
GROUP BY f.film_id, f.title
ORDER BY losses DESC, nominations DESC, work_id
LIMIT 50
