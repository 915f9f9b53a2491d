WITH n AS (
    SELECT n.nomination_id, n.film_id, n.won, ce.edition_id, ce.category_id
    FROM nomination n JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
)
SELECT n.edition_id, n.category_id, count(*) AS nominations,
       count(*) FILTER (WHERE n.won = '1.0') AS wins,
       count(DISTINCT f.film_id) AS works,
       (SELECT count(DISTINCT x.entity_id) FROM n n2
          JOIN nomination_entity x ON x.nomination_id = n2.nomination_id
          JOIN entity en ON en.entity_id = x.entity_id
        WHERE n2.edition_id IS NOT DISTINCT FROM n.edition_id
          AND n2.category_id IS NOT DISTINCT FROM n.category_id) AS entities
FROM n LEFT JOIN film f ON f.film_id = n.film_id
GROUP BY n.edition_id, n.category_id
