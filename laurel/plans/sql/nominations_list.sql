WITH ids AS (
    SELECT l.nomination_id, list(DISTINCT l.entity_id ORDER BY l.entity_id) AS entity_ids
    FROM nomination_entity l JOIN entity en ON en.entity_id = l.entity_id
    GROUP BY l.nomination_id
)
SELECT n.nomination_id, n.category_edition_id, ce.label, ids.entity_ids,
       f.film_id AS work_id, f.title,
       CASE WHEN n.name = 'nan' THEN NULL ELSE n.name END AS display_name,
       coalesce(n.won = '1.0', false) AS won
FROM nomination n
JOIN film f ON f.film_id = n.film_id
JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
JOIN ids ON ids.nomination_id = n.nomination_id
