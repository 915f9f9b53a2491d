WITH ce AS (
    SELECT ce.category_edition_id, ce.category_id, ce.edition_id, ce.label, e.year
    FROM category_edition ce
    JOIN category c ON c.category_id = ce.category_id
    JOIN edition e ON e.edition_id = ce.edition_id
    WHERE ce.category_id = 46
),
won AS (
    SELECT n.nomination_id, n.category_edition_id, n.film_id,
           CASE WHEN n.name = 'nan' THEN NULL ELSE n.name END AS display_name
    FROM nomination n JOIN ce ON ce.category_edition_id = n.category_edition_id
    WHERE n.won = '1.0'
),
q AS (
    SELECT w.category_edition_id, w.film_id, f.title, l.entity_id,
           CASE WHEN en.name = 'nan' THEN NULL ELSE en.name END AS ename
    FROM won w
    JOIN film f ON f.film_id = w.film_id
    JOIN nomination_entity l ON l.nomination_id = w.nomination_id
    JOIN entity en ON en.entity_id = l.entity_id
),
works AS (
    SELECT category_edition_id,
           list(DISTINCT {'work_id': film_id, 'title': title} ORDER BY {'work_id': film_id, 'title': title}) AS works
    FROM q GROUP BY category_edition_id
),
ents AS (
    SELECT category_edition_id,
           list(DISTINCT {'entity_id': entity_id, 'name': ename} ORDER BY {'entity_id': entity_id, 'name': ename}) AS entities
    FROM q GROUP BY category_edition_id
),
rows AS (SELECT DISTINCT category_edition_id, display_name FROM won)
SELECT ce.category_id, ce.edition_id, ce.year, r.category_edition_id, ce.label, r.display_name,
       coalesce(en.entities, []) AS entities, coalesce(w.works, []) AS works
FROM rows r
JOIN ce ON ce.category_edition_id = r.category_edition_id
LEFT JOIN works w ON w.category_edition_id = r.category_edition_id
LEFT JOIN ents en ON en.category_edition_id = r.category_edition_id
