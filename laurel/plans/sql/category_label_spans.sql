SELECT ce.category_id, ce.label, c.canonical, min(ce.edition_id) AS first_edition,
       max(ce.edition_id) AS last_edition, count(*) AS editions
FROM category_edition ce JOIN category c ON c.category_id = ce.category_id
GROUP BY ce.category_id, ce.label, c.canonical
