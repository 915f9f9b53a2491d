SELECT e.edition_id, e.year,
       (SELECT count(*) FROM category_edition ce WHERE ce.edition_id = e.edition_id) AS categories,
       count(*) AS nominations
FROM edition e
JOIN category_edition ce ON ce.edition_id = e.edition_id
JOIN nomination n ON n.category_edition_id = ce.category_edition_id
GROUP BY e.edition_id, e.year
