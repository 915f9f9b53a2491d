SELECT ce.category_edition_id, ce.edition_id, ce.label,
       count(*) FILTER (WHERE n.won = '1.0') AS winners, count(*) AS nominations
FROM category_edition ce JOIN nomination n ON n.category_edition_id = ce.category_edition_id
GROUP BY ce.category_edition_id, ce.edition_id, ce.label
HAVING count(*) FILTER (WHERE n.won = '1.0') >= 2
