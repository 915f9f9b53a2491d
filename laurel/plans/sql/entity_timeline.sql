SELECT en.entity_id, ce.edition_id, count(*) AS nominations, count(*) FILTER (WHERE n.won = '1.0') AS wins
FROM entity en
JOIN nomination_entity x ON x.entity_id = en.entity_id
JOIN nomination n ON n.nomination_id = x.nomination_id
LEFT JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
GROUP BY en.entity_id, ce.edition_id
