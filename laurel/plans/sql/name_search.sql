SELECT en.name, en.entity_id, n.nomination_id, e.edition_id,
       CAST(e.edition_id AS VARCHAR) ||
       CASE WHEN e.edition_id % 100 IN (11, 12, 13) THEN 'TH'
            WHEN e.edition_id % 10 = 1 THEN 'ST'
            WHEN e.edition_id % 10 = 2 THEN 'ND'
            WHEN e.edition_id % 10 = 3 THEN 'RD'
            ELSE 'TH' END AS ordinal
FROM entity en
JOIN nomination_entity l ON l.entity_id = en.entity_id
JOIN nomination n ON n.nomination_id = l.nomination_id
JOIN category_edition ce ON ce.category_edition_id = n.category_edition_id
JOIN edition e ON e.edition_id = ce.edition_id
WHERE contains(lower(en.name), lower('Smith')) AND e.edition_id BETWEEN 20 AND 35
