SELECT c.canonical, ce.label, ce.category_edition_id, ce.edition_id,
       CAST(ce.edition_id AS VARCHAR) ||
       CASE WHEN ce.edition_id % 100 IN (11, 12, 13) THEN 'TH'
            WHEN ce.edition_id % 10 = 1 THEN 'ST'
            WHEN ce.edition_id % 10 = 2 THEN 'ND'
            WHEN ce.edition_id % 10 = 3 THEN 'RD'
            ELSE 'TH' END AS ordinal,
       ce.category_id
FROM category_edition ce
JOIN category c ON c.category_id = ce.category_id
JOIN edition e ON e.edition_id = ce.edition_id
