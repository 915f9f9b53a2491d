SELECT edition_id, year,
       CAST(edition_id AS VARCHAR) ||
       CASE WHEN edition_id % 100 IN (11, 12, 13) THEN 'TH'
            WHEN edition_id % 10 = 1 THEN 'ST'
            WHEN edition_id % 10 = 2 THEN 'ND'
            WHEN edition_id % 10 = 3 THEN 'RD'
            ELSE 'TH' END AS ordinal
FROM edition
