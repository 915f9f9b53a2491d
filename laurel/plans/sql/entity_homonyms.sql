SELECT trim(name, ' ') AS name, count(*) AS ids, list(entity_id ORDER BY entity_id) AS entity_ids
FROM entity WHERE name IS NOT NULL AND name <> 'nan'
GROUP BY trim(name, ' ')
HAVING count(*) >= 2
