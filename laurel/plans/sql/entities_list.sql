SELECT entity_id,
       CASE WHEN name = 'nan' THEN NULL ELSE name END AS name,
       CASE WHEN name = 'nan' OR name IS NULL THEN NULL ELSE string_split(name, ',') END AS names
FROM entity
