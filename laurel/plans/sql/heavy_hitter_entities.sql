SELECT entity_id, count(*) / (SELECT count(*) FROM nomination_entity) AS share
FROM nomination_entity GROUP BY entity_id
HAVING count(*) / (SELECT count(*) FROM nomination_entity) > 0.01
