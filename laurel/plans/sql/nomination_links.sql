SELECT nomination_id, entity_id FROM nomination_entity
