SELECT id, object_id, id IS NOT DISTINCT FROM object_id AS consistent FROM register
