SELECT id, id_machine, state, row_number() OVER (ORDER BY state NULLS LAST, id) AS sort_position
FROM register
