WITH texts AS (
    SELECT id, unnest(['id_machine', 'country', 'state', 'city']) AS field_name,
        unnest([id_machine, country, state, city]) AS value, unnest([50, 100, 100, 100]) AS longest
    FROM register
)
SELECT id, field_name, 'missing' AS violation FROM texts WHERE value IS NULL
UNION ALL SELECT id, field_name, 'too_long' FROM texts WHERE length(value) > longest
UNION ALL SELECT id, 'geometry', 'missing' FROM register WHERE lon IS NULL
UNION ALL SELECT id, 'id_machine', 'duplicate'
FROM register WHERE id_machine IS NOT NULL AND registrations > 1
