WITH incoming AS (
    SELECT id,
        max(as_text) FILTER (field_name = 'id_machine') AS id_machine,
        max(as_text) FILTER (field_name = 'state') AS state,
        max(as_text) FILTER (field_name = 'city') AS city,
        max(as_text) FILTER (field_name = 'serviced') AS serviced
    FROM newest_export
    GROUP BY id
),
merged AS (
    SELECT *, CASE
        WHEN id NOT IN (SELECT id FROM devices) THEN 'inserted'
        WHEN id IN (SELECT id FROM export_differences) THEN 'updated'
        ELSE 'unchanged'
    END AS action
    FROM incoming
    UNION ALL
    SELECT id, id_machine, state, city, serviced, 'kept' FROM register ANTI JOIN incoming USING (id)
)
SELECT id, action,
    coalesce(created_on AT TIME ZONE 'UTC', TIMESTAMP '2021-09-01 00:10:00') AS created_on,
    id_machine, state, city, serviced
FROM merged LEFT JOIN devices USING (id)
