-- The stored documents that survive an export and import, and the new store's current readings.
WITH copied AS (
    SELECT source, min(id) AS id FROM fields
    WHERE field_name = '_id' AND kind = 'string'
    GROUP BY source, as_text
),
fates AS (
    SELECT 'stored ' || id AS id, created_on, id_machine,
        if(source IS NULL, 'rejected', 'moved') AS fate
    FROM readings LEFT JOIN (FROM copied WHERE source = 'device_metrics') USING (id)
    UNION ALL
    SELECT 'fed ' || reading_no, received_at, id_machine,
        if(received_at < TIMESTAMP '2021-09-01 00:20:00', 'moved', 'loaded')
    FROM first_deliveries
),
subjects AS (
    FROM fates
    WHERE fate <> 'rejected' AND created_on >= TIMESTAMP '2021-09-01 00:29:50'
        AND id_machine IS NOT NULL
    QUALIFY created_on = max(created_on) OVER (PARTITION BY id_machine)
),
subject_values AS MATERIALIZED (
    SELECT 'stored ' || id AS id, view_name AS feature, value FROM reading_values
    UNION ALL SELECT 'fed ' || reading_no, view_name, value FROM feed_values
)
