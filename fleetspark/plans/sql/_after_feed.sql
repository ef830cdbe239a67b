WITH subjects AS (
    FROM (
        SELECT 'stored ' || id AS id, created_on, id_machine FROM readings
        UNION ALL SELECT 'fed ' || reading_no, received_at, id_machine FROM first_deliveries
    )
    WHERE created_on >= TIMESTAMP '2021-09-01 00:29:50' AND id_machine IS NOT NULL
    QUALIFY created_on = max(created_on) OVER (PARTITION BY id_machine)
),
subject_values AS MATERIALIZED (
    SELECT 'stored ' || id AS id, view_name AS feature, value FROM reading_values
    UNION ALL SELECT 'fed ' || reading_no, view_name, value FROM feed_values
)
