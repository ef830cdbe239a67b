SELECT greatest(date_trunc('minute', created_on) + INTERVAL 1 MINUTE, TIMESTAMP '2021-09-01')
        AS partition_end,
    count(*) AS readings, count(reading_no) AS feed_readings,
    count(DISTINCT id_machine) AS machines,
    count(id_machine) FILTER (is_newest AND created_on >= TIMESTAMP '2021-09-01 00:29:50')
        AS current_readings
FROM (
    SELECT *, created_on = max(created_on) OVER (PARTITION BY id_machine) AS is_newest
    FROM (
        SELECT received_at AS created_on, id_machine, reading_no FROM first_deliveries
        UNION ALL SELECT created_on, id_machine, NULL FROM readings
    )
)
GROUP BY partition_end
