-- uses: current scoring
SELECT floor(epoch(TIMESTAMP '2021-09-01 00:10:00' - last_service) / (7 * 86400))::BIGINT
        AS weeks_since_service,
    count(*) AS reporting, count(*) FILTER (red) AS red_machines, avg(p) AS mean_probability
FROM (SELECT id_machine, max(p) AS p, bool_or(red) AS red FROM scored GROUP BY id_machine)
LEFT JOIN (
    SELECT id_machine, max(as_time) AS last_service
    FROM register JOIN fields USING (id)
    WHERE source = 'devices' AND field_name = 'serviced'
    GROUP BY id_machine
) USING (id_machine)
GROUP BY weeks_since_service
