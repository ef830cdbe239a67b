-- uses: history scoring
SELECT id_machine, last(id ORDER BY created_on, id) AS reading_id, max(created_on) AS last_seen,
    last(style ORDER BY created_on, id) AS style,
    last(confidence ORDER BY created_on, id) AS confidence, count(*) AS readings,
    count(*) FILTER (red) AS red_readings, max(created_on) FILTER (red) AS last_red_at
FROM scored
WHERE id_machine IS NOT NULL
GROUP BY id_machine
