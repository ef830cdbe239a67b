-- uses: history scoring
WITH onsets AS (
    SELECT id, id_machine, created_on
    FROM scored
    WHERE id_machine IS NOT NULL
    QUALIFY red AND NOT lag(red) OVER (PARTITION BY id_machine ORDER BY created_on, id)
),
matched AS (
    SELECT onset.id, onset.id_machine,
        last(earlier.id ORDER BY earlier.created_on, earlier.id) AS baseline_id
    FROM onsets AS onset
    LEFT JOIN readings AS earlier ON earlier.id_machine = onset.id_machine
        AND earlier.created_on <= onset.created_on - INTERVAL 60 SECOND
    GROUP BY ALL
)
SELECT matched.id, watched.sensor, matched.id_machine, baseline_id, a.value AS value_before,
    b.value AS value_at, b.value - a.value AS value_change
FROM matched
JOIN sensor_ranges AS watched ON watched.drifts
LEFT JOIN reading_values AS a ON a.id = baseline_id AND a.sensor = watched.sensor
LEFT JOIN reading_values AS b ON b.id = matched.id AND b.sensor = watched.sensor
