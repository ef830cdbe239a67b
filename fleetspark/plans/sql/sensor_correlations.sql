SELECT sensor_a, sensor_b, coalesce(pairs, 0) AS readings, correlation
FROM (
    SELECT a.sensor AS sensor_a, b.sensor AS sensor_b
    FROM sensor_ranges AS a JOIN sensor_ranges AS b ON a.sensor < b.sensor
)
LEFT JOIN (
    SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, count(*) AS pairs,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value)
        END AS correlation
    FROM feed_values AS a JOIN feed_values AS b USING (reading_no)
    GROUP BY a.sensor, b.sensor
) USING (sensor_a, sensor_b)
