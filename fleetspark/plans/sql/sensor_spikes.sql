SELECT reading_no, sensor, id_machine, sampleperiod, value AS sensor_value,
    list_sort(earlier)[3] AS baseline
FROM (
    SELECT *, list(value) OVER (
        PARTITION BY id_machine, sensor ORDER BY sampleperiod, reading_no
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM feed_values
    WHERE placed
)
WHERE len(earlier) = 5 AND abs(value - baseline) > (high_value - low_value) / 2
