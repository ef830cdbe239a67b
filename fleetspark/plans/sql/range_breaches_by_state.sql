SELECT country, state, sensor, count(*) AS value_count,
    count(*) FILTER (value < low_value) AS too_low,
    count(*) FILTER (value >= high_value) AS too_high,
    (too_low + too_high) / value_count AS breach_share,
    count(DISTINCT id_machine) FILTER (value < low_value OR value >= high_value)
        AS breaching_machines
FROM reading_values LEFT JOIN valid_devices USING (id_machine)
GROUP BY country, state, sensor
