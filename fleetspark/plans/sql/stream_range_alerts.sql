SELECT id_machine, date_trunc('minute', sampleperiod) AS minute_start, sensor,
    count(*) FILTER (value < low_value OR value >= high_value) AS breaches,
    count(*) AS value_count, min(value) AS min_value, max(value) AS max_value,
    sensor = 'cathode_voltage' AND max(value) >= 260 AS at_cutoff
FROM feed_values
WHERE timely
GROUP BY id_machine, minute_start, sensor
HAVING breaches > 0
