SELECT id, sensor, id_machine, created_on, value AS sensor_value,
    if(value < low_value, 'low', 'high') AS side,
    sensor = 'cathode_voltage' AND value >= 260 AS at_cutoff
FROM reading_values
WHERE value < low_value OR value >= high_value
