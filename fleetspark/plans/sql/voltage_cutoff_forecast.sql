SELECT id_machine, count(*) AS readings,
    regr_slope(value, date_diff('microsecond', TIMESTAMP '2021-09-01', sampleperiod) / 6e7)
        AS volts_per_minute,
    last(value ORDER BY sampleperiod, reading_no) AS latest_voltage,
    greatest(260 - latest_voltage, 0) / volts_per_minute AS minutes_to_cutoff
FROM feed_values
WHERE timely AND sensor = 'cathode_voltage'
GROUP BY id_machine
HAVING count(DISTINCT sampleperiod) >= 2 AND volts_per_minute >= 0.1
