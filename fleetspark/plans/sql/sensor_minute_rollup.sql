SELECT id_machine, date_trunc('minute', sampleperiod) AS minute_start, sensor,
    count(*) AS value_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, last(value ORDER BY sampleperiod, reading_no) AS closing_value
FROM feed_values
WHERE placed
GROUP BY ALL
