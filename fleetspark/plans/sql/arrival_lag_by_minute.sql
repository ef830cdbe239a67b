SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag_us,
    lags[(99 * len(lags) + 99) // 100] AS p99_lag_us, lags[-1] AS max_lag_us
FROM (
    SELECT minute_start, count(*) AS readings, count(*) - count(lag_us) AS untimed,
        count(*) FILTER (lag_us > 10000000) AS late, count(*) FILTER (lag_us < 0) AS early,
        list(lag_us ORDER BY lag_us) FILTER (lag_us IS NOT NULL) AS lags
    FROM (
        SELECT minute_start, epoch_us(created_on) - epoch_us(sampleperiod) AS lag_us
        FROM readings JOIN arrivals USING (id, created_on)
    )
    GROUP BY minute_start
)
