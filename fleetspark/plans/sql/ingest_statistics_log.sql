SELECT logged_at, 'device_metrics' AS origin, count(*) AS docs,
    ((SELECT total FROM last_entry) + sum(count(*)) OVER (ORDER BY logged_at))::BIGINT AS total
FROM (
    SELECT time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS logged_at
    FROM first_deliveries
)
GROUP BY logged_at
