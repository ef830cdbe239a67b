SELECT minute_start, count(*) AS docs,
    ((SELECT total FROM last_entry) + sum(count(*)) OVER (ORDER BY minute_start))::BIGINT AS total,
    ((SELECT total FROM last_entry) + sum(count(*)) OVER ())::BIGINT AS logged_total
FROM (SELECT date_trunc('minute', received_at) AS minute_start FROM first_deliveries)
GROUP BY minute_start
