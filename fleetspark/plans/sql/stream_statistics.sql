SELECT tick_start, tick_start + INTERVAL 10 SECOND AS tick_end, count(*) AS docs,
    sum(bytes)::BIGINT AS body_bytes, (sum(count(*)) OVER (ORDER BY tick_start))::BIGINT AS total
FROM arrivals
GROUP BY tick_start
