SELECT tick_start, count(*) AS docs, sum(bytes)::BIGINT AS body_bytes,
    epoch_us(max(created_on)) - epoch_us(min(created_on)) AS elapsed_us,
    docs / nullif(elapsed_us / 1e6, 0) AS docs_per_second,
    body_bytes / 1048576 / nullif(elapsed_us / 1e6, 0) AS mega_bytes_per_second,
    (sum(count(*)) OVER (ORDER BY tick_start))::BIGINT AS total
FROM arrivals
GROUP BY tick_start
