SELECT partition_end, count(*) AS readings, min(created_on) AS first_created,
    max(created_on) AS last_created, sum(bytes)::BIGINT AS body_bytes
FROM arrivals
GROUP BY partition_end
