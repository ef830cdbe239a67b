SELECT partition_end,
    if(partition_end <= TIMESTAMP '2021-09-01 00:05:00', 'archive', 'live') AS tier,
    count(*) AS readings, sum(bytes)::BIGINT AS body_bytes
FROM arrivals
GROUP BY partition_end
