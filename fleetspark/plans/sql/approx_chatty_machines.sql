SELECT id_machine, count(*) AS deliveries, (sum(count(*)) OVER ())::BIGINT AS all_deliveries
FROM sensor_feed
WHERE id_machine IS NOT NULL
GROUP BY id_machine
QUALIFY deliveries * 100 >= all_deliveries
