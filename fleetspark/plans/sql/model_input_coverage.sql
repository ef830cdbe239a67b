SELECT model_name, feature, count(*) AS splits, (SELECT count(*) FROM device_metrics) AS readings,
    (SELECT count(*) FROM device_metrics)
        - (SELECT count(*) FROM reading_values WHERE view_name = feature) AS null_readings
FROM forest_nodes
WHERE NOT is_leaf
GROUP BY model_name, feature
