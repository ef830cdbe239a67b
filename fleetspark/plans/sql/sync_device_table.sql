-- uses: synced
SELECT id_machine,
    CASE
        WHEN earlier.lon IS NULL THEN 'inserted'
        WHEN later.lon IS NULL THEN 'removed'
        WHEN (earlier.country, earlier.state, earlier.city, earlier.lon, earlier.lat)
            = (later.country, later.state, later.city, later.lon, later.lat) THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    later.country, later.state, later.city, later.lon, later.lat,
    if(later.lon IS NULL, 0, coalesce(n, 0)) AS located_readings
FROM valid_devices AS earlier
FULL JOIN synced_devices AS later USING (id_machine)
LEFT JOIN (SELECT id_machine, count(*) AS n FROM current_readings GROUP BY 1) USING (id_machine)
