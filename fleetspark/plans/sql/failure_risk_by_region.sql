-- uses: current scoring
SELECT
    CASE grouping(country, state, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'fleet'
    END AS region_level,
    country, state, city, count(*) AS machines, count(red) AS reporting,
    count(*) FILTER (red) AS red_machines, red_machines / nullif(reporting, 0) AS red_share
FROM valid_devices
LEFT JOIN (SELECT id_machine, bool_or(red) AS red FROM scored GROUP BY ALL) USING (id_machine)
GROUP BY ROLLUP (country, state, city)
