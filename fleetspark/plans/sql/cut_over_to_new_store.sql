-- uses: cut_over scoring
WITH places AS (
    FROM register SEMI JOIN (FROM copied WHERE source = 'devices') USING (id)
    QUALIFY count(*) OVER (PARTITION BY id_machine) = 1 AND is_point AND length(id_machine) <= 50
        AND length(country) <= 100 AND length(state) <= 100 AND length(city) <= 100
),
counts AS (
    SELECT id_machine, count(*) FILTER (fate = 'moved') AS moved,
        count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'loaded') AS loaded
    FROM fates GROUP BY id_machine
)
SELECT id_machine, moved, rejected, loaded, style, lon, lat
FROM counts
LEFT JOIN (SELECT id_machine, max(style) AS style FROM scored GROUP BY 1) USING (id_machine)
LEFT JOIN places USING (id_machine)
