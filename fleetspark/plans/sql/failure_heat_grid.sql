-- uses: current scoring
SELECT zoom, floor(lon / width)::BIGINT AS cell_x, floor(lat / width)::BIGINT AS cell_y,
    count(*) AS markers, count(*) FILTER (red) AS heat, avg(p) AS mean_probability
FROM scored JOIN valid_devices USING (id_machine),
    (VALUES (0, 4), (1, 1), (2, 0.25)) AS levels (zoom, width)
GROUP BY ALL
