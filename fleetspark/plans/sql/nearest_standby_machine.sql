-- uses: current scoring
WITH machines AS (
    SELECT id_machine, radians(lon) AS x, radians(lat) AS y, bool_or(red) AS is_red
    FROM scored JOIN valid_devices USING (id_machine)
    WHERE abs(lon) <= 180 AND abs(lat) <= 90 GROUP BY ALL
), near AS (
    SELECT a.id_machine, b.id_machine AS standby, 2 * 6371 * asin(least(1, sqrt(
        sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2
    ))) AS km
    FROM machines AS a, machines AS b WHERE a.is_red AND NOT b.is_red
    QUALIFY km <= min(km) OVER (PARTITION BY a.id_machine) + 1e-6
)
SELECT id_machine, min(standby) AS standby_machine, arg_min(km, standby) AS distance_km
FROM machines LEFT JOIN near USING (id_machine) WHERE is_red GROUP BY id_machine
