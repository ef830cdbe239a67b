-- uses: current scoring
WITH RECURSIVE machines AS (
    SELECT DISTINCT id_machine, floor(lon * 2)::BIGINT AS cell_x, floor(lat * 2)::BIGINT AS cell_y
    FROM scored JOIN valid_devices USING (id_machine)
    WHERE red
),
reach AS (
    SELECT id_machine AS origin, cell_x, cell_y FROM machines
    UNION
    SELECT origin, beside.cell_x, beside.cell_y
    FROM reach JOIN machines AS beside
        ON abs(beside.cell_x - reach.cell_x) <= 1 AND abs(beside.cell_y - reach.cell_y) <= 1
)
SELECT id_machine, cell_x, cell_y, min(origin) AS hotspot, count(*) AS hotspot_machines
FROM machines JOIN reach USING (cell_x, cell_y)
GROUP BY ALL
