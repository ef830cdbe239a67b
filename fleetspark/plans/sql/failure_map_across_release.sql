-- uses: history scoring synced
WITH served AS (
    SELECT id AS reading_id, created_on, id_machine, released, p >= 0.8::DOUBLE AS red,
        greatest(p, 1 - p) AS confidence
    FROM (SELECT *, created_on >= TIMESTAMP '2021-09-01 00:05:00' AS released FROM subjects)
    JOIN model_scores USING (id)
    WHERE id_machine IS NOT NULL
        AND model_name = if(released, 'failure_forest_next', 'failure_forest')
),
places AS (
    SELECT false AS released, id_machine, lon, lat FROM valid_devices
    UNION ALL SELECT true, id_machine, lon, lat FROM synced_devices
),
layers AS (
    SELECT *, '1' AS layer, printf('Device %s (confidence:%6.1f%%)', id_machine,
        round(round(confidence * 1000, 6)) / 10) AS infotip
    FROM served
    UNION ALL SELECT *, 'heat', '' FROM served WHERE red
)
SELECT reading_id, created_on, id_machine AS id, lon, lat, infotip,
    if(red, 'red', 'green') AS style, layer, 'C9' AS markersize
FROM layers LEFT JOIN places USING (released, id_machine)
