-- uses: history scoring
SELECT map_rows.id AS reading_id, created_on, id_machine AS id, lon, lat, infotip, style, layer,
    markersize
FROM map_rows LEFT JOIN valid_devices USING (id_machine)
WHERE id_machine IS NOT NULL
