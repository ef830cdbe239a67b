-- uses: after_feed scoring
SELECT id_machine AS id, lon, lat, infotip, style, layer, markersize
FROM map_rows LEFT JOIN valid_devices USING (id_machine)
