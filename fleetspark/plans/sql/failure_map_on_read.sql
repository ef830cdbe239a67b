-- uses: current scoring
SELECT id_machine AS id, lon, lat, infotip, style, layer, markersize
FROM map_rows LEFT JOIN (FROM register WHERE registrations = 1) USING (id_machine)
