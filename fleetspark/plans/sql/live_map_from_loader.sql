-- uses: feed scoring
SELECT reading_no, received_at AS created_on, id_machine AS id, lon, lat, infotip, style, layer,
    markersize, readings
FROM map_rows
JOIN (SELECT id_machine, max(received_at) AS received_at, count(*) AS readings FROM subjects GROUP BY 1)
    USING (id_machine, received_at)
LEFT JOIN valid_devices USING (id_machine)
WHERE received_at >= TIMESTAMP '2021-09-01 00:29:50'
