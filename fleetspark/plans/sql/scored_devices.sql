-- uses: current scoring
SELECT id_machine AS id, lon, lat, prediction, confidence AS prediction_probability
FROM scored LEFT JOIN (FROM register WHERE registrations = 1) USING (id_machine)
