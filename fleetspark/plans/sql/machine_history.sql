-- uses: current scoring
SELECT id, id_machine, created_on,
    row_number() OVER (PARTITION BY id_machine ORDER BY created_on DESC, id) AS recency,
    * EXCLUDE (id, id_machine, created_on)
FROM readings
WHERE id_machine IN (SELECT id_machine FROM scored WHERE red)
