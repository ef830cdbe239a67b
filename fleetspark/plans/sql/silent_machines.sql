SELECT id_machine, max(created_on) AS last_seen,
    epoch_us(TIMESTAMP '2021-09-01 00:10:00') - epoch_us(last_seen) AS silent_us
FROM register LEFT JOIN readings USING (id_machine)
WHERE id_machine IS NOT NULL
GROUP BY id_machine
HAVING coalesce(last_seen < TIMESTAMP '2021-09-01 00:09:50', true)
