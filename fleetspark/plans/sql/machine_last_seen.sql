SELECT id_machine, max(created_on) AS last_seen, count(*) AS readings
FROM readings
WHERE created_on >= TIMESTAMP '2021-09-01 00:09:50'
GROUP BY id_machine
