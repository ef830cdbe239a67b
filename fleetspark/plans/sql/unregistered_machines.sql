SELECT id_machine, count(*) AS readings, min(created_on) AS first_seen, max(created_on) AS last_seen
FROM readings ANTI JOIN register USING (id_machine)
WHERE id_machine IS NOT NULL
GROUP BY id_machine
