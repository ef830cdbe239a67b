SELECT id_machine, min(created_on) AS started_at, max(created_on) AS ended_at, count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id_machine ORDER BY created_on) AS gaps
    FROM (
        SELECT id_machine, created_on,
            created_on - INTERVAL 30 SECOND
                > lag(created_on) OVER (PARTITION BY id_machine ORDER BY created_on) AS after_gap
        FROM readings
        WHERE id_machine IS NOT NULL
    )
)
GROUP BY id_machine, gaps
