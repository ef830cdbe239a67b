-- uses: history scoring
SELECT first(id ORDER BY created_on, id) AS first_id, id_machine, min(created_on) AS started_at,
    max(created_on) AS ended_at, count(*) AS readings, max(p) AS peak_probability,
    last(next_at ORDER BY created_on, id) AS cleared_at
FROM (
    SELECT *, lead(created_on) OVER machine AS next_at,
        count(*) FILTER (NOT red) OVER machine AS greens_so_far
    FROM scored
    WHERE id_machine IS NOT NULL
    WINDOW machine AS (PARTITION BY id_machine ORDER BY created_on, id)
)
WHERE red
GROUP BY id_machine, greens_so_far
