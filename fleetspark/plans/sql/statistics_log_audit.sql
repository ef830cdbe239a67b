WITH pairs AS (
    SELECT id, origin, logged_at, lag(logged_at) OVER loader AS previous_at,
        total - lag(total) OVER loader AS total_change
    FROM valid_log
    WHERE logged_at IS NOT NULL
    WINDOW loader AS (PARTITION BY origin ORDER BY logged_at, total, id)
)
SELECT id, issue, origin, logged_at, previous_at, total_change
FROM pairs, (VALUES ('pause'), ('fell'), ('stalled')) AS issues (issue)
WHERE CASE issue
    WHEN 'fell' THEN total_change < 0
    WHEN 'stalled' THEN total_change = 0
    ELSE logged_at >= time_bucket(INTERVAL 10 SECOND, previous_at) + INTERVAL 20 SECOND
END
