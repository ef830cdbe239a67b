SELECT origin, date_trunc('minute', logged_at) AS minute_start, count(*) AS entries,
    avg(docs_per_second) FILTER (isfinite(docs_per_second)) AS mean_docs_per_second,
    max(docs_per_second) FILTER (isfinite(docs_per_second)) AS peak_docs_per_second,
    avg(mega_bytes_per_second) FILTER (isfinite(mega_bytes_per_second))
        AS mean_mega_bytes_per_second,
    last(total ORDER BY logged_at, total) AS last_total
FROM valid_log
WHERE logged_at IS NOT NULL
GROUP BY ALL
