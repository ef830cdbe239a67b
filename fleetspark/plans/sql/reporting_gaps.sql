SELECT id_machine, tick_start + INTERVAL 10 SECOND AS gap_start,
    lead(tick_start) OVER (PARTITION BY id_machine ORDER BY tick_start) AS gap_end,
    date_diff('second', gap_start, gap_end) // 10 AS missed_ticks
FROM readings JOIN arrivals USING (id)
WHERE id_machine IS NOT NULL
QUALIFY gap_end > gap_start
