-- uses: history scoring
SELECT as_of, count(DISTINCT id_machine) AS machines, count(*) AS markers,
    count(*) FILTER (red) AS red_markers, count(DISTINCT id_machine) FILTER (red) AS red_machines
FROM (
    FROM scored
    JOIN (
        SELECT DISTINCT unnest([tick_start, tick_start + INTERVAL 10 SECOND]) AS as_of FROM arrivals
    ) ON created_on BETWEEN as_of - INTERVAL 10 SECOND AND as_of
    WHERE id_machine IS NOT NULL
    QUALIFY created_on = max(created_on) OVER (PARTITION BY as_of, id_machine)
)
GROUP BY as_of
