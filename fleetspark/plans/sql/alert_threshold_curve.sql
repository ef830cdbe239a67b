-- uses: cases scoring
SELECT pct::INTEGER AS threshold_pct, count(*) FILTER (alert) AS alerts,
    count(*) FILTER (alert AND failure = 1) AS caught,
    count(*) FILTER (NOT alert AND failure = 1) AS missed,
    caught / nullif(alerts, 0) AS alert_precision,
    caught / nullif(caught + missed, 0) AS alert_recall
FROM (
    SELECT pct, failure, prediction = 1 AND round(p * 100, 9) >= pct AS alert
    FROM range(50, 101, 5) AS thresholds (pct) LEFT JOIN scored ON true
)
GROUP BY pct
