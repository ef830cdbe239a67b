-- uses: cases scoring
SELECT model_name,
    count(*) FILTER (p > 0.5 AND failure = 1) AS true_positives,
    count(*) FILTER (p > 0.5 AND failure = 0) AS false_positives,
    count(*) FILTER (p <= 0.5 AND failure = 1) AS false_negatives,
    count(*) FILTER (p <= 0.5 AND failure = 0) AS true_negatives,
    avg((p - failure) ** 2) AS brier,
    (sum(mid_rank * failure) - sum(failure) * (sum(failure) + 1) / 2)
        / nullif(sum(failure) * sum(1 - failure), 0) AS auc
FROM (SELECT DISTINCT model_name FROM forest_nodes)
LEFT JOIN (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM subjects JOIN model_scores USING (id)
    WINDOW by_score AS (PARTITION BY model_name ORDER BY p)
) USING (model_name)
GROUP BY model_name
