-- uses: history scoring
SELECT style AS old_style, if(successor.p >= 0.8::DOUBLE, 'red', 'green') AS new_style,
    count(*) AS readings, count(DISTINCT id_machine) AS machines,
    avg(abs(successor.p - scored.p)) AS mean_shift, max(abs(successor.p - scored.p)) AS max_shift
FROM scored JOIN model_scores AS successor USING (id)
WHERE id_machine IS NOT NULL AND model_name = 'failure_forest_next'
GROUP BY ALL
