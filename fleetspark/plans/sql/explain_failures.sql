-- uses: current scoring
SELECT scored.id, tested AS feature, id_machine, given.value AS feature_value,
    sum(credit) / (
        SELECT count(DISTINCT root_id) FROM forest_nodes WHERE model_name = 'failure_forest'
    ) AS contribution,
    p AS failure_probability
FROM scored
JOIN walk ON walk.id = scored.id
JOIN forest_nodes USING (node_id)
LEFT JOIN subject_values AS given ON given.id = scored.id AND given.feature = tested
WHERE red AND tested IS NOT NULL AND model_name = 'failure_forest'
GROUP BY scored.id, tested, id_machine, given.value, p
