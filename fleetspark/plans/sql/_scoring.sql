WITH RECURSIVE
-- Walks the rows of "subjects", whose non-null inputs are in "subject_values", down every tree.
walk AS (
    SELECT id, root_id AS node_id, NULL::VARCHAR AS tested, 0::DOUBLE AS credit
    FROM subjects, (SELECT DISTINCT root_id FROM forest_nodes)
    UNION ALL
    SELECT walk.id, child.node_id, node.feature, child.failure_share - node.failure_share
    FROM walk
    JOIN forest_nodes AS node ON node.node_id = walk.node_id AND NOT node.is_leaf
    LEFT JOIN subject_values AS given ON given.id = walk.id AND given.feature = node.feature
    JOIN forest_nodes AS child ON child.node_id = if(
        coalesce(given.value, node.fill_value) <= node.threshold, node.left_id, node.right_id
    )
),
model_scores AS (
    SELECT id, model_name, sum(failure_share) / count(*) AS p
    FROM walk JOIN forest_nodes USING (node_id)
    WHERE is_leaf
    GROUP BY id, model_name
),
scored AS (
    SELECT subjects.*, p, (p > 0.5)::INTEGER AS prediction, greatest(p, 1 - p) AS confidence,
        p >= 0.8::DOUBLE AS red, if(red, 'red', 'green') AS style
    FROM subjects JOIN model_scores USING (id)
    WHERE model_name = 'failure_forest'
),
map_rows AS (
    SELECT *, '1' AS layer, 'C9' AS markersize,
        printf('Device %s (confidence:%6.1f%%)', id_machine,
            round(round(confidence * 1000, 6)) / 10) AS infotip
    FROM scored
    UNION ALL SELECT *, 'heat', 'C9', '' FROM scored WHERE red
)
