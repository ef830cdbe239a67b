from pyspark.sql.functions import col

from fleetspark.models.forest import Forest, Node
from tests.support import assert_rows, create_df


def make_leaf(node_id, root_id, probability):
    return Node(node_id, root_id, True, "", 0.0, 0.0, node_id, node_id, probability)


# The two splits on x impute nulls differently: the first routes them right, the second left.
NODES = [
    Node(10, 10, False, "x", 1.0, 5.0, 11, 12, 0.5),
    make_leaf(11, 10, 0.0),
    Node(12, 10, False, "x", 3.0, 3.0, 13, 14, 0.75),
    make_leaf(13, 10, 0.5),
    Node(14, 10, False, "y", 0.0, 0.0, 15, 16, 0.875),
    make_leaf(15, 10, 0.75),
    make_leaf(16, 10, 1.0),
    make_leaf(3, 3, 0.25),
]
ROWS = [(1, 1.0, 9.0), (2, None, 9.0), (3, 3.0, 9.0), (4, 4.0, None), (5, 4.0, 9.0)]
EXPECTED_SCORES = [(1, 0.125), (2, 0.375), (3, 0.375), (4, 0.5), (5, 0.625)]


def features_df(spark):
    return create_df(spark, "id int, x double, y double", ROWS)


def test_features_are_resolved_by_name_and_imputed_per_node(spark):
    scored_df = Forest("f", NODES).score(features_df(spark).select("y", "id", "x"))
    assert_rows(scored_df.select("id", "failure_probability"), EXPECTED_SCORES)


def test_registered_model_is_callable_from_sql(spark):
    Forest("my_forest", NODES).register(spark)
    assert_rows(
        spark.sql(
            "SELECT id, my_forest(struct(*)) FROM {rows}", rows=features_df(spark)
        ),
        EXPECTED_SCORES,
    )


def test_explanations_include_split_features_with_zero_net_contribution(spark):
    contributions_df = Forest("f", NODES).explain(
        features_df(spark).where(col("id").isin(2, 5))
    )
    assert_rows(
        contributions_df.select("id", "feature", "feature_value", "contribution"),
        [(2, "x", None, 0.0), (5, "x", 4.0, 0.1875), (5, "y", 9.0, 0.0625)],
    )


def test_leaf_only_forest_has_constant_score_and_no_contributions(spark):
    forest = Forest("f", [make_leaf(1, 1, 0.25), make_leaf(2, 2, 1.0)])
    assert [
        row.failure_probability for row in forest.score(features_df(spark)).collect()
    ] == [0.625] * 5
    assert forest.explain(features_df(spark)).count() == 0


def test_scoring_handles_very_deep_tree(spark):
    depth = 3000
    split_nodes = [
        Node(n, 0, False, "x", n / 1000, 0.0, -n - 1, n + 1, 0.0) for n in range(depth)
    ]
    leaves = [make_leaf(-n - 1, 0, n / depth) for n in range(depth)] + [
        make_leaf(depth, 0, 1.0)
    ]
    scored_df = Forest("f", split_nodes + leaves).score(
        features_df(spark).where("id <= 3")
    )
    assert_rows(
        scored_df.select("id", "failure_probability"), [(1, 1 / 3), (2, 0.0), (3, 1.0)]
    )
