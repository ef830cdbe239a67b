import random

import pytest
from pyspark.sql.functions import col, when

from fleetspark.operators.components import find_connected_components
from fleetspark.operators.keyed import (
    lookup_join,
    newest_in_one_pass,
    newest_per_key,
    filter_unique_key_rows,
)
from fleetspark.session import using_settings
from tests.support import assert_rows, get_executed_plan, create_df

# Disable broadcast joins and treat partitions of only a few kilobytes as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("newest", [newest_per_key, newest_in_one_pass])
def test_newest_rows_keep_ties_and_drop_null_keys(spark, newest):
    df = create_df(
        spark, "k string, t int", [("a", 1), ("a", 2), ("a", 2), ("b", 0), (None, 9)]
    )
    assert_rows(newest(df, "k", "t"), [("a", 2), ("a", 2), ("b", 0)])


def test_unique_key_filter_drops_duplicate_and_null_keys(spark):
    df = create_df(
        spark, "k string, v int", [("a", 1), ("a", 1), ("b", None), (None, 9)]
    )
    assert_rows(filter_unique_key_rows(df, "k"), [("b", None)])


@pytest.mark.parametrize(
    "join",
    [
        lambda df: lookup_join(df, df.groupBy("k").count(), "k"),
        lambda df: newest_per_key(df, "k", "t"),
    ],
    ids=["lookup", "newest_per_key"],
)
def test_hot_key_triggers_skew_join_when_broadcast_is_disabled(spark, join):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 60_000, numPartitions=8).withColumns({"k": key, "t": key % 7})
    with using_settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(join(df))


def test_connected_components_with_long_chains_and_random_edges(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(200), 200)
    edges = (
        list(zip(shuffled, shuffled[1:]))
        + [(n, n + 1) for n in range(200, 300)]
        + [(7, 7)]
    )
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(
        find_connected_components(create_df(spark, "a int, b int", edges), "a", "b"),
        expected,
    )


def test_lookup_join_matches_int_and_long_keys(spark):
    int_df = create_df(spark, "key int, name string", [(1, "one"), (2, "two")])
    long_df = create_df(spark, "key long, size int", [(1, 10), (2**40, 20)])
    assert_rows(lookup_join(int_df, long_df, "key"), [(1, "one", 10), (2, "two", None)])
    assert_rows(
        lookup_join(long_df, int_df, "key"), [(1, 10, "one"), (2**40, 20, None)]
    )
