import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    spark_partition_id,
    when,
)

from fleetspark.operators.ordering import (
    Blocks,
    collapse_runs,
    number_rows,
    previous_non_null,
)
from tests.support import assert_rows, time_at, create_df

SCHEMA = "key string, time timestamp, id bigint, dense bigint, rare bigint"


def get_reference_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module")
def records():
    """Return skewed records: most share one key, and most of those share one timestamp."""
    rng = random.Random(5)
    return [
        (
            rng.choice(["hot"] * 9 + ["a", "é", "", None]),
            time_at(rng.choice([0.000001, 0.000001, rng.randrange(100)])),
            row_id,
            rng.choice([None, 1, 2, 3]),
            row_id if rng.random() < 0.004 else None,
        )
        for row_id in range(4000)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return create_df(spark, SCHEMA, records)


@pytest.fixture(scope="module")
def blocks(rows):
    return Blocks.of(rows, "key", ["time", "id"])


def test_hot_key_with_tied_timestamps_is_spread_across_partitions(rows, blocks):
    partition_sizes = (
        blocks.gather(rows).groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_sizes) < 2.5 * 4000 / blocks.cut_count


def test_look_back_matches_lag_across_block_boundaries(rows, blocks):
    steps = (
        {
            "id_1": previous_non_null("id"),
            "dense_1": previous_non_null("dense"),
            "rare_1": previous_non_null("rare"),
        },
        {"rare_2": previous_non_null(when(isnotnull("rare"), col("rare_1")))},
    )
    result = blocks.look_back(rows, *steps, sparse=["dense", "rare"])
    lags = (("id", 1), ("dense", 1), ("rare", 1), ("rare", 2))
    expected_cols = (
        expr(f"lag({name}, {offset}) IGNORE NULLS").over(get_reference_window())
        for name, offset in lags
    )
    assert_rows(
        result.select("id", *steps[0], *steps[1]),
        rows.select("id", *expected_cols).collect(),
    )


def test_look_back_handles_empty_blocks_from_reused_boundaries(rows, blocks):
    subset_df = rows.where("id % 500 = 0")
    result = blocks.look_back(subset_df, {"before": previous_non_null("id")}).select(
        "id", "before"
    )
    assert_rows(
        result, subset_df.select("id", lag("id").over(get_reference_window())).collect()
    )


def test_running_totals(rows, blocks):
    result = blocks.running_totals(rows, {"total": col("dense")}).select("id", "total")
    assert_rows(
        result, rows.select("id", F.sum("dense").over(get_reference_window())).collect()
    )


def test_rows_are_numbered_and_returned_in_order(rows, records):
    numbered = number_rows(rows, [col("time"), -col("id")], "place").collect()
    expected = sorted(records, key=lambda record: (record[1], -record[2]))
    assert [(row.place, row.id) for row in numbered] == list(
        enumerate((record[2] for record in expected), start=1)
    )


@pytest.mark.parametrize("marker", ["dense", "rare"])
def test_runs_are_merged_across_blocks(rows, blocks, marker):
    lagged_df = blocks.look_back(rows, {"before": previous_non_null("id")}).withColumn(
        "size", lit(1)
    )
    is_run_start = isnull("before") | isnotnull(marker)
    runs = collapse_runs(
        lagged_df, ["key"], blocks.order, is_run_start, {"size": F.sum, "id": F.min}
    )
    expected = []
    for key, group in groupby(
        rows.orderBy("key", "time", "id").collect(), lambda row: row.key
    ):
        for index, row in enumerate(group):
            if index == 0 or row[marker] is not None:
                expected.append((key, []))
            expected[-1][1].append(row.id)
    assert_rows(runs, [(key, len(ids), min(ids)) for key, ids in expected])


def test_look_back_handles_empty_input(spark):
    empty_df = create_df(spark, SCHEMA, [])
    assert (
        Blocks.of(empty_df, "key", ["id"])
        .look_back(empty_df, {"x": previous_non_null("id")})
        .count()
        == 0
    )
