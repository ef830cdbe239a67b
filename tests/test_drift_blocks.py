"""Test that each task sorts a bounded number of steps, however many sensors change per reading."""

import random

from pyspark import SparkContext

from fleetspark.operators import drift, ordering
from fleetspark.schemas import FEED_SCHEMA, SENSORS
from tests.support import assert_rows, time_at, create_df


def test_block_size_accounts_for_steps_of_all_sensors(spark, monkeypatch):
    rand = random.Random(3).random
    monitored_sensors = SENSORS[:6]
    rows = [
        (n, time_at(n), "M", time_at(n), *(rand() for _ in monitored_sensors))
        for n in range(1000)
    ]
    feed = create_df(spark, FEED_SCHEMA, rows)
    block_sizes = []
    original_join_steps = drift.join_steps
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    expected = drift.episodes(feed, monitored_sensors).collect()

    def spy_join_steps(steps_df):
        block_sizes.extend(
            row["count"] for row in steps_df.groupBy(ordering.BLOCK).count().collect()
        )
        return original_join_steps(steps_df)

    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 500)
    monkeypatch.setattr(drift, "join_steps", spy_join_steps)
    assert_rows(drift.episodes(feed, monitored_sensors), expected)
    assert (
        sum(block_sizes) == 999 * len(monitored_sensors) and max(block_sizes) < 2 * 500
    )
