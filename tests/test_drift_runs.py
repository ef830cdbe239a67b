"""Test that steps are sorted once and runs that end within their block are not reshuffled."""

import pytest
from pyspark import SparkContext

from fleetspark.operators import drift
from fleetspark.operators.feed import SAMPLE_ORDER
from fleetspark.operators.ordering import BLOCK, Blocks
from fleetspark.schemas import FEED_SCHEMA, SENSORS
from tests.support import assert_rows, time_at, create_df

MONITORED_SENSORS = SENSORS[:2]
SAWTOOTH_CYCLES = 200


@pytest.fixture
def sawtooth(spark, monkeypatch):
    """Create a synthetic four-block feed for one machine whose sensors rise for three steps and fall for one."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    rows = [
        (n, time_at(n), "M", time_at(n), *(n % 4.0 for _ in MONITORED_SENSORS))
        for n in range(4 * SAWTOOTH_CYCLES + 1)
    ]
    return create_df(spark, FEED_SCHEMA, rows)


def get_max_shuffle_rows(df):
    """Return the maximum number of rows written by any shuffle of an already collected DataFrame."""
    counts = [0]
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
    return max(counts)


def test_only_episodes_at_block_boundaries_are_shuffled(sawtooth):
    episodes_df = drift.episodes(sawtooth, MONITORED_SENSORS)
    expected = [
        ("M", sensor, *episode)
        for sensor in MONITORED_SENSORS
        for n in range(0, 4 * SAWTOOTH_CYCLES, 4)
        for episode in (
            (n, time_at(n), time_at(n + 3), "up", 3, 3.0),
            (n + 3, time_at(n + 3), time_at(n + 4), "down", 1, -3.0),
        )
    ]
    assert_rows(episodes_df, expected)
    assert 0 < get_max_shuffle_rows(episodes_df) < len(expected) / 10


def test_steps_include_run_number(sawtooth):
    single_block = Blocks.of(sawtooth.limit(1), "id_machine", SAMPLE_ORDER)
    steps = drift.steps(sawtooth, MONITORED_SENSORS, single_block).collect()
    assert len({row[BLOCK] for row in steps}) == 1
    assert {(row.sensor, row.first.reading_no): row.run for row in steps} == {
        (sensor, n): 2 * (n // 4) + (2 if n % 4 == 3 else 1)
        for sensor in MONITORED_SENSORS
        for n in range(4 * SAWTOOTH_CYCLES)
    }


def test_profile_aggregates_episodes_before_shuffle(sawtooth):
    summary = drift.profile(drift.episodes(sawtooth, MONITORED_SENSORS))
    assert_rows(
        summary,
        [
            (sensor, "up", SAWTOOTH_CYCLES, 1, 3.0, 3, 1.0)
            for sensor in MONITORED_SENSORS
        ],
    )
    assert (
        0
        < get_max_shuffle_rows(summary)
        < 2 * SAWTOOTH_CYCLES * len(MONITORED_SENSORS) / 10
    )
