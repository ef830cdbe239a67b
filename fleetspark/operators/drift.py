"""Drift detection: monotonically increasing or decreasing runs in a machine's sensor values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from fleetspark.functions.basics import named_struct
from fleetspark.operators.feed import (
    SAMPLE_ORDER,
    deduplicate_deliveries,
    has_machine_and_sample_time,
)
from fleetspark.operators.ordering import (
    BLOCK,
    RUN,
    Blocks,
    block_sized_tasks,
    merge_numbered_runs,
    previous_non_null,
    run_number,
)
from fleetspark.operators.reshape import unpivot_sensors
from fleetspark.sources.scratch import materialize

# Minimum number of steps for sustained drift; shorter runs are treated as noise.
SUSTAINED_STEPS = 3


def point(sensor: str) -> Column:
    """Return a struct of the sample order columns and sensor value, or null for a null value."""
    value = col(sensor)
    return when(value.isNotNull(), struct(*SAMPLE_ORDER, value.alias("value")))


def steps(readings: DataFrame, sensors: Sequence[str], blocks: Blocks) -> DataFrame:
    """Return each sensor change with its ``first`` and ``last`` points and block-local ``run``.

    A step starts a new run unless the previous step had the same direction. Runs for all sensors
    are numbered using a single sort of the readings, and only value changes produce rows.
    """

    def build_run_number(sensor: str) -> Column:
        previous, first, last = map(
            col, (f"{sensor}_before", f"{sensor}_from.value", sensor)
        )
        same_direction = when(first < last, previous < first).otherwise(
            previous > first
        )
        return run_number(
            blocks.keys,
            blocks.order,
            (first != last) & ~same_direction.eqNullSafe(True),
        )

    lag1_cols = {
        f"{sensor}_from": previous_non_null(point(sensor)) for sensor in sensors
    }
    lag2_cols = {
        f"{sensor}_before": previous_non_null(
            when(isnotnull(sensor), col(f"{sensor}_from.value"))
        )
        for sensor in sensors
    }
    run_cols = {f"{sensor}_run": build_run_number(sensor) for sensor in sensors}
    wide = readings.select("id_machine", *SAMPLE_ORDER, *sensors)
    unpivoted = unpivot_sensors(
        blocks.look_back(wide, lag1_cols, lag2_cols, sparse=sensors).withColumns(
            run_cols
        ),
        sensors,
        keep=["id_machine", BLOCK, *SAMPLE_ORDER],
        value=col,
        first="{}_from".format,
        run="{}_run".format,
    )
    return unpivoted.where(col("first.value") != col("value")).select(
        "id_machine",
        "sensor",
        BLOCK,
        RUN,
        "first",
        struct(*SAMPLE_ORDER, "value").alias("last"),
        lit(1).alias("step_count"),
    )


def join_steps(changes: DataFrame, also_sum: Sequence[str] = ()) -> DataFrame:
    """Merge consecutive steps in the same direction into runs."""
    aggregations = {"first": F.min, "last": F.max} | dict.fromkeys(
        ("step_count", *also_sum), F.sum
    )
    return merge_numbered_runs(changes, ["id_machine", "sensor"], aggregations)


def runs_to_episodes(runs: DataFrame) -> DataFrame:
    """Convert runs to episodes with start and end times, direction and total change."""
    first = col("first.value")
    last = col("last.value")
    return runs.select(
        "id_machine",
        "sensor",
        col("first.reading_no").alias("first_reading_no"),
        col("first.sampleperiod").alias("started_at"),
        col("last.sampleperiod").alias("ended_at"),
        when(last > first, "up").otherwise("down").alias("direction"),
        "step_count",
        (last - first).alias("total_change"),
    )


def episodes(feed: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Find every maximal strictly increasing or decreasing run in the feed, ignoring nulls."""
    blocks = Blocks.of(feed, "id_machine", SAMPLE_ORDER, fan_out=len(sensors))
    readings = deduplicate_deliveries(feed).where(has_machine_and_sample_time())
    with block_sized_tasks(feed):
        materialized_runs = join_steps(steps(readings, sensors, blocks))
    return runs_to_episodes(materialized_runs)


def profile(drift_episodes: DataFrame, min_steps: int = SUSTAINED_STEPS) -> DataFrame:
    """Summarise drift frequency, length and rate of change by sensor and direction."""
    return (
        drift_episodes.where(col("step_count") >= min_steps)
        .groupBy("sensor", "direction")
        .agg(
            count("*").alias("episodes"),
            count_distinct("id_machine").alias("machines"),
            avg("step_count").alias("mean_steps"),
            F.max("step_count").alias("max_steps"),
            (F.sum("total_change") / F.sum("step_count")).alias("change_per_step"),
        )
    )


def find_overlapping_episodes(
    drift_episodes: DataFrame, sensors: Sequence[str], min_steps: int = SUSTAINED_STEPS
) -> DataFrame:
    """Find pairs of a machine's episodes on different sensors that overlap for a nonzero duration.

    Episodes of the same sensor never overlap, so when an episode starts, only the latest episode
    of each other sensor can still be active. Looking those up avoids an interval join.
    """
    sustained = materialize(
        drift_episodes.where(col("step_count") >= min_steps)
        .where(col("ended_at") > col("started_at"))
        .select("id_machine", "started_at", "sensor", "first_reading_no", "ended_at")
    )
    blocks = Blocks.of(
        sustained, "id_machine", ["started_at", "sensor"], fan_out=len(sensors)
    )
    current = named_struct(
        sensor="sensor", first_reading_no="first_reading_no", ended_at="ended_at"
    )
    wide = sustained.withColumns(
        {name: when(col("sensor") == name, current) for name in sensors}
    )
    latest_cols = {f"latest_{name}": previous_non_null(name) for name in sensors}
    first = least(current, col("other"))
    second = greatest(current, col("other"))
    return (
        blocks.look_back(wide, latest_cols, sparse=sensors)
        .withColumn("other", explode(array(*latest_cols)))
        .where(col("other.ended_at") > col("started_at"))
        .select(
            "id_machine",
            first["sensor"].alias("sensor_a"),
            first["first_reading_no"].alias("first_reading_a"),
            second["sensor"].alias("sensor_b"),
            second["first_reading_no"].alias("first_reading_b"),
            col("started_at").alias("overlap_start"),
            least("ended_at", "other.ended_at").alias("overlap_end"),
        )
    )
