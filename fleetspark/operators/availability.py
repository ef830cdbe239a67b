"""Machine availability metrics: activity, reporting gaps and arrival lag."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    timestamp_seconds,
    when,
    xxhash64,
)

from fleetspark.functions.clock import (
    ONE_MINUTE,
    TICK,
    TICKS_PER_DAY,
    as_of_timestamp,
    lookback_start,
    to_micros,
    micros_between,
    interval_index,
    interval_start,
)
from fleetspark.functions.json_fields import TIME, with_json_fields
from fleetspark.operators.keyed import lookup_join, anti_join_aggregated
from fleetspark.operators.ordering import Blocks, with_running_totals
from fleetspark.operators.readings import with_machine_id
from fleetspark.sources.scratch import materialize

# 2**14 buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_activity(collection: DataFrame) -> DataFrame:
    """Return the reading count and the first and last arrival times for each machine."""
    return (
        with_machine_id(collection)
        .groupBy("id_machine")
        .agg(
            count("*").alias("readings"),
            F.min("created_on").alias("first_seen"),
            F.max("created_on").alias("last_seen"),
        )
    )


def _registered_machine_ids(devices: DataFrame) -> DataFrame:
    return with_machine_id(devices).select("id_machine").dropna().distinct()


def find_silent_machines(
    devices: DataFrame,
    collection: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = TICK,
) -> DataFrame:
    """Return registered machines with no recent reading, and the time since each last reported."""
    last_seen = col("last_seen")
    silent_us = micros_between(last_seen, as_of_timestamp(as_of))
    return (
        _registered_machine_ids(devices)
        .join(summarize_activity(collection), "id_machine", "left")
        .where(last_seen.isNull() | (last_seen < lookback_start(as_of, lookback)))
        .select("id_machine", last_seen, silent_us.alias("silent_us"))
    )


def find_unregistered_machines(devices: DataFrame, collection: DataFrame) -> DataFrame:
    """Return the activity summary for machines that have no device document."""
    activity_df = summarize_activity(collection).where(col("id_machine").isNotNull())
    return anti_join_aggregated(
        activity_df, _registered_machine_ids(devices), "id_machine"
    )


def reporting_gaps(
    collection: DataFrame, ticks_per_block: int = TICKS_PER_DAY
) -> DataFrame:
    """Return one row per run of ticks that a machine missed between two readings.

    Readings are first deduplicated by machine and tick, then windowed in blocks of at most
    ``ticks_per_block`` rows. Only each block's first and last ticks are compared across blocks.
    """
    tick = col("tick")
    block = col("block")
    first_missed = col("first_missed")
    block_window = Window.partitionBy("id_machine", block).orderBy(tick)
    boundary_window = Window.partitionBy(
        "id_machine", when(~col("at_edge"), block)
    ).orderBy(tick)
    prev_tick = F.lag(tick).over(block_window)
    next_tick = lead(tick).over(block_window)
    return (
        with_machine_id(collection)
        .select("id_machine", interval_index("created_on", TICK).alias("tick"))
        .dropna()
        .distinct()
        .withColumn("block", floor(tick / ticks_per_block))
        .withColumns(
            {
                "first_missed": prev_tick + 1,
                "at_edge": prev_tick.isNull() | next_tick.isNull(),
            }
        )
        .where(col("at_edge") | (first_missed < tick))
        .withColumn(
            "first_missed",
            coalesce(first_missed, F.lag(tick).over(boundary_window) + 1),
        )
        .where(first_missed < tick)
        .select(
            "id_machine",
            timestamp_seconds(col("first_missed") * TICK.seconds).alias("gap_start"),
            timestamp_seconds(col("tick") * TICK.seconds).alias("gap_end"),
            (col("tick") - col("first_missed")).alias("missed_ticks"),
        )
    )


def _arrival_minute() -> Column:
    return interval_start("created_on", ONE_MINUTE).alias("minute_start")


def summarize_arrival_lag(
    collection: DataFrame, late_threshold: timedelta = TICK
) -> DataFrame:
    """Compute the exact distribution of sampling-to-storage lag for each arrival minute.

    Spark's exact percentile holds a whole group in memory. Instead, each distinct lag is ranked
    with a running count over balanced blocks, so a minute can contain any number of readings.
    """
    lag, row_count = col("lag_us"), col("count")
    histogram_df = materialize(
        with_json_fields(collection, {"sampleperiod": TIME})
        .groupBy(
            _arrival_minute(),
            micros_between("sampleperiod", "created_on").alias("lag_us"),
        )
        .count()
    )
    non_null_count = when(lag.isNotNull(), row_count)
    blocks = Blocks.of(histogram_df, "minute_start", ["lag_us"])
    ranked_df = blocks.running_totals(histogram_df, {"rank": non_null_count})
    totals_df = histogram_df.groupBy("minute_start").agg(
        F.sum(non_null_count).alias("timed")
    )

    def count_readings(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(when(col("rank") * 100 >= col("timed") * percent, lag))

    return (
        lookup_join(ranked_df, totals_df, "minute_start")
        .groupBy("minute_start")
        .agg(
            F.sum(row_count).alias("readings"),
            count_readings(lag.isNull()).alias("untimed"),
            count_readings(lag > to_micros(late_threshold)).alias("late"),
            count_readings(lag < 0).alias("early"),
            percentile(50).alias("median_lag_us"),
            percentile(99).alias("p99_lag_us"),
            F.max(lag).alias("max_lag_us"),
        )
    )


def estimate_active_machines(collection: DataFrame) -> DataFrame:
    """Estimate per-minute and cumulative distinct machine counts with HyperLogLog sketches."""
    machine_id = col("id_machine")
    # Hash the id first: sketches skip empty strings, but '' is a valid machine id.
    machine_hash = when(machine_id.isNotNull(), xxhash64(machine_id))
    per_minute_df = (
        with_machine_id(collection)
        .groupBy(_arrival_minute())
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(machine_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_df = with_running_totals(
        per_minute_df, "minute_start", {"so_far": col("sketch")}, hll_union_agg
    )
    return cumulative_df.select(
        "minute_start",
        "readings",
        hll_sketch_estimate("sketch").alias("machines"),
        hll_sketch_estimate("so_far").alias("machines_so_far"),
    )


def find_chatty_machines(feed: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return machines that account for at least ``min_percent`` percent of all deliveries.

    Counting one column with map-side aggregation is as cheap as a sketch, so counts are exact.
    """
    machine_ids_df = feed.select("id_machine").dropna()
    return (
        machine_ids_df.groupBy("id_machine")
        .agg(count("*").alias("deliveries"))
        .withColumn("all_deliveries", machine_ids_df.agg(count("*")).scalar())
        .where(col("deliveries") * 100 >= col("all_deliveries") * min_percent)
    )
