"""Sensor statistics: rollups, trends, correlations and quantiles."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    last,
    lead,
    least,
    lit,
    max_by,
    regr_slope,
    sequence,
    spark_partition_id,
    stddev_pop,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)

from fleetspark.functions.basics import named_struct
from fleetspark.functions.clock import (
    ONE_MINUTE,
    TICK,
    TICKS_PER_DAY,
    to_micros,
    micros_between,
    interval_index,
    interval_start,
)
from fleetspark.operators.feed import (
    deduplicate_deliveries,
    has_machine_and_sample_time,
    is_timely,
)
from fleetspark.operators.keyed import lookup_join
from fleetspark.operators.reshape import unpivot_pairs, summarize_per_sensor
from fleetspark.schemas import SENSORS, VIEW_NAMES, VOLTAGE, VOLTAGE_CUTOFF
from fleetspark.sources.scratch import materialize
from fleetspark.sources.tables import create_literal_table

# A KLL sketch of this size has a rank error of at most about 0.14%.
_SKETCH_SIZE = 2000
# Each country's sketches are pre-merged in this many buckets before the final single-task merge.
_MERGE_BUCKETS = 64


def _sample_position() -> Column:
    """Encode sample order as a number, which unlike a struct keeps ``max_by`` a hash aggregation."""
    sample_micros = unix_micros("sampleperiod").cast("decimal(18, 0)")
    return sample_micros * lit(Decimal(2**64)) + col("reading_no")


def _last_non_null(sensor: str) -> Column:
    """Return an aggregate for the sensor's last non-null value, ordered by ``position``."""
    return max_by(sensor, when(isnotnull(sensor), col("position")))


def aggregate_by_minute(feed: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and closing value per machine, sample minute and sensor."""
    readings = deduplicate_deliveries(feed).where(has_machine_and_sample_time())
    minute_readings = readings.withColumns(
        {
            "minute_start": interval_start("sampleperiod", ONE_MINUTE),
            "position": _sample_position(),
        }
    )
    return summarize_per_sensor(
        minute_readings,
        SENSORS,
        ["id_machine", "minute_start"],
        value_count=count,
        min_value=F.min,
        max_value=F.max,
        mean_value=avg,
        closing_value=_last_non_null,
    ).where(col("value_count") > 0)


def resample_to_ticks(
    feed: DataFrame, max_fill_ticks: int = 5, block_ticks: int = TICKS_PER_DAY
) -> DataFrame:
    """Resample to one row per machine and sample tick, with each sensor's latest value.

    Null values and missing ticks are forward-filled for at most ``max_fill_ticks`` ticks, but never
    past the machine's last reading. ``carried`` counts the forward-filled values in each row.
    Readings are aggregated by tick first. Each window partition then covers ``block_ticks`` ticks
    of one machine, plus copies of the preceding ticks whose values can fill into that block.
    """
    tick = col("tick")
    block = floor(col("tick") / block_ticks)
    block_window = Window.partitionBy("id_machine", "block").orderBy(tick)
    tick_readings = materialize(
        deduplicate_deliveries(feed)
        .where(has_machine_and_sample_time())
        .withColumn("position", _sample_position())
        .groupBy("id_machine", interval_index("sampleperiod", TICK).alias("tick"))
        .agg(
            count("*").alias("readings"),
            *(_last_non_null(name).alias(name) for name in SENSORS),
        )
    )
    last_ticks = tick_readings.groupBy("id_machine").agg(F.max(tick).alias("last_tick"))
    fill_end = least(tick + max_fill_ticks, "last_tick")
    observed_values = {
        name: when(col("age") == 0, col(name)) for name in ("readings", *SENSORS)
    }
    expanded = (
        lookup_join(tick_readings, last_ticks, "id_machine")
        .withColumn("block", explode(sequence(block, floor(fill_end / block_ticks))))
        .withColumn(
            "bridged", least(lead(tick).over(block_window) - 1, fill_end) - tick
        )
        .withColumn("age", explode(sequence(lit(0), "bridged")))
        .withColumns({"tick": tick + col("age"), **observed_values})
    )
    fill_window = block_window.rangeBetween(-max_fill_ticks, 0)
    latest_values = {
        name: last(name, ignorenulls=True).over(fill_window) for name in SENSORS
    }
    filled_count = sum(
        (isnull(name) & isnotnull(f"newest.{name}")).cast("int") for name in SENSORS
    )
    resampled = expanded.withColumn("newest", named_struct(**latest_values)).where(
        col("block") == block
    )
    return resampled.select(
        "id_machine",
        timestamp_seconds(tick * TICK.seconds).alias("tick_start"),
        coalesce("readings", lit(0)).alias("readings"),
        filled_count.alias("carried"),
        *(col("newest")[name].alias(VIEW_NAMES[name]) for name in SENSORS),
    )


def forecast_voltage_cutoff(feed: DataFrame, min_slope: float = 0.1) -> DataFrame:
    """Forecast time to cutoff for machines gaining at least ``min_slope`` volts per minute."""
    # Measure time from the start of the feed, not the epoch, to preserve regression precision.
    feed_start = feed.agg(F.min("received_at")).scalar()
    elapsed_minutes = micros_between(feed_start, "sampleperiod") / to_micros(ONE_MINUTE)
    headroom = greatest(VOLTAGE_CUTOFF - col("latest_voltage"), lit(0.0))
    slope = when(
        F.min("sampleperiod") < F.max("sampleperiod"), regr_slope(VOLTAGE, "minutes")
    )
    return (
        deduplicate_deliveries(feed)
        .where(is_timely() & col(VOLTAGE).isNotNull())
        .withColumn("minutes", elapsed_minutes)
        .groupBy("id_machine")
        .agg(
            count("*").alias("readings"),
            slope.alias("volts_per_minute"),
            max_by(VOLTAGE, _sample_position()).alias("latest_voltage"),
        )
        .where(col("volts_per_minute") >= min_slope)
        .withColumn("minutes_to_cutoff", try_divide(headroom, "volts_per_minute"))
    )


def compute_correlations(feed: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair over readings that have both values."""
    pairs = list(combinations(sorted(SENSORS), 2))
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = (
        unpivot_pairs(deduplicate_deliveries(feed), pairs)
        .groupBy("pair")
        .agg(
            count("*").alias("readings"),
            when(has_variance, coefficient).alias("correlation"),
        )
    )
    labels = ((index, *pair) for index, pair in enumerate(pairs))
    return (
        create_literal_table(
            feed.sparkSession, labels, "pair int, sensor_a string, sensor_b string"
        )
        .join(correlations, "pair", "left")
        .fillna(0, ["readings"])
        .drop("pair")
    )


def estimate_quantiles_by_country(
    readings: DataFrame, devices: DataFrame, percentiles: Sequence[int] = (1, 50, 99)
) -> DataFrame:
    """Estimate each sensor's percentiles per country using a two-stage KLL sketch merge."""
    sketches = (
        lookup_join(readings, devices.select("id_machine", "country"), "id_machine")
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("country", "lane")
        .agg(
            *(kll_sketch_agg_double(name, _SKETCH_SIZE).alias(name) for name in SENSORS)
        )
        .unpivot("country", list(SENSORS), "sensor", "sketch")
        .groupBy("country", "sensor")
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    estimates = (
        named_struct(
            pct=lit(percentile),
            estimate=kll_sketch_get_quantile_double("sketch", lit(percentile / 100)),
        )
        for percentile in percentiles
    )
    return (
        sketches.withColumn("value_count", kll_sketch_get_n_double("sketch"))
        .select("*", inline(when(col("value_count") > 0, array(*estimates))))
        .select("country", "sensor", "pct", "value_count", "estimate")
    )
