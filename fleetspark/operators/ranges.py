"""Normal sensor ranges and detection of out-of-range values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from fleetspark.operators.reshape import unpivot_sensors
from fleetspark.schemas import SENSORS, VOLTAGE, VOLTAGE_CUTOFF


@dataclass(frozen=True)
class SensorRange:
    """The normal range [low, high) of a sensor, and whether it is known to drift."""

    low: float
    high: float
    drifts: bool


Ranges = Mapping[str, SensorRange]


def load_ranges(ranges_df: DataFrame) -> dict[str, SensorRange]:
    """Load ranges, keyed by document field name, from a table with one row per sensor."""
    rows = ranges_df.where(col("sensor").isin(*SENSORS)).take(len(SENSORS) + 1)
    ranges = {
        row.sensor: SensorRange(row.low_value, row.high_value, row.drifts)
        for row in rows
    }
    if not len(rows) == len(ranges) == len(SENSORS):
        raise ValueError("the table of ranges must have exactly one row per sensor")
    return {sensor: ranges[sensor] for sensor in SENSORS}


def get_drifting_sensors(ranges: Ranges) -> list[str]:
    """Return the names of the sensors known to drift."""
    return [sensor for sensor, sensor_range in ranges.items() if sensor_range.drifts]


def at_cutoff(value_column: str) -> Column:
    """Return whether a row's ``sensor`` is the voltage and its value is at or above the cutoff."""
    return ((col("sensor") == VOLTAGE) & (col(value_column) >= VOLTAGE_CUTOFF)).alias(
        "at_cutoff"
    )


def check_sensor_ranges(
    readings_df: DataFrame, ranges: Ranges, keep: Sequence[str]
) -> DataFrame:
    """Return each non-null ``sensor_value`` with ``side``: ``low``, ``high`` or null (in range)."""
    values_df = unpivot_sensors(
        readings_df,
        ranges,
        keep,
        sensor_value=col,
        low=lambda sensor: lit(ranges[sensor].low),
        high=lambda sensor: lit(ranges[sensor].high),
    )
    value = col("sensor_value")
    side = when(value < col("low"), "low").when(value >= col("high"), "high")
    return values_df.where(value.isNotNull()).select(
        *keep, "sensor", value, side.alias("side")
    )


def find_out_of_range(readings_df: DataFrame, ranges: Ranges) -> DataFrame:
    """Return one row per reading and sensor whose value is outside the normal range."""
    values_df = check_sensor_ranges(
        readings_df, ranges, keep=["id", "id_machine", "created_on"]
    )
    columns = ("id", "sensor", "id_machine", "created_on", "sensor_value", "side")
    return values_df.dropna(subset="side").select(*columns, at_cutoff("sensor_value"))


def count_breaches_by_state(
    readings_df: DataFrame, devices_df: DataFrame, ranges: Ranges
) -> DataFrame:
    """Count out-of-range values and affected machines per state and sensor.

    Readings are pre-aggregated, so the join processes only one row per machine.
    """
    count_exprs = (
        struct(
            count(sensor).alias("value_count"),
            count_if(col(sensor) < sensor_range.low).alias("too_low"),
            count_if(col(sensor) >= sensor_range.high).alias("too_high"),
        ).alias(sensor)
        for sensor, sensor_range in ranges.items()
    )
    breach_count = col("tally.too_low") + col("tally.too_high")
    return (
        readings_df.groupBy("id_machine")
        .agg(*count_exprs)
        .join(devices_df, "id_machine", "left")
        .unpivot(["id_machine", "country", "state"], list(ranges), "sensor", "tally")
        .where(col("tally.value_count") > 0)
        .groupBy("country", "state", "sensor")
        .agg(
            F.sum("tally.value_count").alias("value_count"),
            F.sum("tally.too_low").alias("too_low"),
            F.sum("tally.too_high").alias("too_high"),
            (F.sum(breach_count) / F.sum("tally.value_count")).alias("breach_share"),
            count(when(breach_count > 0, col("id_machine"))).alias(
                "breaching_machines"
            ),
        )
    )
