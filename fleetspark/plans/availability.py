"""Jobs that monitor machine availability and reporting activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetspark.functions.clock import TICK
from fleetspark.operators import availability
from fleetspark.operators.readings import filter_recent
from fleetspark.plans.inputs import REPORT_TIME, Inputs


def machine_last_seen(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
) -> DataFrame:
    """Return the last-seen time of each machine with a recent reading."""
    recent_readings = filter_recent(Inputs(spark, data_dir).readings(), as_of, lookback)
    return availability.summarize_activity(recent_readings).select(
        "id_machine", "last_seen", "readings"
    )


def silent_machines(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
) -> DataFrame:
    """Find registered machines that have no recent reading and so are not shown on the map."""
    inputs = Inputs(spark, data_dir)
    return availability.find_silent_machines(
        inputs.devices(), inputs.history(), as_of, lookback
    )


def unregistered_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the machines that send readings but have no device document."""
    inputs = Inputs(spark, data_dir)
    return availability.find_unregistered_machines(inputs.devices(), inputs.history())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticks that each machine missed between its readings."""
    return availability.reporting_gaps(Inputs(spark, data_dir).history())


def arrival_lag_by_minute(
    spark: SparkSession, data_dir: str, *, late_after: timedelta = TICK
) -> DataFrame:
    """Measure the latency from sampling to storage and count late readings."""
    return availability.summarize_arrival_lag(
        Inputs(spark, data_dir).history(), late_after
    )


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting machines, per minute and cumulatively."""
    return availability.estimate_active_machines(Inputs(spark, data_dir).history())


def approx_chatty_machines(
    spark: SparkSession, data_dir: str, *, percent: float = 1.0
) -> DataFrame:
    """Find heavy-hitter machine ids in the feed, such as one shared by unconfigured units."""
    return availability.find_chatty_machines(
        Inputs(spark, data_dir).table("sensor_feed"), percent
    )
