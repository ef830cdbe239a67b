"""Deduplication and validation of the incoming feed, which may redeliver readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from fleetspark.functions.basics import finite
from fleetspark.functions.clock import to_micros, micros_between
from fleetspark.schemas import SENSORS

# A larger gap between sample time and arrival time indicates clock skew or a stale reading.
CLOCK_TOLERANCE = timedelta(seconds=60)

# The order in which a machine took its readings.
SAMPLE_ORDER = ("sampleperiod", "reading_no")


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Keep the first delivery of each reading and set NaN and infinite sensor values to null.

    Spark keeps one row per reading in each task before the shuffle, so a heavily redelivered
    reading does not cause partition skew.
    """
    arrival_window = Window.partitionBy("reading_no").orderBy("received_at")
    return (
        feed.withColumn("delivery", row_number().over(arrival_window))
        .where(col("delivery") == 1)
        .drop("delivery")
        .withColumns(
            {name: finite(col(name)) for name in feed.columns if name in SENSORS}
        )
    )


def has_machine_and_sample_time() -> Column:
    """Return whether a reading has a non-null machine id and sample time."""
    return col("id_machine").isNotNull() & col("sampleperiod").isNotNull()


def is_timely(tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Return whether a reading has a machine id and was sampled within ``tolerance`` of arrival.

    The result is never null.
    """
    return has_machine_and_sample_time() & (
        F.abs(micros_between("sampleperiod", "received_at")) <= to_micros(tolerance)
    )
