"""Parse stored reading documents into typed columns and query each machine's latest readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetspark.functions.clock import ONE_MINUTE, TICK, lookback_start, interval_index
from fleetspark.functions.json_fields import NUMBER, TEXT, TIME, with_json_fields
from fleetspark.operators.keyed import newest_in_one_pass
from fleetspark.schemas import BODY, FEATURES, MINUTE, SENSORS, VIEW_NAMES

READING_FIELDS = {"id_machine": TEXT, "sampleperiod": TIME} | dict.fromkeys(
    SENSORS, NUMBER
)
CURRENT_VIEW = "device_metrics_view"


def with_machine_id(documents_df: DataFrame) -> DataFrame:
    """Extract ``id_machine`` from device or reading documents, unless the column already exists."""
    if "id_machine" in documents_df.columns:
        return documents_df
    return with_json_fields(documents_df, {"id_machine": TEXT})


def parse_readings(documents_df: DataFrame) -> DataFrame:
    """Replace the body with machine ID, sample time and sensor columns, using document names."""
    return with_json_fields(documents_df.drop("id_machine"), READING_FIELDS).drop(BODY)


def flatten(documents_df: DataFrame) -> DataFrame:
    """Replace the body with machine ID, sample time and sensor columns, using view names."""
    return parse_readings(documents_df).withColumnsRenamed(VIEW_NAMES)


def filter_recent(
    documents_df: DataFrame, as_of: datetime | None = None, lookback: timedelta = TICK
) -> DataFrame:
    """Return documents that arrived at or after ``as_of`` (default: now) minus ``lookback``.

    There is no upper bound. Spark cannot derive a partition filter from the time filter, so both
    are applied when the collection is partitioned by minute.
    """
    start = lookback_start(as_of, lookback)
    is_recent = col("created_on") >= start
    if MINUTE in documents_df.columns:
        is_recent &= col(MINUTE) >= interval_index(start, ONE_MINUTE)
    return documents_df.where(is_recent)


def get_current_readings(
    documents_df: DataFrame, as_of: datetime | None = None, lookback: timedelta = TICK
) -> DataFrame:
    """Return each machine's latest readings within the lookback, flattened and including ties.

    Each body is parsed once, in the scan stage, and only typed columns are shuffled.
    """
    return newest_in_one_pass(
        flatten(filter_recent(documents_df, as_of, lookback)),
        "id_machine",
        "created_on",
    )


def register_current_view(
    documents_df: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = TICK,
    view_name: str = CURRENT_VIEW,
) -> DataFrame:
    """Create or replace a temp view of machine IDs and current sensor values, and return it.

    Without ``as_of``, the lookback is relative to the time the view is queried.
    """
    current_df = get_current_readings(documents_df, as_of, lookback).select(
        "id_machine", *FEATURES
    )
    current_df.createOrReplaceTempView(view_name)
    return documents_df.sparkSession.table(view_name)
