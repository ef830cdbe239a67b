"""Validation, aggregation and auditing of the loaders' throughput log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    assert_true,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    struct,
    try_divide,
    try_subtract,
    when,
)

from fleetspark.functions.basics import any_of, finite, named_struct
from fleetspark.functions.clock import (
    ONE_MINUTE,
    TICK,
    micros_between,
    interval_index,
    interval_start,
)
from fleetspark.operators.ordering import Blocks, previous_non_null, with_running_totals
from fleetspark.schemas import BODY

MEBIBYTE = 1024 * 1024

# Required log columns, mapped to the error message for a missing value.
REQUIRED_FIELDS = {
    "origin": "Origin is required",
    "total": "Total number of documents is required",
    "docs_per_second": "Number of documents loaded per second is required",
    "mega_bytes_per_second": "Mega Bytes of documents loaded per second is required",
}


def _is_missing(name: str) -> Column:
    value = col(name)
    return value.isNull() | (value == "") if name == "origin" else value.isNull()


def _missing_fields() -> Column:
    errors = (
        when(
            _is_missing(name), named_struct(field_name=lit(name), message=lit(message))
        )
        for name, message in REQUIRED_FIELDS.items()
    )
    return array_compact(array(*errors))


def _is_valid() -> Column:
    return ~any_of(map(_is_missing, REQUIRED_FIELDS))


def filter_valid_entries(log: DataFrame) -> DataFrame:
    """Return the log entries that have all required fields."""
    return log.where(_is_valid())


def filter_invalid_entries(log: DataFrame) -> DataFrame:
    """Return invalid log entries, with field names and error messages in ``missing_fields``."""
    return log.where(~_is_valid()).withColumn("missing_fields", _missing_fields())


def require_valid(log: DataFrame) -> DataFrame:
    """Add an assertion so that any job reading an invalid entry fails with its error messages."""
    messages = array_join(_missing_fields()["message"], "; ")
    return log.where(assert_true(_is_valid(), messages).isNull())


def _latest_entry() -> Column:
    return F.max(struct("logged_at", "total"))


def latest_total(log: DataFrame) -> DataFrame:
    """Return one row with the latest valid entry's ``total`` and ``logged_at``, or 0 and null."""
    return filter_valid_entries(log).agg(
        coalesce(_latest_entry()["total"], lit(0)).alias("total"),
        _latest_entry()["logged_at"].alias("logged_at"),
    )


def batch_size_aggregates() -> list[Column]:
    """Return aggregates for the document count (``docs``) and total size (``body_bytes``)."""
    body_bytes = coalesce(F.sum(octet_length(BODY)), lit(0))
    return [count("*").alias("docs"), body_bytes.alias("body_bytes")]


def throughput_rates(seconds: Column) -> dict[str, Column]:
    """Compute documents and MiB per second from the batch size columns; null for zero duration."""
    return {
        "docs_per_second": try_divide("docs", seconds),
        "mega_bytes_per_second": try_divide(col("body_bytes") / MEBIBYTE, seconds),
    }


def compute_tick_statistics(collection: DataFrame) -> DataFrame:
    """Compute batch size, duration, throughput and running document total per arrival tick."""
    elapsed_us = micros_between(F.min("created_on"), F.max("created_on"))
    tick_stats = (
        collection.groupBy(interval_start("created_on", TICK).alias("tick_start"))
        .agg(*batch_size_aggregates(), elapsed_us.alias("elapsed_us"))
        .withColumns(throughput_rates(col("elapsed_us") / 1e6))
    )
    return with_running_totals(tick_stats, "tick_start", {"total": col("docs")})


def _filter_timestamped_entries(log: DataFrame) -> DataFrame:
    return filter_valid_entries(log).where(col("logged_at").isNotNull())


def audit_log_entries(log: DataFrame) -> DataFrame:
    """Find entries that follow a loader ``pause``, or whose total ``fell`` or ``stalled``."""
    entries = _filter_timestamped_entries(log).select(
        "origin", "logged_at", "total", "id"
    )
    blocks = Blocks.of(entries, "origin", ["logged_at", "total", "id"])
    with_previous = blocks.look_back(
        entries,
        {
            "previous_at": previous_non_null("logged_at"),
            "previous_total": previous_non_null("total"),
        },
    )
    total = col("total")
    previous_total = col("previous_total")
    issues = array(
        when(
            interval_index("logged_at", TICK) - interval_index("previous_at", TICK) > 1,
            "pause",
        ),
        when(total < previous_total, "fell").when(total == previous_total, "stalled"),
    )
    return with_previous.select(
        "id",
        explode(issues).alias("issue"),
        "origin",
        "logged_at",
        "previous_at",
        try_subtract(total, previous_total).alias("total_change"),
    ).where(col("issue").isNotNull())


def summarize_log_by_minute(log: DataFrame) -> DataFrame:
    """Aggregate rates and the latest total per loader and minute, ignoring non-finite rates."""
    docs_rate = finite(col("docs_per_second"))
    mib_rate = finite(col("mega_bytes_per_second"))
    return (
        _filter_timestamped_entries(log)
        .groupBy(
            "origin", interval_start("logged_at", ONE_MINUTE).alias("minute_start")
        )
        .agg(
            count("*").alias("entries"),
            avg(docs_rate).alias("mean_docs_per_second"),
            F.max(docs_rate).alias("peak_docs_per_second"),
            avg(mib_rate).alias("mean_mega_bytes_per_second"),
            _latest_entry()["total"].alias("last_total"),
        )
    )
