"""Storage layout for readings: minute partitioning, clustering by recency and retention."""

from datetime import datetime, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    octet_length,
    raise_error,
    spark_partition_id,
    timestamp_seconds,
    unix_date,
    unix_micros,
)

from fleetspark.functions.basics import named_struct
from fleetspark.functions.clock import (
    ONE_DAY,
    ONE_MINUTE,
    as_of_timestamp,
    lookback_start,
    parse_day,
    interval_index,
)
from fleetspark.operators.readings import with_machine_id
from fleetspark.schemas import BODY, MINUTE
from fleetspark.sources.catalog import require_external
from fleetspark.sources.store import Store

# All rows that arrived before this date share one partition.
PARTITION_FLOOR = "01-SEP-2021"

# Shuffle before a partitioned write if each task would otherwise write more files than this.
_MAX_FILES_PER_TASK = 32
_PARTITIONS_PER_STATEMENT = 100


def _partition_minute(timestamp: Column | str, floor: str) -> Column:
    floor_day = coalesce(
        parse_day(lit(floor)),
        raise_error(f"{floor!r} is not a day such as {PARTITION_FLOOR}"),
    )
    floor_minute = unix_date(floor_day).cast("bigint") * (ONE_DAY // ONE_MINUTE)
    return greatest(interval_index(timestamp, ONE_MINUTE), floor_minute - 1)


def with_minute_partition(rows: DataFrame, floor: str = PARTITION_FLOOR) -> DataFrame:
    """Add the partition column: ``created_on`` in minutes since the epoch.

    Rows before ``floor`` are clamped to the minute just before it. The column is therefore
    non-decreasing over time, so a single lower bound prunes partitions correctly.
    """
    return rows.withColumn(MINUTE, _partition_minute("created_on", floor))


def filter_created_between(
    partitioned: DataFrame,
    start: datetime | None,
    end: datetime | None,
    floor: str = PARTITION_FLOOR,
) -> DataFrame:
    """Return the rows created in ``[start, end)``, using partition pruning."""
    created_on = col("created_on")
    minute = col(MINUTE)
    if start:
        first_minute = interval_index(as_of_timestamp(start), ONE_MINUTE)
        partitioned = partitioned.where(
            (created_on >= as_of_timestamp(start)) & (minute >= first_minute)
        )
    if end:
        last_minute = _partition_minute(
            as_of_timestamp(end - timedelta.resolution), floor
        )
        partitioned = partitioned.where(
            (created_on < as_of_timestamp(end)) & (minute <= last_minute)
        )
    return partitioned


def partition_end() -> Column:
    """Return the exclusive upper bound of a row's partition."""
    return timestamp_seconds((col(MINUTE) + 1) * ONE_MINUTE.seconds).alias(
        "partition_end"
    )


def arrange_by_minute(collection: DataFrame, floor: str = PARTITION_FLOOR) -> DataFrame:
    """Add the partition column and rebalance if needed to avoid writing many small files.

    A collection is normally stored in arrival order, so each task covers few minutes and no shuffle
    is needed. Checking this scans only the timestamp column. Scattered minutes get a rebalance
    hint, which, unlike ``repartition``, splits a skewed minute across several tasks.
    """
    rows = with_minute_partition(collection, floor)
    num_files, num_tasks, num_minutes = (
        rows.select(spark_partition_id().alias("task"), MINUTE)
        .distinct()
        .agg(count("*"), count_distinct("task"), count_distinct(MINUTE))
        .first()
    )
    needs_rebalance = num_files > num_minutes + num_tasks * _MAX_FILES_PER_TASK
    return rows.hint("rebalance", MINUTE) if needs_rebalance else rows


def arrange_by_recency(
    collection: DataFrame, floor: str = PARTITION_FLOOR
) -> DataFrame:
    """Add the partition and machine id columns; sort each minute newest first, then by machine.

    Range partitioning by time lets lookups skip whole files using their min/max statistics.
    Files are not clustered by machine, so machine lookups rely on Bloom filters.
    """
    newest_first = desc("created_on")
    range_partitioned = collection.repartitionByRange(newest_first, "id")
    return with_machine_id(
        with_minute_partition(range_partitioned, floor)
    ).sortWithinPartitions(MINUTE, newest_first, asc_nulls_last("id_machine"), "id")


def compute_partition_sizes(partitioned: DataFrame) -> DataFrame:
    """Compute the row count, time range and total body size in bytes of each partition."""
    return partitioned.groupBy(partition_end()).agg(
        count("*").alias("readings"),
        F.min("created_on").alias("first_created"),
        F.max("created_on").alias("last_created"),
        F.sum(octet_length(BODY)).alias("body_bytes"),
    )


def compute_partition_bounds(clustered: DataFrame) -> DataFrame:
    """Compute each partition's row and machine counts and its first and last row by recency."""
    sort_key = named_struct(
        age=-unix_micros("created_on"),
        unknown=col("id_machine").isNull(),
        machine="id_machine",
        id="id",
    )
    per_machine = clustered.groupBy(MINUTE, "id_machine").agg(
        count("*").alias("readings"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    first, last = F.min("first"), F.max("last")
    return per_machine.groupBy(partition_end()).agg(
        F.sum("readings").alias("readings"),
        count("id_machine").alias("machines"),
        first["id"].alias("first_id"),
        first["machine"].alias("first_machine"),
        last["id"].alias("last_id"),
        last["machine"].alias("last_machine"),
    )


def archive_expired(
    live_table: str, archive: Store, retention: timedelta, as_of: datetime | None = None
) -> list[int]:
    """Move the partitions that ended at least ``retention`` ago to the store's ``archive`` table.

    The archive is committed first and skips rows it already contains, so retrying an interrupted
    run neither loses nor duplicates data. The partitions are then dropped from the live table,
    which must be external. Returns the dropped minutes, whose directories can now be deleted.
    """
    spark = archive.spark
    require_external(spark, live_table)
    cutoff_minute = interval_index(lookback_start(as_of, retention), ONE_MINUTE)
    expired = spark.table(live_table).where(col(MINUTE) < cutoff_minute)
    minutes = sorted(row[MINUTE] for row in expired.select(MINUTE).distinct().collect())
    if not minutes:
        return []
    archived = archive.read("archive", expired.schema).where(col(MINUTE) >= minutes[0])
    archive.append("archive", expired.join(archived, "id", "left_anti"), [MINUTE])
    for batch in batched(minutes, _PARTITIONS_PER_STATEMENT):
        partition_specs = ", ".join(
            f"PARTITION ({MINUTE} = {minute})" for minute in batch
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:live) DROP IF EXISTS {partition_specs}",
            {"live": live_table},
        )
    return minutes
