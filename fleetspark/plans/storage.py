"""Maintenance jobs for the readings collection: layout, retention and data quality."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, inline, lit, size, when

from fleetspark.functions.clock import (
    TICK,
    as_of_timestamp,
    micros_between,
    resolve_as_of,
)
from fleetspark.functions.markers import ALERT_THRESHOLD, is_alert
from fleetspark.operators import layout, quality
from fleetspark.operators.history import get_reading_history
from fleetspark.operators.loader import Loader
from fleetspark.operators.readings import (
    READING_FIELDS,
    get_current_readings,
    flatten,
    filter_recent,
    with_machine_id,
)
from fleetspark.plans.inputs import (
    AFTER_FEED_TIME,
    PRODUCTION_MODEL,
    REPORT_TIME,
    Inputs,
)
from fleetspark.schemas import BODY, MINUTE
from fleetspark.sources import files
from fleetspark.sources.collection import Collection
from fleetspark.sources.store import Store
from fleetspark.sources.tables import (
    create_literal_table,
    repartition_for_parsing,
    find_stored_collection,
)


def _rewrite_collection(
    inputs: Inputs,
    target: str | None,
    transform: Callable[[DataFrame], DataFrame],
    only_new: bool = False,
) -> DataFrame:
    """Write the transformed readings to the target collection, which may also be the source."""
    spark = inputs.spark
    source_path = f"{inputs.data_dir}/device_metrics"
    collection = Collection(Store(spark, target))
    if collection.exists() and files.qualify_path(spark, target) == files.qualify_path(
        spark, source_path
    ):
        return collection.reorganize(transform, only_new)
    return collection.replace(transform(inputs.readings()))


def partition_by_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = layout.PARTITION_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Rewrite the readings partitioned by arrival minute and return the partition sizes.

    With ``<data_dir>/device_metrics`` as the target, all subsequent jobs use the new layout, and
    a loader can append concurrently.
    """

    def partition_readings(readings_df: DataFrame) -> DataFrame:
        is_parsed = "id_machine" in readings_df.columns
        return layout.arrange_by_minute(
            readings_df if is_parsed else repartition_for_parsing(readings_df), floor
        )

    return layout.compute_partition_sizes(
        _rewrite_collection(Inputs(spark, data_dir), target, partition_readings)
    )


def cluster_by_recency(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: str = layout.PARTITION_FLOOR,
    only_new: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Rewrite the readings by minute, newest first, so queries for recent readings scan less data.

    With ``<data_dir>/device_metrics`` as the target, this also compacts a running loader's batches;
    ``only_new`` then rewrites only the batches appended since the last compaction.
    """
    transform = partial(layout.arrange_by_recency, floor=floor)
    return layout.compute_partition_bounds(
        _rewrite_collection(Inputs(spark, data_dir), target, transform, only_new)
    )


def reorganize_live_collection(
    spark: SparkSession,
    data_dir: str,
    *,
    reorganize_at: datetime = datetime(2021, 9, 1, 0, 20, 30, tzinfo=UTC),
    as_of: datetime | None = AFTER_FEED_TIME,
    lookback: timedelta = TICK,
    target: str | None = None,
) -> DataFrame:
    """Load part of the feed, reorganize the collection, load the rest, and return partition stats.

    The target is initialized with a copy of the stored readings. Reruns add no duplicates.
    """
    inputs = Inputs(spark, data_dir)
    loader = Loader(Store(spark, target))
    feed_df = inputs.feed()
    collection = Collection(loader.store)
    loader.start_from(collection=inputs.readings())
    loader.append(
        feed_df.where(col("received_at") < as_of_timestamp(reorganize_at)),
        backfill=True,
    )
    collection.reorganize(layout.arrange_by_recency)
    loader.append(feed_df, backfill=True)

    current_df = get_current_readings(collection.read(), as_of, lookback)
    current_counts_df = current_df.groupBy(layout.partition_end()).agg(
        count("*").alias("current_readings")
    )
    by_partition = collection.read().groupBy(layout.partition_end())
    sizes_df = by_partition.agg(
        count("*").alias("readings"),
        count("reading_no").alias("feed_readings"),
        count_distinct("id_machine").alias("machines"),
    )
    return sizes_df.join(current_counts_df, "partition_end", "left").fillna(
        0, ["current_readings"]
    )


def recent_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
) -> DataFrame:
    """Fetch the readings in the lookback window, using partition pruning where available."""
    recent_df = filter_recent(Inputs(spark, data_dir).readings(), as_of, lookback)
    age_us = micros_between("created_on", as_of_timestamp(as_of))
    return with_machine_id(recent_df).select(
        "id", "created_on", "id_machine", age_us.alias("age_us")
    )


def machine_history(
    spark: SparkSession,
    data_dir: str,
    *,
    machines: list[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
    floor: str = layout.PARTITION_FLOOR,
    target: str | None = None,
) -> DataFrame:
    """Fetch the stored readings for ``machines``, defaulting to those currently alerting.

    Scans only the minute partitions from ``start`` (inclusive) to ``end`` (exclusive), and only
    the row groups containing a requested machine. If the data directory has no stored collection,
    its readings are first written to the target.
    """
    inputs = Inputs(spark, data_dir)
    collection = find_stored_collection(spark, data_dir, "device_metrics")
    collection = collection or Collection(Store(spark, target))
    if not collection.exists():
        collection.append(layout.arrange_by_minute(inputs.readings(), floor))
    if machines is None:
        current_df = get_current_readings(collection.read(), as_of, lookback)
        scored_df = inputs.model(model_name).score(current_df)
        machines_df = scored_df.where(is_alert(col("failure_probability"), threshold))
    else:
        machines_df = create_literal_table(
            spark, ([machine_id] for machine_id in machines), "id_machine string"
        )
    return get_reading_history(collection.read(), machines_df, start, end, floor)


def expire_old_minutes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    retention: timedelta = timedelta(minutes=5),
    live_table: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Archive expired minute partitions and return partition sizes for the live and archive tiers.

    The live tier is the target collection, initialized with a copy of the readings, unless
    ``live_table`` names a minute-partitioned external table in the catalog. A loader can append
    concurrently.
    """
    store = Store(spark, target)
    collection = Collection(store)
    if live_table is None:
        Loader(store).start_from(collection=Inputs(spark, data_dir).readings())
        collection.expire(resolve_as_of(as_of) - retention)
    else:
        layout.archive_expired(live_table, store, retention, as_of)

    def summarize_tier(tier: str, readings_df: DataFrame) -> DataFrame:
        sizes_df = layout.compute_partition_sizes(readings_df)
        return sizes_df.select(
            "partition_end", lit(tier).alias("tier"), "readings", "body_bytes"
        )

    live_df = spark.table(live_table) if live_table else collection.read()
    return summarize_tier("archive", collection.archived()).union(
        summarize_tier("live", live_df)
    )


def flatten_metrics(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Parse the full history once into a typed table, partitioned by arrival minute."""
    flattened_df = flatten(Inputs(spark, data_dir).history_by_minute())
    return (
        Store(spark, target).replace("flattened", flattened_df, [MINUTE]).drop(MINUTE)
    )


def collection_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields observed in devices and readings, with their types and frequencies."""

    def profile_collection(name: str) -> DataFrame:
        fields_df = quality.profile_fields(
            repartition_for_parsing(Inputs(spark, data_dir).table(name))
        )
        return fields_df.select(lit(name).alias("collection_name"), "*")

    return profile_collection("devices").union(profile_collection("device_metrics"))


def validate_metrics(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the readings to clean and quarantined partitions and return the schema violations."""
    validated_df = quality.with_schema_violations(
        Inputs(spark, data_dir).history(), READING_FIELDS
    )
    outcome = when(size("problems") == 0, "clean").otherwise("quarantined")
    written_df = Store(spark, target).replace(
        "validated", validated_df.withColumn("outcome", outcome), ["outcome"]
    )
    return written_df.where(col("outcome") == "quarantined").select(
        "id", inline("problems")
    )


def deduplicate_metrics(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rewrite the collection without duplicates caused by retries, and list the removed rows.

    With ``<data_dir>/device_metrics`` as the target, the rewrite counts as a layout change: the
    loader can keep appending, and downstream streaming queries see no new rows.
    """
    store = Store(spark, target)

    def deduplicate(readings_df: DataFrame) -> DataFrame:
        documents_df = repartition_for_parsing(
            readings_df.select("id", "created_on", BODY)
        )
        duplicates_df = store.replace(
            "removed", quality.find_duplicate_readings(documents_df)
        )
        deduplicated_df = readings_df.join(duplicates_df, "id", "left_anti")
        return layout.with_minute_partition(deduplicated_df).hint("rebalance", MINUTE)

    _rewrite_collection(Inputs(spark, data_dir), store.root, deduplicate)
    schema = "id string, id_machine string, sampleperiod timestamp, kept_id string"
    return store.read("removed", schema)
