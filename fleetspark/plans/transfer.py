"""Export, import and migration of collections."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from fleetspark.functions.clock import TICK, as_of_timestamp
from fleetspark.functions.json_fields import TEXT, parse_object, with_json_fields
from fleetspark.functions.json_text import (
    DATE_WRAPPER,
    ID_WRAPPER,
    field_count,
    extract_wrapped_string,
)
from fleetspark.functions.markers import ALERT_THRESHOLD, marker_style
from fleetspark.operators import transfer
from fleetspark.operators.cutover import CollectionMigration
from fleetspark.operators.devices import (
    STORED_TABLE,
    add_location,
    open_device_table,
    store_device_table,
    write_device_table,
)
from fleetspark.operators.loader import Loader
from fleetspark.operators.readings import with_machine_id
from fleetspark.operators.register import sync_table
from fleetspark.plans.inputs import (
    AFTER_FEED_TIME,
    PRODUCTION_MODEL,
    REPORT_TIME,
    Inputs,
)
from fleetspark.schemas import BODY
from fleetspark.session import (
    CONCURRENT_WRITER_SETTINGS,
    run_concurrently,
    using_settings,
)
from fleetspark.sources.catalog import get_internal_table_name
from fleetspark.sources.json_lines import read_lines
from fleetspark.sources.scratch import scratch_folder
from fleetspark.sources.store import Store
from fleetspark.sources.tables import read_table, repartition_for_parsing


def _read_export_lines(
    spark: SparkSession, data_dir: str, export: str | None
) -> DataFrame:
    if export:
        return read_lines(spark, export)
    return repartition_for_parsing(read_table(spark, data_dir, "device_export"))


def export_devices(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export the devices as JSON Lines and return the lines read back from the output."""
    devices_df = read_table(spark, data_dir, "devices")
    folder = transfer.export_collection(
        devices_df, Store(spark, target), transfer.DATE_FIELDS["devices"]
    )
    line = col("line_text")
    wrapped = col("wrapped")
    return (
        with_json_fields(read_lines(spark, folder), {"id_machine": TEXT}, "line_text")
        .withColumn("wrapped", parse_object(line, "_id variant, serviced variant"))
        .select(
            extract_wrapped_string(wrapped["_id"], ID_WRAPPER).alias("oid"),
            extract_wrapped_string(wrapped["serviced"], DATE_WRAPPER).alias("serviced"),
            "id_machine",
            field_count(line).alias("field_count"),
            line,
        )
    )


def import_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    as_of: datetime | None = REPORT_TIME,
    target: str | None = None,
) -> DataFrame:
    """Load an export into a new collection, rejecting malformed lines and duplicate IDs.

    ``export`` is a JSON Lines file or folder. If omitted, the ``device_export`` table is read.
    """
    lines_df = _read_export_lines(spark, data_dir, export)
    imported_df = transfer.import_collection(
        lines_df, Store(spark, target), as_of
    ).collection
    output_fields = ("id_machine", "state", "serviced")
    return with_json_fields(imported_df, dict.fromkeys(output_fields, TEXT)).select(
        "id",
        "created_on",
        *output_fields,
        field_count(col(BODY)).alias("field_count"),
        BODY,
    )


def import_upsert_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    as_of: datetime | None = REPORT_TIME,
    target: str | None = None,
) -> DataFrame:
    """Upsert a newer export into the target, which is initialized with a copy of the devices."""
    store = Store(spark, target)
    Loader(store).start_from(collection=read_table(spark, data_dir, "devices"))
    merged_df = transfer.merge_export(
        _read_export_lines(spark, data_dir, export), store, as_of
    )
    output_fields = ("id_machine", "state", "city", "serviced")
    return with_json_fields(merged_df, dict.fromkeys(output_fields, TEXT)).select(
        "id", "action", "created_on", *output_fields
    )


def reconcile_export(
    spark: SparkSession, data_dir: str, *, export: str | None = None
) -> DataFrame:
    """Return the field-level differences between a newer export and the stored devices."""
    latest_df = transfer.get_latest_versions(
        transfer.extract_line_ids(_read_export_lines(spark, data_dir, export))
    )
    return transfer.diff_fields(read_table(spark, data_dir, "devices"), latest_df)


def sync_device_table(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    name: str | None = None,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    target: str | None = None,
) -> DataFrame:
    """Sync the typed device table with a newer export and return the outcome for each machine.

    ``name`` is the catalog name that SQL queries and the map continue to read. If that table does
    not exist, it is initialized from the target's stored table, falling back to the valid devices.
    ``located_readings`` counts the machine's current readings that have a location after the sync.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    name = name or get_internal_table_name(spark, f"{store.root}/{STORED_TABLE}")
    if not spark.catalog.tableExists(name):
        if store.last(STORED_TABLE) < 0:
            store_device_table(inputs.valid_devices(), store)
        open_device_table(store, name)
    changes_df = sync_table(_read_export_lines(spark, data_dir, export), store, name)
    located_df = add_location(inputs.current(as_of, lookback), spark.table(name))
    counts_df = located_df.groupBy("id_machine").agg(
        count("lon").alias("located_readings")
    )
    return (
        changes_df.join(spark.table(name), "id_machine", "left")
        .join(counts_df, "id_machine", "left")
        .fillna(0, ["located_readings"])
    )


def migrate_collections(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    keep_arrivals: bool = True,
    transfer_folder: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Migrate devices and readings via export and import, and return source/target mismatches.

    Arrival timestamps are preserved so that historical readings are not treated as current. If
    ``keep_arrivals`` is false, every arrival timestamp is set to ``as_of``.
    """
    transfer_folder = transfer_folder or scratch_folder(spark, "transfer")
    target = target or scratch_folder(spark, "migrated")

    def migrate(name: str) -> DataFrame:
        source_df = read_table(spark, data_dir, name)
        transfer_store, target_store = (
            Store(spark, f"{root}/{name}") for root in (transfer_folder, target)
        )
        date_fields = transfer.DATE_FIELDS[name]
        folder = transfer.export_collection(
            repartition_for_parsing(source_df),
            transfer_store,
            date_fields,
            keep_arrivals,
            gzip=True,
        )
        imported = transfer.import_collection(
            read_lines(spark, folder), target_store, as_of, keep_arrivals
        )
        diff_df = transfer.compare_collections(source_df, imported.collection)
        return diff_df.select(lit(name).alias("collection_name"), "*")

    with using_settings(spark, CONCURRENT_WRITER_SETTINGS):
        devices_diff_df, readings_diff_df = run_concurrently(
            spark, migrate, ["devices", "device_metrics"]
        )
    return devices_diff_df.union(readings_diff_df)


def _count_readings_by_outcome(migration: CollectionMigration) -> DataFrame:
    """Count each machine's readings that were ``moved``, ``rejected``, or ``loaded`` afterwards."""
    dfs_by_outcome = {
        "old": migration.old.read(),
        "rejected": migration.rejected(),
        "loaded": migration.loaded_since(),
    }
    old_df, rejected_df, loaded_df = (
        with_machine_id(df).select("id_machine", lit(outcome).alias("fate"))
        for outcome, df in dfs_by_outcome.items()
    )
    count_exprs = (
        count_if(col("fate") == outcome).alias(outcome) for outcome in dfs_by_outcome
    )
    moved_count = (col("old") - col("rejected")).alias("moved")
    totals_df = (
        old_df.union(rejected_df)
        .union(loaded_df)
        .groupBy("id_machine")
        .agg(*count_exprs)
    )
    return totals_df.select("id_machine", moved_count, "rejected", "loaded")


def cut_over_to_new_store(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    old: str | None = None,
    transfer_folder: str | None = None,
    target: str | None = None,
    switch_at: datetime = datetime(2021, 9, 1, 0, 20, tzinfo=UTC),
    copy_for: timedelta = timedelta(minutes=5),
    as_of: datetime | None = AFTER_FEED_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Cut the live system over from the ``old`` store to the target and build the map from it.

    The old store is initialized with the data folder's collections. The bulk copy runs while the
    loader ingests the last ``copy_for`` of the feed before ``switch_at``. That delta is then copied
    incrementally, the stores are reconciled, and ingestion resumes in the target. Returns one row
    per machine with its reading counts by outcome and its map marker. The job is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    feed_df = inputs.feed(source)
    model = inputs.model(model_name)
    roots = [Store(spark, root).root for root in (old, transfer_folder, target)]
    names = ["devices", "device_metrics"]
    devices, readings = migrations = [
        CollectionMigration(name, *(Store(spark, f"{root}/{name}") for root in roots))
        for name in names
    ]
    received_at = col("received_at")
    loader = Loader(readings.old.store)
    with using_settings(spark, CONCURRENT_WRITER_SETTINGS):
        if not readings.is_verified():
            for name, migration in zip(names, migrations, strict=True):
                if not migration.old.exists():
                    Loader(migration.old.store).start_from(
                        collection=inputs.table(name)
                    )
            loader.append(
                feed_df.where(received_at < as_of_timestamp(switch_at - copy_for))
            )
            load_remaining = partial(
                loader.append, feed_df.where(received_at < as_of_timestamp(switch_at))
            )
            run_concurrently(
                spark,
                lambda task: task(),
                [readings.catch_up, devices.catch_up, load_remaining],
            )
            readings.catch_up()
            for migration in migrations:
                migration.verify()
        Loader(readings.new.store).append(
            feed_df.where(received_at >= as_of_timestamp(switch_at))
        )

    target_inputs = Inputs(spark, roots[2])
    max_probability = F.max("failure_probability")
    styles_df = (
        model.score(target_inputs.current(as_of, lookback))
        .groupBy("id_machine")
        .agg(marker_style(max_probability, threshold).alias("style"))
    )
    device_table = write_device_table(
        target_inputs.devices(), Store(spark, target_inputs.data_dir)
    )
    return add_location(
        _count_readings_by_outcome(readings).join(styles_df, "id_machine", "left"),
        device_table,
    )
