"""Synchronize the typed device table with newer exports of the device registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from fleetspark.operators import devices, transfer
from fleetspark.session import run_concurrently
from fleetspark.sources import catalog
from fleetspark.sources.scratch import materialize
from fleetspark.sources.store import Store


def diff_device_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two typed tables, returning each ``id_machine`` and its ``action``, even if unchanged."""
    old_row, new_row = col("old"), col("new")
    action = (
        when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "removed")
        .when(old_row == new_row, "unchanged")
        .otherwise("updated")
    )
    row_struct = struct(*new_df.columns)
    return (
        old_df.select("id_machine", row_struct.alias("old"))
        .join(
            new_df.select("id_machine", row_struct.alias("new")), "id_machine", "full"
        )
        .select("id_machine", action.alias("action"))
    )


def sync_table(lines_df: DataFrame, store: Store, table_name: str) -> DataFrame:
    """Sync a catalog table to the valid devices in an export and return the changes.

    Only the last valid line of each document is used. Rejected lines go to the store's
    ``line_quarantine``, and invalid documents to its ``device_quarantine``. The new rows are
    written with the table's existing bucket count and published by a single update of its
    location. If no machine has changed, the table is not modified.
    """
    spark = store.spark
    catalog.require_external(spark, table_name)
    keyed_lines_df = materialize(transfer.extract_line_ids(lines_df))
    latest_df = materialize(transfer.get_latest_versions(keyed_lines_df))
    valid_df = materialize(devices.valid_devices(latest_df))
    tables = {
        "device_changes": diff_device_tables(spark.table(table_name), valid_df),
        "line_quarantine": transfer.get_rejected_lines(keyed_lines_df, keyed_lines_df),
        "device_quarantine": devices.find_invalid_devices(latest_df),
    }
    changes_df, *_ = run_concurrently(
        spark, lambda table: store.replace(table, tables[table]), tables
    )
    if not changes_df.where(col("action") != "unchanged").isEmpty():
        num_buckets = catalog.get_table_details(spark, table_name).get("Num Buckets")
        devices.store_device_table(valid_df, store, num_buckets and int(num_buckets))
        devices.open_device_table(store, table_name)
    return changes_df
