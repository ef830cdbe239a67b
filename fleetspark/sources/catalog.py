"""Register folders as catalog tables so that Spark can use their partitioning and bucketing.

Only external tables are modified. Dropping one, or one of its partitions, changes only catalog
metadata and deletes no files. Internal tables are in the ``fleetspark`` database. Each session
registers them from the folders on demand, so no persistent metastore is required.
"""

import hashlib
import re
from collections.abc import Sequence
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetspark.session import using_settings
from fleetspark.sources import files
from fleetspark.sources.parquet import PARQUET_OPTIONS
from fleetspark.sources.store import BATCH, Store

DATABASE = "fleetspark"

_ORIGIN_COMMENT_PREFIX = "Made from "
# Above this many new batches, Spark's parallel partition discovery is faster.
_MAX_INDIVIDUAL_BATCHES = 32
_BULK_ADD_PARTITION_SETTINGS = {"spark.sql.addPartitionInBatch.size": str(2**31 - 1)}

# Per-application cache of catalog registrations, shared by streams and concurrent jobs.
_declared_tables: dict[tuple[str, str], object] = {}
_lock = RLock()


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed on ``key`` into ``count`` files, each sorted by ``key``."""

    key: str
    count: int

    def __str__(self) -> str:
        return f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"


def get_internal_table_name(spark: SparkSession, folder: str) -> str:
    """Return a folder's table name in the internal database, creating the database if needed."""
    with _lock:
        if (
            key := (spark.sparkContext.applicationId, DATABASE)
        ) not in _declared_tables:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
            _declared_tables[key] = True
    digest = hashlib.sha256(files.qualify_path(spark, folder).encode()).hexdigest()
    return f"{DATABASE}.{re.sub('[^a-z0-9]', '_', folder.rpartition('/')[2])}_{digest[:16]}"


def require_external(spark: SparkSession, name: str) -> None:
    """Raise unless the table is external, because dropping a managed table deletes its files."""
    table_type = spark.catalog.getTable(name).tableType
    if table_type != "EXTERNAL":
        raise ValueError(
            f"{name} must be an external table, but it is {table_type.lower()}"
        )


def get_table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's metadata, such as ``Location``, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    return {row.col_name: row.data_type for row in rows}


def mark_origin(spark: SparkSession, name: str, folder: str) -> None:
    """Record the source data folder in the table's comment."""
    sql_args = {
        "name": name,
        "text": _ORIGIN_COMMENT_PREFIX + files.qualify_path(spark, folder),
    }
    spark.sql("COMMENT ON TABLE IDENTIFIER(:name) IS :text", sql_args)


def table_matches_origin(spark: SparkSession, name: str, folder: str) -> bool:
    """Return whether the table exists and is not marked as built from another data folder."""
    if not spark.catalog.tableExists(name):
        return False
    comment = spark.catalog.getTable(name).description or ""
    origin = comment.removeprefix(_ORIGIN_COMMENT_PREFIX)
    return origin in (comment, files.qualify_path(spark, folder))


def _create_table(
    spark: SparkSession, name: str, folder: str, schema: str, layout: object
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) "
        f"USING parquet {layout or ''} LOCATION :folder",
        {"name": name, "folder": files.qualify_path(spark, folder)},
    )


def _drop_table(spark: SparkSession, name: str) -> None:
    require_external(spark, name)
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def replace_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Create or replace a table with an explicit schema over a Parquet folder and return it."""
    if spark.catalog.tableExists(name):
        _drop_table(spark, name)
    _create_table(
        spark, name, folder, schema, partition_by and f"PARTITIONED BY ({partition_by})"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def save_bucketed(rows: DataFrame, folder: str, buckets: BucketSpec) -> None:
    """Write rows to a new folder with one sorted file per bucket."""
    spark = rows.sparkSession
    name = get_internal_table_name(rows.sparkSession, folder)
    writer = rows.repartition(buckets.count, buckets.key).write.options(
        **PARQUET_OPTIONS
    )
    writer = writer.bucketBy(buckets.count, buckets.key).sortBy(buckets.key)
    writer.saveAsTable(name, "parquet", path=files.qualify_path(spark, folder))
    _drop_table(spark, name)


def serve_bucketed(
    spark: SparkSession, name: str, folder: str, schema: str, buckets: BucketSpec
) -> DataFrame:
    """Register a bucketed folder as the table ``name`` and return it.

    An existing table with the same schema and bucketing only has its location updated, so it
    remains queryable throughout.
    """
    expected_bucketing = {
        "Num Buckets": str(buckets.count),
        "Bucket Columns": f"[`{buckets.key}`]",
    }
    if details := get_table_details(spark, name):
        require_external(spark, name)
        schema_matches = spark.table(name).schema == StructType.fromDDL(schema)
        if schema_matches and expected_bucketing.items() <= details.items():
            sql_args = {"name": name, "folder": files.qualify_path(spark, folder)}
            spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_args)
        else:
            _drop_table(spark, name)
    _create_table(spark, name, folder, schema, buckets)
    return spark.table(name)


def _add_partitions(
    store: Store, table: str, name: str, batch_numbers: list[int], depth: int
) -> None:
    folders = (f"{BATCH}={number}" for number in batch_numbers)
    partition_paths = files.partitions(
        store.spark, f"{store.root}/{table}", folders, depth
    )
    if partition_specs := " ".join(
        f"PARTITION ({path.replace('/', ', ')})" for path in partition_paths
    ):
        with using_settings(store.spark, _BULK_ADD_PARTITION_SETTINGS):
            store.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")


def register_batch_table(
    store: Store, table: str, schema: str, partition_by: Sequence[str]
) -> str:
    """Register a catalog table over all batches published so far and return its name.

    The table is partitioned by ``batch`` and then by the given integer columns of the schema. Spark
    prunes those partitions in the catalog, so a query lists only the folders that it reads.
    """
    spark = store.spark
    folder = f"{store.root}/{table}"
    name = get_internal_table_name(spark, folder)

    def list_partitions(batch_number: int) -> list[str]:
        if batch_number < 0:
            return []
        return files.partitions(
            spark, folder, [f"{BATCH}={batch_number}"], len(partition_by)
        )

    with _lock:
        key = (spark.sparkContext.applicationId, name)
        batch_numbers = store.numbers(table, BATCH)
        cached_batch, cached_partitions = _declared_tables.get(key, (-1, None))
        new_batches = [number for number in batch_numbers if number > cached_batch]
        latest_batch = max(batch_numbers, default=-1)
        if (cached_batch, cached_partitions) == (
            state := (latest_batch, list_partitions(latest_batch))
        ):
            return name
        if cached_partitions is None:
            layout = f"PARTITIONED BY ({', '.join([BATCH, *partition_by])})"
            _create_table(spark, name, folder, f"{schema}, {BATCH} bigint", layout)
        # If the last registered batch has changed, the folder has since been cleared or cleaned up.
        if len(new_batches) > _MAX_INDIVIDUAL_BATCHES or (
            cached_partitions and cached_partitions != list_partitions(cached_batch)
        ):
            spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        else:
            _add_partitions(store, table, name, new_batches, len(partition_by))
        _declared_tables[key] = state
    return name


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or atomically redefine a view in the internal database."""
    with _lock:
        key = spark.sparkContext.applicationId, name
        if _declared_tables.get(key) != query:
            exists = spark.catalog.tableExists(name)
            command = "ALTER VIEW" if exists else "CREATE VIEW IF NOT EXISTS"
            spark.sql(f"{command} {name} AS {query}")
            _declared_tables[key] = query
