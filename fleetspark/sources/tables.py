"""Readers for the input tables in a data directory, using their declared schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from fleetspark.functions.basics import nested_literal
from fleetspark.schemas import BODY, INPUT_TABLES, MINUTE
from fleetspark.sources import files
from fleetspark.sources.collection import Collection
from fleetspark.sources.store import Store

# Optional session config: repartition documents into this many partitions before parsing.
PARSE_PARTITIONS = "spark.fleetspark.parsePartitions"

# Default maximum input bytes per micro-batch.
BATCH_BYTES = 4 * 1024**3

_STORED_COLUMNS = {
    "devices": ("id", "created_on", BODY),
    "device_metrics": ("id", "created_on", BODY, MINUTE),
}


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def list_input_tables(spark: SparkSession, data_dir: str) -> set[str]:
    """Return the names of the input tables present in ``data_dir``."""
    entries = {
        name.removesuffix(".parquet") for name in files.list_names(spark, str(data_dir))
    }
    return entries & INPUT_TABLES.keys()


def find_stored_collection(
    spark: SparkSession, data_dir: str, name: str
) -> Collection | None:
    """Return the collection that jobs have written to ``<data_dir>/<name>``, or None."""
    collection = Collection(Store(spark, f"{str(data_dir).rstrip('/')}/{name}"))
    return collection if name in _STORED_COLUMNS and collection.exists() else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored collection, falling back to the Parquet table. Includes partition columns."""
    if collection := find_stored_collection(spark, data_dir, name):
        return collection.read().select(*_STORED_COLUMNS[name])
    return read_files(spark, table_location(data_dir, name), name)


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the named input table's schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


@dataclass(frozen=True)
class FileSource:
    """Batch and streaming source that reads Parquet files recursively from a path."""

    spark: SparkSession
    location: str
    schema: str

    def present(self) -> DataFrame:
        """Read the existing files as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.location, recursiveFileLookup=True
        )

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read existing and newly arriving files as a streaming DataFrame."""
        path = self.location
        if files.is_file(self.spark, path):
            # The file source rejects a single-file path but accepts a glob matching only that file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(path, recursiveFileLookup=True)


def stored_bytes(df: DataFrame) -> int:
    """Return the size of a table's files from plan statistics, without scanning any rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition by the first column if the session sets ``PARSE_PARTITIONS``.

    Parsing costs far more than reading, so the shuffle is worthwhile when a table has fewer row
    groups than the cluster has cores. Large tables do not need it.
    """
    num_partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(num_partitions), df.columns[0]) if num_partitions else df


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python worker ``createDataFrame`` starts."""
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(records, f"array<struct<{schema}>>"))
    )
