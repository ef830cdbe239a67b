"""Parquet read and write helpers with the library's default options."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetspark.session import TIMESTAMP_PUSHDOWN_SETTINGS, using_settings

# Zstandard compresses documents to half the size Snappy does, at the same speed. Row groups are
# capped because a task reads at least one, and documents compress so well that a default-sized
# row group would hold millions of them.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "65536"}


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return writer options for a per-row-group Bloom filter, sized by the column's cardinality.

    Dictionary encoding is disabled: it makes Parquet omit the filter and is far slower to search.
    """
    return {
        f"parquet.enable.dictionary#{column}": "false",
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "7",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(128 * 1024),
    }


def save_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a DataFrame to a new directory as Parquet."""
    writer = df.write.options(**PARQUET_OPTIONS, **(options or {})).partitionBy(
        *partition_by
    )
    with using_settings(df.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
        writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the schema's columns in schema order, including any that are partition columns."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new directory and return a DataFrame over the written files."""
    save_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, path, df.schema)
