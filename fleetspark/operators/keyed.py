"""Skew-tolerant joins and per-key row selection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join rows with possibly skewed keys to a lookup table with one row per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions.
    Skew join optimisation requires both sides to read directly from a shuffle, which an aggregated
    table does not. Adding the key hash to the join keys forces a separate shuffle on each side.
    """
    # Hashes are type-dependent, so equal keys of different types would not match without a cast.
    dtypes = dict(rows.dtypes)
    cast_keys = (col(key).try_cast(dtypes[key]) for key in keys)
    return (
        rows.withColumn("key_hash", xxhash64(*keys))
        .join(
            lookup.withColumn("key_hash", xxhash64(*cast_keys)),
            ["key_hash", *keys],
            how,
        )
        .drop("key_hash")
    )


def anti_join_aggregated(
    aggregated: DataFrame, excluded: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``aggregated`` (one per key) whose key is not in ``excluded``.

    Uses a left join and a null filter, because Catalyst would push an anti join below the
    aggregation and shuffle a hot key's raw rows.
    """
    excluded_keys = excluded.select(key, lit(True).alias("is_listed"))
    return (
        aggregated.join(excluded_keys, key, "left")
        .where(isnull("is_listed"))
        .drop("is_listed")
    )


def newest_per_key(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Return the latest rows for each non-null key, keeping ties.

    A ranking window would send all of a key's tied rows to one task, so the maximum time is
    pre-aggregated and joined back instead.
    """
    max_times = rows.groupBy(key).agg(F.max(time).alias(time))
    return rows.join(max_times, [key, time], "left_semi").select(*rows.columns)


def newest_in_one_pass(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Return the same rows as ``newest_per_key``, for input too expensive to compute twice.

    Each task keeps only its latest rows per key before the shuffle, so a hot key causes skew only
    if it has many ties.
    """
    rank = F.rank().over(Window.partitionBy(key).orderBy(desc(time)))
    ranked = rows.where(isnotnull(key)).withColumn("recency", rank)
    return ranked.where("recency = 1").drop("recency")


def filter_unique_key_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is non-null and occurs exactly once."""
    value_aggs = (first(name).alias(name) for name in rows.columns if name != key)
    return (
        rows.where(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("rows_with_key"), *value_aggs)
        .where(col("rows_with_key") == 1)
        .select(*rows.columns)
    )


def find_duplicate_keys(rows: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the non-null keys that occur more than once, with their row counts."""
    counts = (
        rows.where(col(key).isNotNull()).groupBy(key).agg(count("*").alias(count_col))
    )
    return counts.where(col(count_col) > 1)
