"""Compute corpus-wide document frequencies for each document's hashes.

A corpus has about one shingle per word, and most occur once. Shuffling them as rows to count them
and join the counts back would move several times the corpus size. Instead, documents are hash
partitioned into evenly sized shards. Each shard pre-aggregates its hashes and sends them to their
buckets as packed arrays, four bytes per hash; each bucket sums the counts and returns only hashes
that occur more than once. Even a hash found in every document adds just one entry per shard to
its bucket.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from fleetspark.llm.frames import arrow_schema, to_record_batch
from fleetspark.llm.words import HashIndex, run_starts, slice_batches

SHARD_BYTES = 8 * 1024 * 1024

# Spark tracks a shuffle block for each pair of map and reduce tasks, so the millions of shards
# in a very large corpus have to share tasks.
MAX_TASKS = 32_768

FrequencyLookup = Callable[[np.ndarray], np.ndarray]

_COUNTS_SCHEMA = "shard int, bucket int, hashes binary, counts binary"
_HALF_HASH_BITS = np.uint64(32)
_MAX_COUNT = np.iinfo(np.uint32).max
_BYTES_PER_ROW = 64


def _to_bucket_codes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with the bucket id they map to."""
    bucket = (hashes >> _HALF_HASH_BITS) * np.uint64(num_buckets) >> _HALF_HASH_BITS
    return bucket << _HALF_HASH_BITS | hashes.astype(np.uint32)


def _pack(shards: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> list:
    """Pack entries into columns, with one row per run of the same shard and bucket."""
    buckets = codes >> _HALF_HASH_BITS
    starts = run_starts(shards, buckets)
    spans = list(pairwise([*starts.tolist(), len(codes)]))
    packed = (
        values.astype(np.uint32) for values in (codes, np.minimum(counts, _MAX_COUNT))
    )
    binary_columns = (
        [values[start:end].tobytes() for start, end in spans] for values in packed
    )
    return [shards[starts], buckets[starts], *binary_columns]


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into per-entry arrays of shards, codes and counts."""
    hashes, counts = (table[name].to_pylist() for name in ("hashes", "counts"))
    sizes = np.array([len(blob) // 4 for blob in hashes], dtype=np.int64)
    shards, buckets = (
        np.repeat(table[name].to_numpy(), sizes) for name in ("shard", "bucket")
    )
    codes = buckets.astype(np.uint64) << _HALF_HASH_BITS | np.frombuffer(
        b"".join(hashes), np.uint32
    )
    return shards, codes, np.frombuffer(b"".join(counts), np.uint32).astype(np.int64)


def _sum_bucket_counts(bucket: pa.Table) -> list:
    shards, codes, counts = _unpack(bucket)
    sorted_keys = np.sort(
        codes << _HALF_HASH_BITS | np.arange(len(codes), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    starts = run_starts(sorted_keys >> _HALF_HASH_BITS)
    totals = np.add.reduceat(counts[order], starts)
    counts[order] = np.repeat(totals, np.diff(starts, append=len(order)))
    is_shared = counts > 1
    return _pack(shards[is_shared], codes[is_shared], counts[is_shared])


def _build_frequency_lookup(totals: pa.Table, num_buckets: int) -> FrequencyLookup:
    _, codes, counts = _unpack(totals)
    order = np.argsort(codes)
    index, counts = HashIndex(codes[order]), counts[order]

    def get_frequencies(hashes: np.ndarray) -> np.ndarray:
        hash_idx, count_idx = index.find(_to_bucket_codes(hashes, num_buckets))
        frequencies = np.ones(len(hashes), dtype=np.int64)
        frequencies[hash_idx] = counts[count_idx]
        return frequencies

    return get_frequencies


def map_with_frequencies(
    texts: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    map_fn: Callable[[pa.RecordBatch, FrequencyLookup], Sequence],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
    max_tasks: int = MAX_TASKS,
) -> DataFrame:
    """Count ``hash_fn`` hashes across all texts, then map each batch to the columns of ``schema``.

    ``map_fn`` receives a frequency lookup for its batch's hashes. Frequencies are consistent across
    tasks and never undercounted. They are overcounted when two hashes in a bucket collide on their
    lower 32 bits; the bucket count scales with the corpus, keeping this below 0.1% of hashes.

    Shards and buckets are distributed over at most ``max_tasks`` tasks. Each task processes them
    one at a time, so it needs about 15 times ``shard_bytes`` of memory however many it is assigned.
    """
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
    )
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(math.ceil(total_bytes / shard_bytes), shuffle_partitions)
    counts_schema = arrow_schema(_COUNTS_SCHEMA)
    output_schema = arrow_schema(schema)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(min(num_shards, max_tasks), col(key)).groupBy(key)

    def count_hashes(shard: pa.Table) -> pa.Table:
        codes = np.concatenate(
            [
                _to_bucket_codes(hash_fn(batch), num_shards)
                for batch in slice_batches(shard.to_batches())
            ]
        )
        codes.sort()
        starts = run_starts(codes)
        shard_ids = np.full(len(starts), shard["shard"][0].as_py(), dtype=np.int32)
        columns = _pack(shard_ids, codes[starts], np.diff(starts, append=len(codes)))
        return pa.table(to_record_batch(columns, counts_schema))

    def map_shard(shard: pa.Table, totals: pa.Table) -> pa.Table:
        get_frequencies = _build_frequency_lookup(totals, num_shards)
        results = (
            map_fn(batch, get_frequencies)
            for batch in slice_batches(shard.to_batches())
        )
        return pa.Table.from_batches(
            [to_record_batch(columns, output_schema) for columns in results],
            output_schema,
        )

    shard_id = pmod(xxhash64(*texts.columns), lit(num_shards)).cast("int")
    shards = repartition_and_group(texts.withColumn("shard", shard_id), "shard")
    totals = repartition_and_group(
        shards.applyInArrow(count_hashes, _COUNTS_SCHEMA), "bucket"
    ).applyInArrow(
        lambda bucket: pa.table(
            to_record_batch(_sum_bucket_counts(bucket), counts_schema)
        ),
        _COUNTS_SCHEMA,
    )
    return shards.cogroup(repartition_and_group(totals, "shard")).applyInArrow(
        map_shard, schema
    )
