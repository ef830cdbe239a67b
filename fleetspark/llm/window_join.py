"""Join each compact window to the earliest text segment (``stretch``) with the same MinHash.

There is about one window per three tokens, so shuffling each as a row through an aggregation, a
join and a group-by costs more than building them. Instead, segments are hash-partitioned into
evenly sized shards. Each shard sends its earliest posting per signature to that signature's bucket
in packed arrays, and the bucket returns the globally earliest one. Even a signature found in every
segment therefore adds only one entry per shard to its bucket, and the windows stay in their shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from fleetspark.llm.frames import arrow_schema, to_record_batch
from fleetspark.llm.frequencies import MAX_TASKS, SHARD_BYTES
from fleetspark.llm.words import pack_binary, run_starts, unpack_binary

# Spans ``first`` to ``last`` share the window's signature, and all contain its ``centre``.
WINDOW_DTYPE = np.dtype(
    [("signature", "<u8"), ("first", "<i4"), ("last", "<i4"), ("centre", "<i4")]
)
# These spans have the same MinHash as the source spans offset by ``shift`` tokens.
MATCH_DTYPE = np.dtype([("first", "<i4"), ("last", "<i4"), ("shift", "<i4")])

_POSTING_DTYPE = np.dtype(
    [("signature", "<u8"), ("doc_id", "<i8"), ("stretch", "<i8"), ("centre", "<i4")]
)
_POSTINGS_SCHEMA = "shard int, bucket int, holders binary"
_PAIRS_SCHEMA = "stretch long, source long, matches binary, low int, high int, source_low int, source_high int"
_HALF_HASH_BITS = np.uint64(32)


def _find_shard_earliest_postings(shard: pa.Table, num_buckets: int) -> list:
    """Return the shard's earliest posting for each signature, packed into one row per bucket."""
    shard = shard.sort_by([("doc_id", "ascending"), ("stretch", "ascending")])
    windows = unpack_binary(shard["windows"], WINDOW_DTYPE)
    signatures, first_idx = np.unique(windows.values["signature"], return_index=True)
    row_idx = windows.owners[first_idx]
    centres = windows.values["centre"][first_idx]
    id_columns = (shard[name].to_numpy()[row_idx] for name in ("doc_id", "stretch"))
    postings = np.rec.fromarrays([signatures, *id_columns, centres], _POSTING_DTYPE)
    bucket_ids = (signatures >> _HALF_HASH_BITS) * np.uint64(
        num_buckets
    ) >> _HALF_HASH_BITS
    starts = run_starts(bucket_ids)
    shard_ids = np.full(len(starts), shard["shard"][0].as_py())
    return [
        shard_ids,
        bucket_ids[starts],
        pack_binary(np.append(starts, len(postings)), postings),
    ]


def _resolve_global_earliest_postings(bucket: pa.Table) -> list:
    """Return the bucket's rows with each posting replaced by the earliest for its signature."""
    postings, bounds = unpack_binary(bucket["holders"], _POSTING_DTYPE)
    order = np.lexsort([postings[name] for name in ("stretch", "doc_id", "signature")])
    starts = run_starts(postings["signature"][order])
    earliest_idx = np.empty_like(order)
    earliest_idx[order] = np.repeat(order[starts], np.diff(starts, append=len(order)))
    keys = (bucket[name].to_numpy() for name in ("shard", "bucket"))
    return [*keys, pack_binary(bounds, postings.take(earliest_idx))]


def _group_matches_by_pair(
    segment_ids: np.ndarray, source_ids: np.ndarray, matches: np.ndarray
) -> list:
    """Group consecutive matches into one row per (segment, source) pair, with their span ranges."""
    starts = run_starts(segment_ids, source_ids)
    span_limits = (
        ufunc.reduceat(matches[field] + shift, starts)
        for shift in (0, matches["shift"])
        for ufunc, field in ((np.minimum, "first"), (np.maximum, "last"))
    )
    bounds = np.append(starts, len(matches))
    return [
        segment_ids[starts],
        source_ids[starts],
        pack_binary(bounds, matches),
        *span_limits,
    ]


def _matches(shard: pa.Table, resolved: pa.Table) -> tuple[list, list]:
    """Return windows found in an earlier document, grouped by (segment, source) and by segment."""
    earliest = unpack_binary(
        resolved.sort_by("bucket")["holders"], _POSTING_DTYPE
    ).values
    windows = unpack_binary(shard["windows"], WINDOW_DTYPE)
    postings = earliest.take(
        np.searchsorted(earliest["signature"], windows.values["signature"])
    )
    duplicate_idx = np.flatnonzero(
        postings["doc_id"] < shard["doc_id"].to_numpy()[windows.owners]
    )
    segment_ids = shard["stretch"].to_numpy()[windows.owners[duplicate_idx]]
    duplicates = windows.values.take(duplicate_idx)
    sources = postings.take(duplicate_idx)
    shift = sources["centre"] - duplicates["centre"]
    matches = np.rec.fromarrays(
        [duplicates["first"], duplicates["last"], shift], MATCH_DTYPE
    )
    order = np.lexsort((sources["stretch"], segment_ids))
    by_source = _group_matches_by_pair(
        segment_ids[order], sources["stretch"][order], matches.take(order)
    )
    return by_source, _group_matches_by_pair(segment_ids, segment_ids, matches)


def match_earliest_sources(
    segments: DataFrame, min_matches: int = 1, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the windows each segment shares with the earliest ``source`` of its MinHash values.

    ``segments`` has a unique ``stretch`` id, a ``doc_id``, and ``windows`` packed left to right as
    ``WINDOW_DTYPE``. A source must have a smaller ``doc_id``. Each (``stretch``, ``source``) row
    has ``matches`` packed as ``MATCH_DTYPE``, covering spans ``low`` to ``high`` and ``source_low``
    to ``source_high``. An extra row, whose source is the segment itself, combines its matches
    across all sources. Rows with fewer than ``min_matches`` matches are dropped.
    """
    total_bytes = segments.agg(F.sum(octet_length("windows"))).first()[0] or 0
    shuffle_partitions = int(
        segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(math.ceil(total_bytes / shard_bytes), shuffle_partitions)
    postings_schema = arrow_schema(_POSTINGS_SCHEMA)
    pairs_schema = arrow_schema(_PAIRS_SCHEMA)

    def partition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(min(num_shards, MAX_TASKS), col(key)).groupBy(key)

    def emit_postings(shard: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                _find_shard_earliest_postings(shard, num_shards), postings_schema
            )
        )

    def resolve_postings(bucket: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(_resolve_global_earliest_postings(bucket), postings_schema)
        )

    def match_windows(shard: pa.Table, resolved: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                to_record_batch(columns, pairs_schema)
                for columns in _matches(shard, resolved)
            ]
        )

    shard_id = pmod(xxhash64("stretch"), lit(num_shards)).cast("int").alias("shard")
    shards = partition_and_group(
        segments.select(shard_id, "stretch", "doc_id", "windows"), "shard"
    )
    resolved = partition_and_group(
        shards.applyInArrow(emit_postings, _POSTINGS_SCHEMA), "bucket"
    ).applyInArrow(resolve_postings, _POSTINGS_SCHEMA)
    pairs = shards.cogroup(partition_and_group(resolved, "shard")).applyInArrow(
        match_windows, _PAIRS_SCHEMA
    )
    return pairs.where(octet_length("matches") >= min_matches * MATCH_DTYPE.itemsize)
