"""Sort-based exact deduplication of texts.

The normalised bytes are range partitioned on sampled boundaries, Spark's external sort makes
duplicates adjacent, and each text is compared in full with the previous one. Equality is never
decided by a hash.
"""

from collections.abc import Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    sha2,
    substring,
    xxhash64,
)

from fleetspark.llm.frames import arrow_schema, to_record_batch, stored, select_texts
from fleetspark.llm.words import counts_to_bounds, to_list_array, slice_batches

# Range partition on a prefix of this length, so the sample stays small regardless of text size.
_SPLITTER_BYTES = 32
_BATCH_TEXT_BYTES = 4 * 1024 * 1024
_ROW_BATCH_SIZE = 8192

_MEMBERS_SCHEMA = (
    "doc_id long, part int, run long, leads boolean, keep_id long, group_size long, "
    "text_sha256 string, edge_text binary"
)


def _collapse_duplicate_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first row of each run of identical texts, with the ``ids`` of all its rows.

    When a run spans batches, only its first row and a copy of its ids are buffered.
    """
    pending_row, pending_ids = [], []
    for batch in filter(len, batches):
        texts = batch["text"]
        ids = pa.concat_arrays([batch["doc_id"]])
        continues_run = bool(pending_row) and pending_row[0]["text"].equals(texts[:1])
        starts = np.flatnonzero(
            np.append(not continues_run, pc.not_equal(texts[1:], texts[:-1]))
        )
        if len(starts):
            bounds = np.union1d(0, starts + sum(map(len, pending_ids)))
            member_ids = to_list_array(
                bounds, pa.concat_arrays([*pending_ids, ids[: starts[-1]]])
            )
            completed_runs = pa.concat_batches([*pending_row, batch.take(starts[:-1])])
            yield completed_runs.append_column("ids", member_ids)
            pending_row = [batch.take(starts[-1:])]
            pending_ids = []
            ids = ids[starts[-1] :]
        pending_ids.append(ids)
    if pending_row:
        ids = pa.concat_arrays(pending_ids)
        yield pending_row[0].append_column("ids", to_list_array([0, len(ids)], ids))


def _flag_boundary_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Flag the runs at either end of the partition's key range; only these can span partitions."""
    boundary_runs = []
    for batch in filter(len, batches):
        runs = pa.concat_batches([*boundary_runs, batch])
        prefixes = pc.binary_slice(runs["text"], 0, _SPLITTER_BYTES)
        tiebreakers = runs["tie"].to_numpy()
        is_boundary = np.zeros(len(runs), dtype=bool)
        for prefix, agg_fn in ((pc.min(prefixes), np.min), (pc.max(prefixes), np.max)):
            has_prefix = np.array(pc.equal(prefixes, prefix))
            is_boundary |= has_prefix & (tiebreakers == agg_fn(tiebreakers[has_prefix]))
        yield runs.filter(~is_boundary), False
        boundary_runs = [runs.filter(is_boundary)]
    yield from ((runs, True) for runs in boundary_runs)


def _explode_runs(
    runs: pa.RecordBatch, partition_id: int, is_boundary: bool
) -> Iterator[list]:
    """Explode runs to one row per id. Boundary runs are numbered and emit their text once."""
    ids = runs["ids"].flatten()
    sizes = runs["ids"].value_lengths().to_numpy()
    bounds = counts_to_bounds(sizes)
    for start in range(0, len(ids), _ROW_BATCH_SIZE):
        row_idx = np.arange(start, min(start + _ROW_BATCH_SIZE, len(ids)))
        run_idx = np.searchsorted(bounds, row_idx, side="right") - 1
        is_first = row_idx == bounds[run_idx]
        yield [
            ids.take(row_idx),
            np.full(len(row_idx), partition_id),
            np.where(is_boundary, run_idx, -1),
            is_first,
            ids.take(bounds[run_idx]),
            sizes[run_idx],
            runs["text_sha256"].take(run_idx),
            runs["text"].take(pa.array(run_idx, mask=~(is_first & is_boundary))),
        ]


def find_exact_duplicates(
    documents: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest or largest id in its
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null and empty texts form one group. Exactly one row per group is kept, even if entire rows are
    duplicated; a row with a null id is kept only if all ids in its group are null. The id is part
    of the range partitioning key, so a skewed group is spread across partitions and then merged by
    comparing the full text again. Long texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    sort_order, agg_fn = {
        "smallest": (asc_nulls_last, F.min),
        "largest": (desc, F.max),
    }[keep]
    output_schema = arrow_schema(_MEMBERS_SCHEMA)

    @arrow_udf("binary")
    def normalise_text(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts).cast(pa.binary())

    def group_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for runs, is_boundary in _flag_boundary_runs(
            _collapse_duplicate_runs(slice_batches(batches, _BATCH_TEXT_BYTES))
        ):
            yield from (
                to_record_batch(columns, output_schema)
                for columns in _explode_runs(runs, partition_id, is_boundary)
            )

    members = stored(
        select_texts(documents)
        .withColumn("text", normalise_text("text"))
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(substring("text", 1, _SPLITTER_BYTES), "tie", "doc_id")
        .sortWithinPartitions("text", sort_order("doc_id"))
        .withColumn("text_sha256", sha2("text", 256))
        .mapInArrow(group_duplicates, _MEMBERS_SCHEMA)
    )
    text_window = Window.partitionBy("edge_text")
    boundary_groups = members.where(isnotnull("edge_text")).select(
        "part",
        "run",
        agg_fn("keep_id").over(text_window).alias("whole_keep_id"),
        F.sum("group_size").over(text_window).alias("whole_size"),
    )
    keep_id = coalesce("whole_keep_id", "keep_id")
    # Safe to broadcast: four numbers for each end of a partition, so size tracks partition count.
    return members.join(broadcast(boundary_groups), ["part", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("whole_size", "group_size").alias("group_size"),
        (col("leads") & col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )
