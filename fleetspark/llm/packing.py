"""Pack documents into training sequences with best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents and attention cost, which is the sum
of its pieces' squared lengths. Pieces are placed longest first. Among the bins with enough capacity
in every dimension, a piece is assigned to the one left with the smallest weighted residual norm,
or the one whose residual has the largest weighted dot product with the piece (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).

Each task packs the pieces it has just encoded, one window at a time, and keeps the full sequences.
Only pieces from underfilled sequences are shuffled and repacked. As a result, most tokens are never
shuffled, and input sorted by length packs as well as any other.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)

from fleetspark.llm.encoding import Encoder, resolve_vocabulary_path
from fleetspark.llm.frames import arrow_schema, to_record_batch, stored, select_texts
from fleetspark.llm.words import (
    counts_to_bounds,
    pack_binary,
    ranges,
    rebatch,
    slice_batches,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKED_PIECES_SCHEMA = (
    f"{_PIECES_SCHEMA}, sequence_id long, offset long, is_full boolean"
)
_BATCH_TEXT_BYTES = 16 * 1024 * 1024

# A sequence id encodes the round, the task's partition id, and the index within that task.
_ROUND_SHIFT, _TASK_SHIFT = 56, 32


@dataclass(frozen=True)
class BinConfig:
    """Sequence capacity limits and the bin selection heuristic.

    Attributes:
        tokens: maximum tokens per sequence.
        documents: maximum pieces per sequence; defaults to as many as fit.
        attention: maximum sum of squared piece lengths; defaults to ``tokens`` squared.
        rule: ``"norm"`` minimizes the residual norm, ``"dot"`` maximizes the dot product.
        weights: weights of the three dimensions, each normalized by its capacity.
        slack: a sequence is full once at most this fraction of any capacity remains.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    slack: float = 0.001

    def __post_init__(self):
        if self.capacities.min() < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                f"capacities must be positive, and the rule norm or dot: {self}"
            )

    @property
    def capacities(self) -> np.ndarray:
        """The capacity vector: tokens, documents and attention cost."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention], dtype=np.float64)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(int(self.capacities[2])))


def pack_best_fit(
    lengths: np.ndarray, config: BinConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's zero-based bin index, its offset in the bin, and if that bin is full."""
    capacities = config.capacities
    weights = np.array(config.weights) / capacities**2
    demands = np.stack((lengths, np.ones(len(lengths)), lengths**2))
    remaining, num_bins = np.empty_like(demands), 0
    bin_ids, offsets = np.empty((2, len(lengths)), dtype=np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        demand = demands[:, piece, None]
        candidates = np.flatnonzero((remaining[:, :num_bins] >= demand).all(axis=0))
        if len(candidates):
            residual = remaining[:, candidates]
            cost = (
                (residual - demand) ** 2
                if config.rule == "norm"
                else -residual * demand
            )
            best_bin = candidates[(weights @ cost).argmin()]
        else:
            best_bin, num_bins = num_bins, num_bins + 1
            remaining[:, best_bin] = capacities
        bin_ids[piece], offsets[piece] = (
            best_bin,
            config.tokens - remaining[0, best_bin],
        )
        remaining[:, best_bin] -= demand[:, 0]
    is_full = (remaining[:, bin_ids] <= config.slack * capacities[:, None]).any(axis=0)
    return bin_ids, offsets, is_full


def _encode_and_split(
    batch: pa.RecordBatch, encoder: Encoder, eos_id: int, max_length: int
) -> list:
    """Tokenize texts and split them into pieces. Only a document's first piece may be shorter."""
    encoded = encoder.encode(batch["text"])
    ids = np.insert(encoded.values, encoded.bounds[1:], eos_id)
    doc_lengths = encoded.counts + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
    piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    starts = np.maximum(ends - max_length, 0)
    ids = pack_binary(counts_to_bounds(ends - starts), ids.astype("<u4"))
    return [batch["doc_id"].take(doc_idx), piece_idx, starts, ends - starts, ids]


def _pack_partition(
    batches: Iterable[pa.RecordBatch], config: BinConfig, window: int, round_no: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition one window at a time, adding each piece's sequence assignment."""
    base_id = round_no << _ROUND_SHIFT | TaskContext.get().partitionId() << _TASK_SHIFT
    for batch in rebatch(batches, window):
        bin_ids, offsets, is_full = pack_best_fit(batch["length"].to_numpy(), config)
        assignments = {
            "sequence_id": base_id + bin_ids,
            "offset": offsets,
            "is_full": is_full,
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns, strict=True)) | assignments
        )
        base_id += int(bin_ids.max()) + 1


def _repack(
    pieces: DataFrame, num_pieces: int, config: BinConfig, window: int, round_no: int
) -> DataFrame:
    """Repartition pieces evenly, about one window per partition, and repack them."""
    repartitioned = pieces.drop("sequence_id", "offset", "is_full").repartition(
        math.ceil(num_pieces / window)
    )
    return stored(
        repartitioned.mapInArrow(
            lambda batches: _pack_partition(batches, config, 2 * window, round_no),
            _PACKED_PIECES_SCHEMA,
        )
    )


def pack_documents(
    documents: DataFrame,
    config: BinConfig = BinConfig(),
    *,
    vocabulary: str | None = None,
    eos_id: int = 0,
    window: int = 8192,
) -> DataFrame:
    """Tokenize all documents and pack them densely into sequences within the ``config`` limits.

    A document is encoded as its token ids followed by ``eos_id``. It is split only if it cannot fit
    in one sequence, into maximum-length pieces of which the first may be shorter. Returns one row
    per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id``, and ``offset``
    in that sequence. Pieces within a sequence are contiguous.

    ``vocabulary`` is a ``tokenizers`` JSON file that is broadcast to the executors. It defaults to
    ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``. A task holds at most ``2 * window`` pieces.
    Repacking continues until all pieces of underfilled sequences fit in one window, or until a
    round finalizes less than a quarter of them.

    A null or empty text yields one piece containing only ``eos_id``. Duplicate rows and rows with a
    null id are all packed. Ties between sequences go to the one that was opened first.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    path = resolve_vocabulary_path(vocabulary, DEFAULT_VOCABULARY)
    schema = arrow_schema(_PIECES_SCHEMA)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(path.read_bytes())

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_vocab.value)
        slices = slice_batches(batches, _BATCH_TEXT_BYTES)
        encoded = (
            _encode_and_split(batch, encoder, eos_id, config.longest_piece)
            for batch in slices
        )
        return _pack_partition(
            (to_record_batch(columns, schema) for columns in encoded), config, window, 0
        )

    packed = stored(
        select_texts(documents).mapInArrow(encode_and_pack, _PACKED_PIECES_SCHEMA)
    )
    finalized = []
    prev_pending = math.inf
    while (
        prev_pending > window
        and 0
        < (num_pending := packed.where("NOT is_full").count())
        < 0.75 * prev_pending
    ):
        finalized.append(packed.where("is_full"))
        packed = _repack(
            packed.where("NOT is_full"), num_pending, config, window, len(finalized)
        )
        prev_pending = num_pending
    return reduce(DataFrame.union, finalized, packed).drop("is_full")


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, token ``ids`` and ordered ``pieces``.

    Piece offsets mark where a trainer resets position ids and attention masks.
    """
    piece_struct = struct("offset", "length", "doc_id", "piece", "ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(piece_struct)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
