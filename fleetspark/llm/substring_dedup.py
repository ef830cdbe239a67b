"""Exact and near-duplicate passage removal across documents, keeping the earliest occurrence.

Tokens are word shingles, and a span is a passage of the minimum length. A compact window assigns
one MinHash to an interval of spans, so the search works on intervals without enumerating spans:

1. Find candidate stretches: runs of spans that share enough tokens with other documents. The rest
   of the corpus, and exact duplicates of earlier stretches, need no further search.
2. Join each window of a stretch to the earliest stretch with the same MinHash. The number of
   pairs is then linear, not quadratic, in the number of documents containing a passage.
3. For each pair, join the intervals across hash functions and verify the spans with enough
   matching hashes by exact Jaccard similarity.
4. Variants and fragments in even earlier documents can pair a span's windows with the wrong
   source. Each unresolved span therefore selects anchors: rare tokens, at least one of which must
   occur in any source. It is compared with earlier documents containing them, in rounds of
   increasing size, until one matches or none remain. Among identical unresolved spans, only the
   earliest needs to be searched.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_sort,
    arrow_udf,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from fleetspark.functions.basics import evaluate_once, named_struct
from fleetspark.llm.compact_windows import CartesianTrees, sliding_minimum
from fleetspark.llm.frames import (
    ROW_KEY,
    arrow_schema,
    to_record_batch,
    select_keyed_texts,
    map_texts,
    split_by_ids,
    stored,
    select_texts,
    apply_findings,
)
from fleetspark.llm.frequencies import (
    SHARD_BYTES,
    FrequencyLookup,
    map_with_frequencies,
)
from fleetspark.llm.window_join import MATCH_DTYPE, WINDOW_DTYPE, match_earliest_sources
from fleetspark.llm.words import (
    Ragged,
    Words,
    counts_to_bounds,
    hash_ngrams,
    to_list_array,
    pack_binary,
    chunk_by_size,
    ranges,
    run_starts,
    to_struct_array,
    true_runs,
    unpack_binary,
)
from fleetspark.operators.keyed import lookup_join

_STRETCHES_SCHEMA = "doc_id long, text_hash long, origin int, hashes binary, sizes binary, counts binary"
_WINDOWED_SCHEMA = "stretch long, doc_id long, sizes binary, counts binary, tokens binary, windows binary"
_SOURCES_SCHEMA = "source_id long, source long, sizes array<int>, tokens array<int>"
_PIECES_SCHEMA = (
    "stretch long, doc_id long, low int, ours binary, "
    "anchors array<struct<token: int, room: int, spans: long>>"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed_words long, "
    "passages array<struct<start: int, end: int, source_id: long>>, text string"
)

# Tokens, sizes, counts and hashes are packed as binary, which Spark moves far faster than arrays.
_PACKED, _PACKED_HASH = "<i4", "<u8"
_HASH_BYTES = 256 * 1024
# Token sort key, from low to high bits: hash, frequency, then a penalty starting at this bit.
_ORDER_SHIFT = 56
# Stretches are split into pieces so that each bitmask of unresolved spans fits in one long.
_SPANS_PER_PIECE = 62
_FIRST_WAVE, _WAVE_GROWTH = 2, 8
_TILE = 512


class SimilarityRule(NamedTuple):
    """Criteria for treating two passages of ``min_words`` words as duplicates.

    Their shingles of ``shingle_words`` words must reach the Jaccard threshold ``similarity``, and
    the first and last shingle must be shared, so that adjacent unique words are not removed.
    Passages are compared if ``min_votes`` of ``hashes`` MinHashes match. The defaults give 97%
    recall at the threshold and 100% for exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.75
    hashes: int = 8
    min_votes: int = 4

    @property
    def width(self) -> int:
        """Number of tokens in a span."""
        return self.min_words - self.shingle_words + 1

    @property
    def leeway(self) -> int:
        """Maximum distance insertions may shift a span's boundary tokens outside its source."""
        return self.width // 4

    def tokens(self, texts: pa.Array) -> Ragged:
        """Return the shingle hashes of each text."""
        return hash_ngrams(
            Words(pc.ascii_lower(texts)).hashes(), range(self.shingle_words)
        )


def _count_interval_coverage(
    first: np.ndarray, last: np.ndarray, length: int
) -> np.ndarray:
    """Count the inclusive intervals covering each of ``length`` positions."""
    deltas = np.bincount(first, minlength=length + 1) - np.bincount(
        last + 1, minlength=length + 1
    )
    return np.cumsum(deltas)[:length]


def _packed_length(column: str) -> Column:
    """Return the number of 32-bit values in a packed column."""
    return shiftright(octet_length(column), 2)


def _slice_tokens(start: Column, count: Column) -> Column:
    """Slice up to ``count`` values from the packed ``tokens`` column, beginning at ``start``."""
    return substring("tokens", 4 * start + 1, 4 * count)


def _iter_arrays(
    column: pa.BinaryArray, kind: np.dtype | str = _PACKED
) -> Iterator[np.ndarray]:
    """Yield each row of a packed column as a NumPy array."""
    return (np.frombuffer(row.as_py(), kind) for row in column)


def _rows(column: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """Yield each row of a list-of-structs column as one NumPy array per field."""
    arrays = [field.to_numpy() for field in column.flatten().flatten()]
    bounds = counts_to_bounds(column.value_lengths().fill_null(0).to_numpy()).tolist()
    for row in range(len(column)):
        yield [array[bounds[row] : bounds[row + 1]] for array in arrays]


def _to_struct_lists(rows: list[tuple[np.ndarray, ...]], *names: str) -> pa.ListArray:
    """Build a list-of-structs column from integer arrays; the inverse of :func:`_rows`."""
    empty = np.zeros(0, dtype=np.int64)
    fields = {
        name: np.concatenate([empty, *(row[i] for row in rows)])
        for i, name in enumerate(names)
    }
    return to_list_array(
        counts_to_bounds([len(row[0]) for row in rows]), to_struct_array(**fields)
    )


def _find_candidate_stretches(
    part: pa.RecordBatch, lookup_frequency: FrequencyLookup, rule: SimilarityRule
) -> list:
    """Find runs of spans with enough shared tokens and return them with their token ``hashes``.

    For each token, ``counts`` holds its frequency and ``sizes`` holds the minimum distinct token
    count of any span containing it.
    """
    tokens = rule.tokens(part["text"])
    counts = np.minimum(lookup_frequency(tokens.values), 2 ** (_ORDER_SHIFT - 32) - 1)
    sizes = _count_distinct_tokens(
        np.pad(tokens.values.astype(np.int32), (0, rule.width)), rule.width
    )
    is_span = np.zeros(len(sizes), dtype=bool)
    is_span[
        ranges(tokens.bounds[:-1], np.maximum(tokens.counts - rule.width + 1, 0))
    ] = True
    shared_cumsum = counts_to_bounds(np.pad(counts > 1, (0, rule.width)))
    shared_ratios = (shared_cumsum[rule.width :] - shared_cumsum[: -rule.width]) / sizes
    starts, ends = true_runs(is_span & (shared_ratios >= rule.similarity))
    row_indices = np.searchsorted(tokens.bounds, starts, side="right") - 1
    # Merge runs into one stretch if a single window could overlap both.
    is_start = np.ones(len(starts), dtype=bool)
    is_start[1:] = (starts[1:] - ends[:-1] >= rule.width) | (
        row_indices[1:] != row_indices[:-1]
    )
    starts, ends, row_indices = (
        starts[is_start],
        ends[np.roll(is_start, -1)],
        row_indices[is_start],
    )

    lengths = ends - starts + rule.width - 1
    token_indices = ranges(starts, lengths)
    bounds = counts_to_bounds(lengths)
    sizes = np.where(is_span, sizes, rule.width).astype(np.int32)
    sizes_by_end = np.pad(sizes, (rule.width - 1, 0), constant_values=rule.width)
    return [
        *(part[name].take(row_indices) for name in ROW_KEY),
        starts - tokens.bounds[row_indices],
        pack_binary(bounds, tokens.values[token_indices].astype(_PACKED_HASH)),
        pack_binary(
            bounds,
            sliding_minimum(sizes_by_end, rule.width)[token_indices].astype(_PACKED),
        ),
        pack_binary(bounds, counts[token_indices].astype(_PACKED)),
    ]


def _with_windows(stretches: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Convert each stretch's ``hashes`` to ``tokens`` and the ``windows`` of its shared MinHashes.

    Tokens are only compared between two stretches at a time, so 32-bit hashes are sufficient.
    """
    schema = arrow_schema(_WINDOWED_SCHEMA)

    def build_columns(part: pa.RecordBatch) -> list:
        tokens = unpack_binary(part["hashes"], _PACKED_HASH)
        counts = unpack_binary(part["counts"], _PACKED)
        windows = []
        for hash_index in range(rule.hashes):
            trees = CartesianTrees.of(tokens, rule.width, hash_index)
            (left, right), centre = trees.extents(), trees.centres
            first = np.maximum(left, centre - rule.width + 1)
            last = np.minimum(centre, right - rule.width + 1)
            hash_windows = np.stack(
                (trees.signatures.values.view(np.int64), first, last, centre)
            )
            windows.append(hash_windows[:, counts.values[centre] > 1])
        windows = np.concatenate(windows, axis=1)
        signature, *positions = windows[:, np.argsort(windows[1], kind="stable")]
        bounds = np.searchsorted(positions[0], tokens.bounds)
        positions = positions - np.repeat(tokens.bounds[:-1], np.diff(bounds))
        return [
            *(part[name] for name in ("stretch", "doc_id", "sizes", "counts")),
            pack_binary(tokens.bounds, tokens.values.astype(_PACKED)),
            pack_binary(
                bounds,
                np.rec.fromarrays(
                    [signature.view(np.uint64), *positions], WINDOW_DTYPE
                ),
            ),
        ]

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_by_size(
                pc.binary_length(batch["hashes"]).to_numpy(), _HASH_BYTES
            ):
                yield to_record_batch(build_columns(batch[rows]), schema)

    return stretches.mapInArrow(convert_batches, _WINDOWED_SCHEMA)


def _split_exact_duplicates(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose ``content`` is in no earlier document, and intervals for the rest.

    An exact duplicate matches its source from span 0 through ``last`` and needs no further search.
    """
    earliest = rows.groupBy("content").agg(F.min("doc_id").alias("source_id"))
    duplicates = stored(
        lookup_join(rows, earliest, "content")
        .where("source_id < doc_id")
        .select(*keys, "source_id", lit(0).alias("first"), "last")
    )
    return (
        rows.join(duplicates.select(*keys), list(keys), "left_anti").drop(
            "content", "last"
        ),
        duplicates,
    )


def _count_distinct_tokens(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in each span as its width minus its repeated occurrences."""
    keys = np.sort(tokens.astype(np.int64) << 32 | np.arange(len(tokens)))
    repeats = np.flatnonzero(np.diff(keys).view(np.uint64) < width)
    prev_pos = keys[repeats] & 0xFFFFFFFF
    next_pos = keys[repeats + 1] & 0xFFFFFFFF
    n_spans = len(tokens) - width + 1
    first = np.maximum(next_pos - width + 1, 0)
    last = np.minimum(prev_pos, n_spans - 1)
    return width - _count_interval_coverage(first, last, n_spans)


def _sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Compute the Jaccard similarity of aligned spans in two sequences of equal length."""
    if np.array_equal(left, right):
        return np.ones(len(left) - width + 1)
    union = _count_distinct_tokens(np.column_stack((left, right)).ravel(), 2 * width)[
        ::2
    ]
    return (
        _count_distinct_tokens(left, width)
        + _count_distinct_tokens(right, width)
        - union
    ) / union


def _filter_similar_spans(
    spans: np.ndarray,
    shifts: np.ndarray,
    query: np.ndarray,
    source: np.ndarray,
    rule: SimilarityRule,
) -> np.ndarray:
    """Return the query spans that are similar to the source span at their given shift.

    Tokens for all comparisons are concatenated; overlapping spans with the same shift share them.
    """
    keys = np.sort(shifts.astype(np.int64) * len(query) + spans)
    keys = keys[run_starts(keys)]
    shifts, spans = np.divmod(keys, len(query))
    lengths = np.minimum(np.diff(keys, append=keys[-1] + rule.width), rule.width)
    token_indices = ranges(spans, lengths)
    aligned_source = source.take(
        token_indices + np.repeat(shifts, lengths), mode="clip"
    )
    similarities = _sliding_jaccard(query[token_indices], aligned_source, rule.width)[
        counts_to_bounds(lengths)[:-1]
    ]
    in_bounds = (spans + shifts >= 0) & (spans + shifts + rule.width <= len(source))
    return spans[in_bounds & (similarities >= rule.similarity)]


def _verify_matches(
    matches: tuple[np.ndarray, ...],
    query: np.ndarray,
    source: np.ndarray,
    rule: SimilarityRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last span of each interval where ``query`` duplicates ``source``.

    Each span is compared with the source spans at the shifts given by its matching windows.
    """
    first, last, shift = matches
    is_match = _count_interval_coverage(first, last, last.max() + 1) >= rule.min_votes
    if is_match.any():
        sorted_source = np.sort(source)
        is_shared = (
            sorted_source[np.searchsorted(sorted_source, query, side="right") - 1]
            == query
        )
        is_candidate = (
            is_match & is_shared[: len(is_match)] & is_shared[rule.width - 1 :]
        )
        is_match = np.zeros_like(is_match)
        spans = ranges(first, last - first + 1)
        shifts = np.repeat(shift, last - first + 1)
        if (to_verify := is_candidate[spans]).any():
            is_match[
                _filter_similar_spans(
                    spans[to_verify], shifts[to_verify], query, source, rule
                )
            ] = True
    starts, ends = true_runs(is_match)
    return starts, ends - 1


def _find_earliest_source_duplicates(
    stretches: DataFrame, pairs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find the span intervals where each ``stretch`` duplicates its paired ``source_id``."""

    def find_intervals(
        matches: np.ndarray,
        low: int,
        query: np.ndarray,
        source_low: int,
        source: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        rebased = (
            matches["first"] - low,
            matches["last"] - low,
            matches["shift"] + (low - source_low),
        )
        return _verify_matches(rebased, query, source, rule)

    @arrow_udf("array<struct<first: long, last: long>>")
    def verify(
        matches: pa.Array,
        low: pa.Array,
        query: pa.Array,
        source_low: pa.Array,
        source: pa.Array,
    ) -> pa.Array:
        pair_columns = (
            low.to_pylist(),
            _iter_arrays(query),
            source_low.to_pylist(),
            _iter_arrays(source),
        )
        return _to_struct_lists(
            list(
                map(find_intervals, _iter_arrays(matches, MATCH_DTYPE), *pair_columns)
            ),
            "first",
            "last",
        )

    def clamp_to_source(span: Column) -> Column:
        return least(greatest(span, lit(0)), _packed_length("tokens") - rule.width)

    # Send Python only the tokens covered by the windows, plus a margin for inserted words.
    low = col("low")
    source_low = clamp_to_source(col("source_low") - rule.leeway)
    source_high = clamp_to_source(col("source_high") + rule.leeway)
    source_tokens = _slice_tokens(source_low, source_high - source_low + rule.width)
    return _to_stretch_offsets(
        pairs.join(stretches.select("stretch", "tokens"), "stretch")
        .withColumn("ours", _slice_tokens(low, col("high") - low + rule.width))
        .drop("tokens")
        .join(
            stretches.select(col("stretch").alias("source"), "doc_id", "tokens"),
            "source",
        )
        .select(
            "stretch",
            col("doc_id").alias("source_id"),
            low,
            inline(verify("matches", low, "ours", source_low, source_tokens)),
        )
    )


def _find_unresolved_spans(
    counts: np.ndarray, matches: np.ndarray, resolved: list, rule: SimilarityRule
) -> np.ndarray:
    """Return the candidate spans not yet contained in a known duplicate passage."""
    n_spans = len(counts) - rule.width + 1
    votes = _count_interval_coverage(matches["first"], matches["last"], n_spans)
    ends_shared = (counts[:n_spans] > 1) & (counts[rule.width - 1 :] > 1)
    spans = np.flatnonzero(ends_shared & (votes >= rule.min_votes))
    n_gaps = rule.min_words - 1
    uncovered_cumsum = counts_to_bounds(
        _count_interval_coverage(
            resolved[0], resolved[1] + n_gaps - 1, n_spans + n_gaps
        )
        == 0
    )
    return spans[uncovered_cumsum[spans + n_gaps] > uncovered_cumsum[spans]]


def _compute_anchor_penalties(sizes: np.ndarray, rule: SimilarityRule) -> np.ndarray:
    """Penalize anchors in spans with few distinct tokens, since those pass any size filter.

    Neighbouring tokens count too, as an edit can make a span larger here than in other documents.
    """
    local_min = sliding_minimum(np.pad(sizes, rule.leeway, "edge"), 2 * rule.leeway + 1)
    return np.minimum(2 * rule.width - sizes - local_min, 127).astype(np.int64)


def _select_anchors(
    tokens: np.ndarray,
    counts: np.ndarray,
    penalties: np.ndarray,
    spans: np.ndarray,
    rule: SimilarityRule,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select anchor tokens by prefix filtering, each with a size limit and a span bitmask.

    Any source of a span must contain one of its anchors. These are its rarest tokens (one more
    than a source can lack), or its rarer boundary token if that is no more frequent. A source
    lacking all rarer tokens can only match if it has at most ``room`` distinct tokens. Any token
    order gives correct results, so frequent tokens are ordered by ``penalties``.
    """
    keys = counts.astype(np.int64) << 32 | tokens.astype(np.uint32)
    boundary_key = np.minimum(keys[spans], keys[spans + rule.width - 1])
    if penalties.any():
        penalties = np.where(tokens[:, None] == tokens, penalties, 0).max(axis=1)
        keys |= np.where(
            counts > max(np.median(counts) / 4, 1), penalties << _ORDER_SHIFT, 0
        )
    keys = np.sort(sliding_window_view(keys, rule.width)[spans], axis=1) & (
        2**_ORDER_SHIFT - 1
    )
    is_new = np.diff(keys, axis=1, prepend=-1) != 0
    rank = np.cumsum(is_new, axis=1) - 1
    size = rank[:, -1:] + 1
    max_size = np.minimum(
        (size - rank) / rule.similarity - rank + 1e-9, rule.width
    ).astype(np.int64)
    is_anchor = is_new & (keys >> 32 > 1) & ((size - rank) / size >= rule.similarity)

    # A boundary token may fall outside the source span, but a span within the leeway contains it.
    boundary_max_size = np.minimum(
        (max_size * is_anchor).max(axis=1) + rule.leeway, rule.width
    )
    use_boundary = boundary_key >> 32 <= (
        (keys >> 32) * (is_anchor & (max_size >= size))
    ).max(axis=1)
    keys[use_boundary, 0], max_size[use_boundary, 0] = (
        boundary_key[use_boundary],
        boundary_max_size[use_boundary],
    )
    is_anchor[use_boundary] = np.arange(rule.width) == 0
    anchor_keys, inverse = np.unique(
        keys[is_anchor] << 32 | max_size[is_anchor], return_inverse=True
    )
    span_masks = np.zeros(len(anchor_keys), dtype=np.int64)
    np.bitwise_or.at(span_masks, inverse, 1 << np.repeat(spans, is_anchor.sum(axis=1)))
    return anchor_keys >> 32, anchor_keys & 0xFFFFFFFF, span_masks


def _build_unresolved_pieces(
    stretches: DataFrame,
    self_pairs: DataFrame,
    intervals: DataFrame,
    rule: SimilarityRule,
) -> DataFrame:
    """Group unresolved spans into pieces, each with its start span ``low``, tokens and anchors."""
    schema = arrow_schema(_PIECES_SCHEMA)

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        columns = [_iter_arrays(batch[name]) for name in ("tokens", "counts", "sizes")]
        rows = zip(
            *columns,
            _iter_arrays(batch["matches"], MATCH_DTYPE),
            _rows(batch["done"]),
            strict=True,
        )
        for row, (tokens, counts, sizes, matches, resolved) in enumerate(rows):
            spans = _find_unresolved_spans(counts, matches, resolved, rule)
            penalties = _compute_anchor_penalties(sizes, rule) if len(spans) else None
            while len(spans):
                low = spans[0]
                count = np.searchsorted(spans, spans[0] + _SPANS_PER_PIECE)
                token_slice = slice(low, spans[count - 1] + rule.width)
                piece_arrays = (
                    values[token_slice] for values in (tokens, counts, penalties)
                )
                anchors = _select_anchors(*piece_arrays, spans[:count] - low, rule)
                if len(anchors[0]):
                    yield row, low, tokens[token_slice].tobytes(), anchors
                spans = spans[count:]

    def build_piece_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if pieces := list(iter_pieces(batch)):
                rows, *columns, anchors = map(list, zip(*pieces, strict=True))
                keys = (batch[name].take(rows) for name in ("stretch", "doc_id"))
                anchors = _to_struct_lists(anchors, "token", "room", "spans")
                yield to_record_batch([*keys, *columns, anchors], schema)

    resolved = intervals.groupBy("stretch").agg(
        collect_list(struct("first", "last")).alias("done")
    )
    return (
        stretches.select("stretch", "doc_id", "tokens", "sizes", "counts")
        .join(self_pairs.select("stretch", "matches"), "stretch")
        .join(resolved, "stretch", "left")
        .mapInArrow(build_piece_batches, _PIECES_SCHEMA)
    )


def _to_stretch_offsets(intervals: DataFrame) -> DataFrame:
    """Make ``first`` and ``last`` relative to the start of the stretch instead of ``low``."""
    rebased = {name: col(name) + col("low") for name in ("first", "last")}
    return intervals.withColumns(rebased).drop("low")


def _comparison_token_range(
    first: Column, last: Column, rule: SimilarityRule
) -> tuple[Column, Column]:
    """Return the token offset and count a comparison may need, given its outermost anchors."""
    margin = rule.width - 1 + 2 * rule.leeway
    low = greatest(first - margin, lit(0))
    return low, last + margin - low + 1


def _as_sources(stretches: DataFrame) -> DataFrame:
    """Return each stretch as a ``source``, with ``sizes`` and ``tokens`` unpacked into arrays."""
    schema = arrow_schema(_SOURCES_SCHEMA)

    def unpack(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = (unpack_binary(batch[name], _PACKED) for name in ("sizes", "tokens"))
        list_arrays = (to_list_array(bounds, values) for values, bounds in columns)
        return to_record_batch(
            [batch["doc_id"], batch["stretch"], *list_arrays], schema
        )

    projected = stretches.select("doc_id", "stretch", "sizes", "tokens")
    return projected.mapInArrow(lambda batches: map(unpack, batches), _SOURCES_SCHEMA)


def _build_anchor_postings(
    stretches: DataFrame, pieces: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Build an inverted index of anchor positions (``at`` through ``to``) in each ``source``.

    Occurrences with identical context are deduplicated, keeping the earliest. Postings for each
    ``token`` and ``size`` get a rank, ``turn``, in approximate document order. Ranking is done in
    salted buckets so that no single task receives all postings of a hot token.
    """
    anchor_limits = stored(
        pieces.select("doc_id", inline("anchors"))
        .groupBy("token")
        .agg(F.max("room").alias("room"), F.max("doc_id").alias("latest"))
    )
    candidates, _ = split_by_ids(
        _as_sources(stretches).select("*", posexplode("tokens").alias("at", "doc_id")),
        anchor_limits.select(col("token").alias("doc_id")),
    )
    size, (low, count) = get("sizes", "at"), _comparison_token_range(
        col("at"), col("at"), rule
    )
    context_hash = xxhash64(F.slice("tokens", low + 1, count))
    postings = (
        candidates.withColumns({"token": col("doc_id"), "content": context_hash})
        .groupBy("token", size.alias("size"), "content")
        .agg(F.min(struct("source_id", "source", "at")).alias("place"))
        .select("token", "size", "content", "place.*")
    )
    postings = stored(
        lookup_join(postings, anchor_limits, "token", how="inner")
        .where((col("size") <= col("room")) & (col("source_id") < col("latest")))
        # Compare distant positions in a long source separately to keep each pair small.
        .withColumn("section", floor(col("at") / (8 * rule.width)))
        .groupBy("token", "size", "source_id", "source", "section")
        .agg(F.min("at").alias("at"), F.max("at").alias("to"))
    )
    bucket_counts = postings.groupBy("token", "size").agg(
        ceil(F.count("*") / _TILE).alias("tiles")
    )
    salt = pmod(xxhash64("source"), "tiles")
    rank_window = Window.partitionBy("token", "size", salt).orderBy(
        "source_id", "source", "section"
    )
    rank = (row_number().over(rank_window) - 1) * col("tiles") + salt
    return lookup_join(postings, bucket_counts, "token", "size", how="inner").select(
        "token",
        "size",
        "source_id",
        "source",
        "section",
        "at",
        "to",
        rank.alias("turn"),
    )


def _with_candidate_queues(pieces: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each anchor with a ``queue`` of its candidate postings, grouped by size.

    Smaller sizes come first: edits add tokens, so the smallest size is that of the centre of a
    near-duplicate cluster.
    """
    n_ranks = (F.max("turn") + 1).alias("turns")
    size_group = struct("size", n_ranks, F.min("source_id").alias("earliest"))
    size_groups = (
        postings.groupBy("token", "size")
        .agg(size_group.alias("kind"))
        .groupBy("token")
        .agg(sort_array(collect_list("kind")).alias("kinds"))
    )

    def enqueue(queue: Column, kind: Column) -> Column:
        start = coalesce(array_max(queue["end"]), lit(0))
        segment = named_struct(
            size=kind["size"], start=start, end=start + kind["turns"]
        )
        is_eligible = (kind["size"] <= col("room")) & (kind["earliest"] < col("doc_id"))
        return when(is_eligible, array_append(queue, segment)).otherwise(queue)

    empty_queue = F.array().cast("array<struct<size: int, start: long, end: long>>")
    anchors = pieces.select("stretch", "low", "doc_id", inline("anchors"))
    return (
        lookup_join(anchors, size_groups, "token", how="inner")
        .select(
            *anchors.columns,
            evaluate_once(aggregate("kinds", empty_queue, enqueue)).alias("queue"),
        )
        .where(F.size("queue") > 0)
    )


def _slice_candidate_queues(pending: DataFrame, start: int, end: int) -> DataFrame:
    """Return each ``size`` in queue positions ``[start, end)`` with its first and last rank."""
    overlapping = F.filter(
        "queue", lambda part: (part["start"] < end) & (part["end"] > start)
    )
    slice_start = greatest("start", lit(start))
    slice_end = least("end", lit(end))
    return (
        pending.select(*pending.drop("queue").columns, inline(overlapping))
        .withColumn("first_turn", slice_start - col("start"))
        .withColumn("last_turn", slice_end - 1 - col("start"))
    )


def _has_similar_span(
    query: np.ndarray, source: np.ndarray, rule: SimilarityRule
) -> np.ndarray:
    """Return a mask of the query spans that are similar to any source span."""
    width = rule.width
    unique_tokens, inverse = np.unique(query, return_inverse=True)

    def cumulative_counts(tokens: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(tokens) + 1, len(unique_tokens)), dtype=np.int32)
        np.cumsum(tokens[:, None] == unique_tokens, axis=0, out=counts[1:])
        return counts

    a, b = cumulative_counts(query), cumulative_counts(source)
    spans = np.arange(len(source) - width + 1)
    start_counts, end_counts = (
        b.take(spans + offset, axis=0, mode="clip")
        for offset in (-rule.leeway, width + rule.leeway)
    )
    is_nearby = (end_counts > start_counts).T[inverse]
    a, b = ((counts[width:] > counts[:-width]).astype(np.float64) for counts in (a, b))
    intersection = a @ b.T
    union = (
        a.sum(axis=1, keepdims=True)
        + _count_distinct_tokens(source, width)
        - intersection
    )
    return (
        is_nearby[: len(a)]
        & is_nearby[width - 1 :]
        & (intersection / union >= rule.similarity)
    ).any(axis=1)


def _find_duplicates_by_anchor(
    stretches: DataFrame, pieces: DataFrame, rule: SimilarityRule
) -> Iterator[DataFrame]:
    """Yield, per round, intervals of unresolved spans that match an earlier anchor posting.

    A span stays pending until a source is found or its anchors' postings are exhausted.
    """

    def find_intervals(
        span_mask: int, query: np.ndarray, source: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_similar = _has_similar_span(query, source, rule)
        starts, ends = true_runs(
            is_similar & (span_mask >> np.arange(len(is_similar)) & 1 == 1)
        )
        return starts, ends - 1

    @arrow_udf("array<struct<first: long, last: long>>")
    def verify(span_masks: pa.Array, query: pa.Array, source: pa.Array) -> pa.Array:
        rows = list(
            map(
                find_intervals,
                span_masks.to_pylist(),
                _iter_arrays(query),
                _iter_arrays(source),
            )
        )
        return _to_struct_lists(rows, "first", "last")

    def span_bit(span: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("long"), span.cast("int"))

    def to_bucket(rank_column: str) -> Column:
        return floor(col(rank_column) / _TILE)

    postings = stored(_build_anchor_postings(stretches, pieces, rule))
    piece_key = ["stretch", "low"]
    pending = _with_candidate_queues(pieces, postings)
    sources = stretches.select(col("stretch").alias("source"), "tokens")
    start, end = 0, _FIRST_WAVE
    while not (pending := stored(pending)).isEmpty():
        round_postings = postings.where(col("turn") < end)
        pairs = stored(
            _slice_candidate_queues(pending, start, end)
            .withColumn(
                "tile",
                explode(sequence(to_bucket("first_turn"), to_bucket("last_turn"))),
            )
            .join(
                round_postings.withColumn("tile", to_bucket("turn")),
                ["token", "size", "tile"],
            )
            .where("turn BETWEEN first_turn AND last_turn AND source_id < doc_id")
            .groupBy(*piece_key, "source", "source_id", "section")
            .agg(
                bit_or("spans").alias("spans"),
                F.min("at").alias("at"),
                F.max("to").alias("to"),
            )
        )
        verified = verify(
            "spans",
            "ours",
            _slice_tokens(*_comparison_token_range(col("at"), col("to"), rule)),
        )
        intervals = stored(
            pairs.join(pieces.select(*piece_key, "ours"), piece_key)
            .join(sources, "source")
            .select(*piece_key, "source_id", inline(verified))
        )
        yield _to_stretch_offsets(intervals)

        resolved_mask = bit_or(span_bit(col("last") + 1) - span_bit(col("first")))
        pending = (
            pending.where(array_max("queue.end") > end)
            .join(
                intervals.groupBy(*piece_key).agg(
                    bitwise_not(resolved_mask).alias("open")
                ),
                piece_key,
                "left",
            )
            .withColumn("spans", col("spans").bitwiseAND(coalesce("open", "spans")))
            .where(col("spans") != 0)
            .drop("open")
        )
        start, end = end, end * _WAVE_GROWTH


def _find_duplicate_intervals(
    candidates: DataFrame, rule: SimilarityRule, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield, per step, spans ``first`` to ``last`` of a ``stretch`` that match a ``source_id``."""
    originals, duplicates = _split_exact_duplicates(candidates, "stretch")
    yield duplicates

    stretches = stored(_with_windows(originals, rule))
    pairs = stored(match_earliest_sources(stretches, rule.min_votes, shard_bytes))
    intervals = stored(
        _find_earliest_source_duplicates(
            stretches, pairs.where("source != stretch"), rule
        )
    )
    yield intervals

    pieces = _build_unresolved_pieces(
        stretches, pairs.where("source = stretch"), intervals, rule
    )
    dedup_columns = {
        "content": xxhash64("ours"),
        "last": _packed_length("ours") - rule.width,
    }
    pieces, duplicates = _split_exact_duplicates(
        stored(pieces.withColumns(dedup_columns)), "stretch", "low"
    )
    yield _to_stretch_offsets(duplicates)
    yield from _find_duplicates_by_anchor(stretches, pieces, rule)


def _remove_duplicate_ranges(part: pa.RecordBatch) -> list:
    """Merge overlapping ranges of duplicate words and remove them from each text."""
    words = Words(part["text"])
    texts = part["text"].to_pylist()
    duplicates = part["repeats"]
    row_indices = np.repeat(
        np.arange(len(part)), duplicates.value_lengths().fill_null(0).to_numpy()
    )
    start, end, source_ids = (
        field.to_numpy() for field in duplicates.flatten().flatten()
    )
    start = start + words.bounds[row_indices]
    end = np.maximum.accumulate(end + words.bounds[row_indices])
    is_start = start >= np.concatenate(([0], end))[:-1]
    source_ids = np.minimum.reduceat(source_ids, np.flatnonzero(is_start))
    start = start[is_start]
    end = end[np.roll(is_start, -1)]
    row_indices = row_indices[is_start]

    char_starts = words.code_points(words.starts[start], row_indices)
    char_ends = words.code_points(words.ends[end - 1], row_indices)
    bounds = np.searchsorted(row_indices, np.arange(len(part) + 1))
    for row in np.flatnonzero(np.diff(bounds)):
        row_slice = slice(bounds[row], bounds[row + 1])
        retained_ranges = zip(
            [0, *char_ends[row_slice]], [*char_starts[row_slice], None], strict=True
        )
        texts[row] = "".join(texts[row][low:high] for low, high in retained_ranges)
    n_removed_words = np.bincount(row_indices, end - start, len(part)).astype(np.int64)
    passages = to_list_array(
        bounds, to_struct_array(start=char_starts, end=char_ends, source_id=source_ids)
    )
    return [part["doc_id"], np.diff(words.bounds), n_removed_words, passages, texts]


def deduplicate_passages(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove from each document the passages that also occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed_words``, the removed
    ``passages`` (code point offsets ``start`` to ``end``, and the smallest ``source_id`` found to
    contain part of the passage) and the remaining ``text``. Words are split on ASCII whitespace
    and compared after ASCII lowercasing.

    All exact duplicates are found. A near duplicate is found if it is similar to any passage in an
    earlier document that shares enough of its MinHashes, regardless of where those occur first.

    Null and empty texts are returned empty, and texts that are too short are returned unchanged.
    Passages are not deduplicated within a document, even if several rows share its id. Rows with
    a null id are left unchanged and are never used as a source.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if rule.width < 2 or not 0 < rule.min_votes <= rule.hashes:
        raise ValueError(
            f"spans need two shingles or more, and from one vote to all: {rule}"
        )

    candidates = map_with_frequencies(
        select_keyed_texts(documents).where(isnotnull("doc_id")),
        lambda part: rule.tokens(part["text"]).distinct().values,
        lambda part, lookup_frequency: _find_candidate_stretches(
            part, lookup_frequency, rule
        ),
        _STRETCHES_SCHEMA,
        shard_bytes,
    )
    dedup_columns = {
        "stretch": monotonically_increasing_id(),
        "content": xxhash64("hashes"),
        "last": expr("octet_length(hashes) div 8") - rule.width,
    }
    stretches = stored(candidates.withColumns(dedup_columns))
    intervals = reduce(
        DataFrame.unionByName, _find_duplicate_intervals(stretches, rule, shard_bytes)
    )
    word_range = struct(
        (col("origin") + col("first")).alias("start"),
        (col("origin") + col("last") + rule.min_words).alias("end"),
        "source_id",
    )
    duplicate_ranges = stored(
        intervals.join(stretches.select("stretch", "origin", *ROW_KEY), "stretch")
        .groupBy(*ROW_KEY)
        .agg(array_sort(collect_set(word_range)).alias("repeats"))
    )
    annotated = apply_findings(
        select_texts(documents),
        duplicate_ranges,
        lambda rows, findings: rows.withColumn("repeats", findings["repeats"]),
    )
    return map_texts(annotated, _remove_duplicate_ranges, _RESULT_SCHEMA)
