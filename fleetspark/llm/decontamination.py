"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions that break every contiguous n-gram. Benchmark items and documents are joined
on their seeds. Each match yields a candidate alignment, which is verified word by word.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    array_sort,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
    when,
)

from fleetspark.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    map_texts,
    stored,
    text_or_empty,
    exclude_documents,
)
from fleetspark.llm.words import (
    SPACE_AND_PUNCTUATION,
    Ragged,
    Words,
    counts_to_bounds,
    hash_ngrams,
    to_list_array,
    ranges,
    run_starts,
    to_struct_array,
)

# For any three substitutions in sixteen words, at least one of these masks still matches.
SEED_MASKS = ("1110111", "110010000111")

_SEEDS_SCHEMA = (
    "words array<long>, seeds array<struct<seed: long, positions: array<int>>>"
)
# Scripts written without spaces between words. Each character is tokenized as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# Each seed sets four bits in one 64-bit Bloom filter cell, chosen by the seed bits at these shifts.
_BLOOM_HASH_SHIFTS = (34, 40, 46, 52)
# Keep the filter sparse: one false positive among thousands of seeds gets a document shuffled.
_CELLS_PER_SEED = 16


class OverlapConfig(NamedTuple):
    """Overlap criteria: ``window`` consecutive item words with at most ``substitutions`` replaced.

    An item shorter than the window must match over its full length, with the allowed substitutions
    scaled proportionally and capped at what ``masks`` are guaranteed to tolerate. An item shorter
    than every mask is used as a single seed and must match exactly. Sequences of up to
    ``chance_words`` words often occur by chance, so items that short must match the entire text.
    """

    window: int = 16
    substitutions: int = 3
    chance_words: int = 3
    masks: Sequence[str] = SEED_MASKS

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def is_lossless(self, length: int, substitutions: int) -> bool:
        """Check that a seed matches for every placement of the substitutions in ``length`` words."""
        seeds = [
            {start + offset for offset in mask_offsets}
            for mask_offsets in self.offsets
            for start in range(length - mask_offsets[-1])
        ]
        placements = combinations(range(length), substitutions)
        return all(
            any(seed.isdisjoint(positions) for seed in seeds)
            for positions in placements
        )

    def matches_needed(self) -> Iterator[int]:
        """Yield the minimum number of matching words for each length from 1 to ``window``."""
        if not self.is_lossless(self.window, self.substitutions):
            raise ValueError(f"the masks would miss some overlaps: {self}")
        for length in range(1, self.window + 1):
            allowed_counts = range(self.substitutions * length // self.window + 1)
            lossless_counts = (
                count for count in allowed_counts if self.is_lossless(length, count)
            )
            yield length - max(lossless_counts, default=0)


def _hash_words(texts: pa.Array) -> Ragged:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return Words(normalized, SPACE_AND_PUNCTUATION).hashes()


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    indices = np.arange(len(seeds))
    cells = bloom_filter[seeds.view(np.int64) & (len(bloom_filter) - 1)]
    for shift in _BLOOM_HASH_SHIFTS:
        hits = np.flatnonzero(
            cells >> (seeds >> np.uint64(shift) & np.uint64(63)) & np.uint64(1)
        )
        indices = indices[hits]
        seeds = seeds[hits]
        cells = cells[hits]
    return indices


def _extract_seeds(
    words: Ragged,
    config: OverlapConfig,
    short_lengths: Sequence[int],
    bloom_filter: np.ndarray | None = None,
) -> pa.ListArray:
    """Return the distinct seeds of each text, with their word positions.

    Each of ``short_lengths`` gets its own contiguous mask. Without ``bloom_filter``, the texts are
    benchmark items, and such a mask applies only to items of exactly that length. With
    ``bloom_filter``, only seeds that pass the filter are returned.
    """
    seeds_per_mask = []
    for mask in (*config.masks, *("1" * length for length in short_lengths)):
        hashes, bounds = hash_ngrams(
            words, [offset for offset, bit in enumerate(mask) if bit == "1"]
        )
        hashes += np.uint64(int(mask, 2))
        if bloom_filter is not None:
            seed_indices = _probe_bloom_filter(hashes, bloom_filter)
        elif mask in config.masks:
            seed_indices = np.arange(len(hashes))
        else:
            seed_indices = bounds[:-1][words.counts == len(mask)]
        row_indices = np.searchsorted(bounds, seed_indices, side="right") - 1
        seeds_per_mask.append(
            (
                row_indices,
                hashes[seed_indices].view(np.int64),
                seed_indices - bounds[row_indices],
            )
        )
    row_indices, seeds, positions = (
        np.concatenate(column) for column in zip(*seeds_per_mask, strict=True)
    )
    order = np.lexsort((seeds, row_indices))
    starts = run_starts(row_indices[order], seeds[order])
    position_lists = to_list_array(np.append(starts, len(order)), positions[order])
    counts = np.bincount(row_indices[order[starts]], minlength=len(words.counts))
    return to_list_array(
        counts_to_bounds(counts),
        to_struct_array(seed=seeds[order[starts]], positions=position_lists),
    )


def _candidate_alignments(doc_positions: Column, item_positions: Column) -> Column:
    """Return a seed's candidate shifts, or the full shift range if it is frequent in both texts."""
    min_shift = array_min(doc_positions) - array_max(item_positions)
    max_shift = array_max(doc_positions) - array_min(item_positions)
    pairwise_shifts = transform(
        doc_positions,
        lambda doc_pos: transform(item_positions, lambda item_pos: doc_pos - item_pos),
    )
    is_rare = (
        size(doc_positions).cast("long") * size(item_positions) <= max_shift - min_shift
    )
    return when(is_rare, flatten(pairwise_shifts)).otherwise(
        sequence(min_shift, max_shift)
    )


def _build_bloom_filter(seeds_df: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit cells. A low ``max_bytes`` only adds false positives."""
    num_cells = (
        1 << min(seeds_df.count() * _CELLS_PER_SEED, max_bytes // 16).bit_length()
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _BLOOM_HASH_SHIFTS
    )
    populated_cells = (
        seeds_df.groupBy(col("seed").bitwiseAND(num_cells - 1).alias("cell"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, dtype=np.uint64)
    cells[populated_cells["cell"].to_numpy()] = (
        populated_cells["bits"].to_numpy().view(np.uint64)
    )
    return cells


def _max_window_matches(equal: pa.Array, widths: pa.Array) -> pa.Array:
    """Return the maximum number of true values in any sliding window of each list.

    Each list must be at least as long as its window.
    """
    width = widths.to_numpy()
    bounds = counts_to_bounds(equal.value_lengths().to_numpy())
    prefix_sums = counts_to_bounds(equal.flatten().to_numpy(zero_copy_only=False))
    window_counts = np.diff(bounds) - width + 1
    starts = ranges(bounds[:-1], window_counts)
    match_counts = (
        prefix_sums[starts + np.repeat(width, window_counts)] - prefix_sums[starts]
    )
    return pa.array(
        np.maximum.reduceat(match_counts, counts_to_bounds(window_counts)[:-1])
    )


def find_benchmark_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_filter_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Return one row per document (``ROW_KEY``) and overlapping item (``item_id``, ``text``).

    ``matched_words`` counts the matching words in the best alignment, out of ``item_words``. Case
    and ASCII punctuation are ignored. A window may extend past either end of the document, where
    its words count as substitutions. Every overlap that satisfies ``config`` is found.

    The corpus is scanned once and prefiltered with a broadcast Bloom filter of the benchmark seeds,
    capped at ``max_filter_bytes``. Only documents that pass the filter are shuffled.
    """
    min_matches = lit(list(config.matches_needed()))
    unmasked_lengths = range(1, min(map(len, config.masks)))

    def extract_item_seeds(batch: pa.RecordBatch) -> list:
        words = _hash_words(batch["text"])
        return [
            batch["item_id"],
            words.to_arrow(),
            _extract_seeds(words, config, unmasked_lengths),
        ]

    id_type = benchmark_df.select("item_id").dtypes[0][1]
    distinct_items_df = benchmark_df.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    items_df = stored(
        map_texts(
            distinct_items_df, extract_item_seeds, f"item_id {id_type}, {_SEEDS_SCHEMA}"
        ).withColumn("item", monotonically_increasing_id())
    )
    item_seeds_df = items_df.select("item", inline("seeds")).withColumnRenamed(
        "positions", "in_item"
    )
    lengths_df = items_df.select(size("words").alias("length")).where(
        col("length") < unmasked_lengths.stop
    )
    short_lengths = [
        row.length for row in lengths_df.distinct().collect() if row.length
    ]
    bloom_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds_df, max_filter_bytes)
    )

    def extract_document_seeds(batch: pa.RecordBatch) -> list:
        words = _hash_words(batch["text"])
        seeds = _extract_seeds(words, config, short_lengths, bloom_broadcast.value)
        is_candidate = pc.greater(seeds.value_lengths(), 0)
        columns = batch["doc_id"], batch["text_hash"], words.to_arrow(), seeds
        return [column.filter(is_candidate) for column in columns]

    candidates_df = stored(
        map_texts(
            select_keyed_texts(documents_df),
            extract_document_seeds,
            f"doc_id long, text_hash long, {_SEEDS_SCHEMA}",
        ).withColumn("suspect", monotonically_increasing_id())
    )
    shifts = _candidate_alignments(col("positions"), col("in_item"))
    alignments_df = (
        candidates_df.select("suspect", inline("seeds"))
        .join(item_seeds_df, "seed")
        .select("suspect", "item", explode(shifts).alias("shift"))
        .distinct()
    )
    match_flags = transform(
        "item_words",
        lambda word, index: word.eqNullSafe(get("words", index + col("shift"))),
    )
    item_length = size("item_words")
    width = least(size("equal"), lit(config.window))
    max_matches = arrow_udf(_max_window_matches, "long")("equal", width)
    return (
        alignments_df.join(
            items_df.select("item", "item_id", col("words").alias("item_words")), "item"
        )
        .join(candidates_df.drop("seeds"), "suspect")
        .where((item_length > config.chance_words) | (item_length == size("words")))
        .select(*ROW_KEY, "item", "item_id", explode(array(match_flags)).alias("equal"))
        .where(max_matches >= min_matches[width - 1])
        .groupBy(*ROW_KEY, "item", "item_id")
        .agg(
            F.max(size(array_remove("equal", False))).alias("matched_words"),
            F.max(size("equal")).alias("item_words"),
        )
        .drop("item")
    )


def detect_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``matched_words`` for each input row.

    ``item_ids`` lists the items found by :func:`find_benchmark_overlaps`, and ``matched_words`` is
    the highest match count among them. Documents and items with null or empty text never match, and
    an empty benchmark leaves every document clean. Each row is evaluated on its own text,
    regardless of its ID. Items with a null ID count as contamination but are not listed.
    Long text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    overlaps_df = (
        find_benchmark_overlaps(documents_df, benchmark_df, config)
        .groupBy(*ROW_KEY)
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    row_keys_df = select_keyed_texts(documents_df).select(*ROW_KEY).toDF("id", "hash")
    join_condition = col("id").eqNullSafe(col("doc_id")) & (
        col("hash") == col("text_hash")
    )
    return row_keys_df.join(overlaps_df, join_condition, "left").select(
        col("id").alias("doc_id"),
        isnotnull("matched_words").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("matched_words", lit(0)).cast("long").alias("matched_words"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Drop the documents that :func:`detect_contamination` would flag as contaminated."""
    return exclude_documents(
        documents_df,
        find_benchmark_overlaps(documents_df, benchmark_df, config).select(*ROW_KEY),
    )
