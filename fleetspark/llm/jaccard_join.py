"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending document frequency, two similar documents must share a shingle
in their prefixes. Documents with the same set size and prefix form a group, which is filtered as a
unit; only the members of group pairs that pass are compared (Bouros et al., "Spatio-Textual
Similarity Joins", 2012).

A large cluster of near-duplicates has quadratically many edges, but only a few are needed to
connect it. Each group is therefore first compared with the hub of each of its prefix shingles. A
second join covers all remaining pairs, skipping those already in the same component. When texts
are variants of one template, nearly all pairs share a prefix shingle, so the join also bounds each
pair's overlap using bitmaps of the full sets (Sandes et al., "Bitmap Filter", 2020).
"""

import hashlib
from fractions import Fraction
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from fleetspark.llm.frames import stored, select_texts, exclude_documents
from fleetspark.llm.frequencies import (
    SHARD_BYTES,
    FrequencyLookup,
    map_with_frequencies,
)
from fleetspark.llm.words import Ragged, Words, counts_to_bounds, hash_ngrams, ranges
from fleetspark.operators.components import find_connected_components
from fleetspark.operators.keyed import lookup_join

_SHINGLE_SETS_SCHEMA = (
    "doc_id long, size long, shared array<long>, prefix_length int, bitmap array<long>, "
    "set_key binary, group_key binary"
)
_BITMAP_WORDS = 16


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A non-blank text with fewer than ``shingle_words`` words is padded to a single shingle.
    """
    words = Words(pc.ascii_lower(texts)).hashes()
    bounds = counts_to_bounds(
        np.where(words.counts > 0, np.maximum(words.counts, shingle_words), 0)
    )
    padded = np.zeros(bounds[-1], dtype=np.uint64)
    padded[ranges(bounds[:-1], words.counts)] = words.values
    return hash_ngrams(Ragged(padded, bounds), range(shingle_words)).distinct()


def _digest(*arrays: np.ndarray) -> bytes:
    return hashlib.blake2b(
        b"".join(map(np.ndarray.tobytes, arrays)), digest_size=16
    ).digest()


def _build_bitmaps(sets: Ragged) -> pa.ListArray:
    """Build a bitmap for each non-empty set, hashing each shingle to one bit."""
    bits = np.zeros((len(sets.counts), 64 * _BITMAP_WORDS), dtype=bool)
    bits[sets.owners, sets.values % np.uint64(bits.shape[1])] = True
    words = np.packbits(bits[sets.counts > 0]).view(np.uint64)
    return Ragged(words, counts_to_bounds(_BITMAP_WORDS * (sets.counts > 0))).to_arrow()


def _order_sets_by_frequency(
    sets: Ragged, get_freqs: FrequencyLookup, threshold: Fraction
) -> list:
    """Sort each set's shared shingles by ascending document frequency.

    Returns the columns of ``_SHINGLE_SETS_SCHEMA`` except ``doc_id``.

    Shingles unique to one document sort first and can never match, so they are only counted.
    A document whose prefix contains only unique shingles has no edges.
    """
    doc_freqs = get_freqs(sets.values)
    row_indices = sets.owners
    min_overlap = -(-sets.counts * threshold.numerator // threshold.denominator)
    prefix_lengths = sets.where(doc_freqs > 1).counts - np.maximum(min_overlap, 1) + 1
    mask = (doc_freqs > 1) & (prefix_lengths > 0)[row_indices]
    values, bounds = sets.where(mask)
    shared = Ragged(values[np.lexsort((doc_freqs[mask], row_indices[mask]))], bounds)

    sizes = sets.counts
    set_keys = [None] * len(sizes)
    group_keys = [None] * len(sizes)
    for row in np.flatnonzero(prefix_lengths > 0):
        prefix = shared.values[bounds[row] : bounds[row] + prefix_lengths[row]]
        set_keys[row] = _digest(sets.values[sets.bounds[row] : sets.bounds[row + 1]])
        group_keys[row] = _digest(sizes[row : row + 1], prefix)
    return [
        sizes,
        shared.to_arrow(),
        prefix_lengths,
        _build_bitmaps(shared),
        set_keys,
        group_keys,
    ]


def _aggregate_groups(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate to one row per group, identified by the ``member`` with the smallest ``doc_id``.

    ``all`` and ``any`` are the bitwise AND and OR of the members' bitmaps.
    """
    bitmap_words = [col("bitmap")[i] for i in range(_BITMAP_WORDS)]
    return members.groupBy("group_key", *extra_keys).agg(
        min_by("member", "doc_id").alias("leader"),
        first("size").alias("size"),
        first(size("shared")).alias("n_shared"),
        first(F.slice("shared", 1, col("prefix_length"))).alias("prefix"),
        array(*map(bit_and, bitmap_words)).alias("all"),
        array(*map(bit_or, bitmap_words)).alias("any"),
    )


def _build_prefix_postings(
    groups: DataFrame, threshold: Fraction, *extra_cols: str
) -> DataFrame:
    """Explode each group's prefix into one posting per ``shingle``.

    If this is the first shingle shared with a candidate, the overlap can contain only it and later
    shingles. ``room`` is the largest candidate set size that can still meet the threshold.
    """
    num, denom = threshold.as_integer_ratio()
    max_candidate_size = expr(
        f"(n_shared - position) * {num + denom}L div {num} - size"
    )
    return groups.select(
        "leader",
        "size",
        "n_shared",
        *extra_cols,
        posexplode("prefix").alias("position", "shingle"),
    ).select("shingle", "leader", "size", max_candidate_size.alias("room"), *extra_cols)


def _passes_length_and_position_filters(left: Column, right: Column) -> Column:
    """Check two postings of the same shingle against the length and position filters."""
    return (left["size"] <= right["room"]) & (right["size"] <= left["room"])


def _passes_bitmap_filter(left: Column, right: Column, threshold: Fraction) -> Column:
    """Check whether the bitmap upper bound on the overlap meets the threshold.

    Each bit set in ``left`` but not in ``right`` implies a shingle that ``right`` is missing.
    """
    missing_bits = sum(
        bit_count(left["all"][i].bitwiseAND(bitwise_not(right["any"][i])))
        for i in range(_BITMAP_WORDS)
    )
    num, denom = threshold.as_integer_ratio()
    return (left["n_shared"] - missing_bits) * (num + denom) >= (
        left["size"] + right["size"]
    ) * num


def _ordered_pair(left: Column | str, right: Column | str) -> list[Column]:
    return [least(left, right).alias("one"), greatest(left, right).alias("other")]


def _hub_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each member with its group's leader and with the leaders of its group's hubs.

    A shingle's hub is the group in which it sorts earliest. That group has the fewest rare
    shingles of its own, so it is the most likely to be similar to the others.
    """
    groups = stored(_aggregate_groups(members))
    postings = _build_prefix_postings(groups, threshold)
    posting = struct(
        (col("room") / col("size")).alias("earliness"), "size", "room", "leader"
    )
    hubs = postings.groupBy("shingle").agg(F.max(posting).alias("hub"))
    leader_pairs = (
        lookup_join(postings, hubs, "shingle", how="inner")
        .where(_passes_length_and_position_filters(posting, col("hub")))
        .select("leader", col("hub.leader").alias("other"))
        .union(groups.select("leader", "leader"))
        .distinct()
    )
    membership = lookup_join(
        members.select("member", "group_key"),
        groups.select("group_key", "leader"),
        "group_key",
    )
    pairs = membership.join(leader_pairs, "leader").select(
        col("member").alias("one"), "other"
    )
    return pairs.where(col("one") != col("other"))


def _find_cross_component_pairs(
    members: DataFrame, roots: DataFrame, threshold: Fraction, tile: int
) -> DataFrame:
    """Return all pairs of members in different components whose groups pass the filters.

    Groups are split by component. For each shingle, postings outside its largest component are
    joined with all of its postings, in ``tile`` by ``tile`` blocks distributed across tasks.
    """
    labeled = _with_component_roots(members, roots)
    groups = stored(_aggregate_groups(labeled, "root"))
    postings = _build_prefix_postings(groups, threshold, "root")
    cross_component_shingles = (
        postings.groupBy("shingle", "root")
        .agg(
            count("*").alias("count"),
            F.min("size").alias("size"),
            F.max("room").alias("room"),
        )
        .groupBy("shingle")
        .agg(
            max_by("root", "count").alias("largest"),
            ceil(F.sum("count") / tile).alias("columns"),
            ceil((F.sum("count") - F.max("count")) / tile).alias("rows"),
            struct(F.min("size").alias("size"), F.max("room").alias("room")).alias(
                "easiest"
            ),
        )
        .where(col("rows") > 0)
    )
    candidates = stored(
        lookup_join(postings, cross_component_shingles, "shingle", how="inner")
        .where(
            _passes_length_and_position_filters(struct("size", "room"), col("easiest"))
        )
        .join(
            groups.select("leader", col("n_shared").cast("long"), "all", "any"),
            "leader",
        )
    )
    posting = struct("leader", "root", "size", "room", "n_shared", "all", "any")

    def assign_tiles(
        rows: DataFrame, alias: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        return rows.select(
            "shingle",
            posting.alias(alias),
            pmod(xxhash64("leader"), col(hash_axis)).alias(f"of_{hash_axis}"),
            explode(sequence(lit(0), col(replica_axis) - 1)).alias(
                f"of_{replica_axis}"
            ),
        )

    a, b = col("a"), col("b")
    left = assign_tiles(
        candidates.where(col("root") != col("largest")), "a", "rows", "columns"
    )
    group_pairs = (
        left.join(
            assign_tiles(candidates, "b", "columns", "rows"),
            ["shingle", "of_rows", "of_columns"],
        )
        .where((a["root"] != b["root"]) & _passes_length_and_position_filters(a, b))
        .where(
            _passes_bitmap_filter(a, b, threshold)
            & _passes_bitmap_filter(b, a, threshold)
        )
        .select(*_ordered_pair("a.leader", "b.leader"))
        .distinct()
    )
    keys = "group_key", "root"
    membership = stored(
        lookup_join(
            labeled.select("member", *keys), groups.select("leader", *keys), *keys
        )
    )
    for side in ("one", "other"):
        side_members = membership.select(col("leader").alias(side), "member")
        group_pairs = (
            group_pairs.join(side_members, side)
            .drop(side)
            .withColumnRenamed("member", side)
        )
    return group_pairs


def _verified(pairs: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the document ids of candidate pairs whose Jaccard similarity meets the threshold."""
    for side, alias in (("one", "a"), ("other", "b")):
        sets = members.select(
            col("member").alias(side), struct("doc_id", "size", "shared").alias(alias)
        )
        pairs = pairs.join(sets, side)
    num, denom = threshold.as_integer_ratio()
    overlap = size(array_intersect("a.shared", "b.shared")).cast("long")
    is_similar = overlap * (num + denom) >= (col("a.size") + col("b.size")) * num
    return pairs.where(is_similar).select("a.doc_id", "b.doc_id").toDF("node", "root")


def _with_component_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(rows, roots.withColumnRenamed("node", "doc_id"), "doc_id")
    return joined.withColumn("root", coalesce("root", "doc_id"))


def find_jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    *,
    shard_bytes: int = SHARD_BYTES,
    tile: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents share an edge if the
    Jaccard similarity of their shingle sets is greater than or equal to ``threshold``.
    ``component_id`` is the smallest id in the connected component. Shingles are compared by their
    64-bit hashes. ``shard_bytes`` and ``tile`` control task size and do not affect the result.

    A text shorter than ``shingle_words`` words yields one shingle. Null, empty and blank texts have
    no shingles and no edges. Rows with a null id have no edges and a null component. Rows that
    share an id are treated as one document with the edges of all its texts.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def build_set_columns(batch: pa.RecordBatch, get_freqs: FrequencyLookup) -> list:
        sets = build_shingle_sets(batch["text"], shingle_words)
        return [
            batch["doc_id"],
            *_order_sets_by_frequency(sets, get_freqs, exact_threshold),
        ]

    sets = stored(
        map_with_frequencies(
            select_texts(documents),
            lambda batch: build_shingle_sets(batch["text"], shingle_words).values,
            build_set_columns,
            _SHINGLE_SETS_SCHEMA,
            shard_bytes,
        )
    )
    candidates = sets.where(isnotnull("doc_id") & isnotnull("set_key"))
    first_aggs = (
        first(name).alias(name) for name in sets.drop("doc_id", "set_key").columns
    )
    members = stored(
        candidates.groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), *first_aggs)
        .withColumn("member", monotonically_increasing_id())
    )
    duplicate_edges = lookup_join(
        candidates.select(col("doc_id").alias("node"), "set_key"),
        members.select(col("doc_id").alias("root"), "set_key"),
        "set_key",
    ).drop("set_key")

    def merge_components(edges: DataFrame, pairs: DataFrame) -> DataFrame:
        return find_connected_components(
            edges.unionByName(_verified(pairs, members, exact_threshold)),
            "node",
            "root",
        )

    roots = merge_components(duplicate_edges, _hub_pairs(members, exact_threshold))
    roots = merge_components(
        roots, _find_cross_component_pairs(members, roots, exact_threshold, tile)
    )
    return _with_component_roots(sets.select("doc_id", "size"), roots).select(
        "doc_id", col("size").alias("n_shingles"), col("root").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Keep the document with the smallest or largest id in each near-duplicate component.

    Components come from :func:`find_jaccard_components`. Rows with a null id or no words are all
    kept. Rows that share an id are kept or dropped together.
    """
    # Bitwise NOT reverses the order of the ids and is its own inverse.
    sort_key = {"smallest": col, "largest": bitwise_not}[keep]("doc_id").alias("doc_id")
    texts = select_texts(documents).select(sort_key, "text")
    duplicates = find_jaccard_components(texts, threshold, shingle_words).where(
        "doc_id <> component_id"
    )
    return exclude_documents(documents, duplicates.select(sort_key))
