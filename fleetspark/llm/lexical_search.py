"""Exact BM25 search that retrieves the top-k documents for every item in a query table.

The corpus is scanned once and reduced to term vectors over the query vocabulary, which also provide
the corpus statistics. Each task then searches its own partition, one size-limited
:class:`~fleetspark.llm.document_tree.DocumentTree` at a time, and emits only its local top-k for
each item. Posting lists are never shuffled, so a term found in every document causes no skew.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    row_number,
    size,
    struct,
)

from fleetspark.llm.document_tree import NO_ID, DocumentTree, QueryBatch, TopKResults
from fleetspark.llm.frames import (
    arrow_schema,
    to_record_batch,
    map_texts,
    with_prefix_sums,
    stored,
    select_texts,
    text_or_empty,
)
from fleetspark.llm.words import (
    HashIndex,
    Ragged,
    Words,
    to_list_array,
    chunk_by_size,
    rebatch,
    run_starts,
    slice_batches,
)
from fleetspark.sources.tables import create_literal_table

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_VECTORS_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
_HITS_SCHEMA = "item long, doc_id long, score long"

# Approximate number of query terms per tree, and maximum number of term counts in its leaves.
_TREE_TERMS = 2**13
_TREE_CELLS = 2**24
_VECTOR_BATCH_SIZE = 2**14


class BM25Scoring(NamedTuple):
    """Parameters for integer BM25, with ``k1`` in tenths and ``b`` in percent.

    Let ``N`` be the number of documents with at least one term, ``L`` their total length in terms,
    and ``df`` a term's document frequency. The term's IDF weight is
    ``floor(1000 * ln((2N + 2) / (2 df + 1)))``. A document of ``n`` terms has the length norm
    ``m = 100 - b + b * n * N // L``. Each query term with term frequency ``tf`` contributes
    ``weight * (10**9 * tf // (1000 * tf + k1 * m))`` to the document's score.
    """

    k1: int = 8
    b: int = 90


class _CorpusStats(NamedTuple):
    """The number of documents with terms, their total length, and per-term document frequencies."""

    documents: int
    length: int
    holders: np.ndarray

    def weights(self, term_ids: np.ndarray) -> np.ndarray:
        ratios = (2.0 * self.documents + 2) / (2.0 * self.holders[term_ids] + 1)
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64
        )

    def norms(self, lengths: list[int], scoring: BM25Scoring) -> np.ndarray:
        """Return ``k1 * m`` for each document length.

        Intermediate values can exceed 64 bits for a long document in a large corpus.
        """
        scaled_lengths = [
            scoring.b * length * self.documents // self.length for length in lengths
        ]
        return scoring.k1 * (100 - scoring.b + np.array(scaled_lengths, dtype=np.int64))


def _terms(texts: pa.Array) -> Ragged:
    return Words(pc.ascii_lower(texts), _SEPARATORS).hashes()


def _build_term_vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Compute each document's ``length`` and the ``counts`` of its in-vocabulary ``terms``."""
    vocabulary_broadcast = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = arrow_schema(_VECTORS_SCHEMA)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(vocabulary_broadcast.value)
        for batch in slice_batches(batches):
            words = _terms(batch["text"])
            positions, term_ids = index.find(words.values)
            keys, counts = np.unique(
                words.owners[positions] << 32 | term_ids, return_counts=True
            )
            bounds = np.searchsorted(keys >> 32, np.arange(len(batch) + 1))
            vectors = (
                to_list_array(bounds, column.astype(np.int32))
                for column in (keys, counts)
            )
            yield to_record_batch([batch["doc_id"], words.counts, *vectors], schema)

    return stored(
        select_texts(documents)
        .mapInArrow(vectorize, _VECTORS_SCHEMA)
        .where("length > 0")
    )


def _compute_corpus_stats(vectors: DataFrame, vocabulary_size: int) -> _CorpusStats:
    num_documents, total_length = vectors.agg(count("*"), F.sum("length")).first()
    counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, dtype=np.int64)
    doc_freqs[counts["term"].to_numpy()] = counts["count"].to_numpy()
    return _CorpusStats(num_documents, total_length, doc_freqs)


class _TopKSearch:
    """A per-task search that accumulates top-k results across trees for a batch of query items."""

    def __init__(self, names: np.ndarray, terms: Ragged, stats: _CorpusStats, top: int):
        self._names = names
        self._leaders = TopKResults(len(names), top)
        self._terms, term_indices = np.unique(terms.values, return_inverse=True)
        frequency_order = np.argsort(-stats.holders[self._terms], kind="stable")
        self._columns, self._index = np.argsort(frequency_order), HashIndex(self._terms)
        weights = stats.weights(self._terms[frequency_order])
        self._queries = QueryBatch(
            Ragged(self._columns[term_indices], terms.bounds), weights
        )

    def add(self, vectors: pa.RecordBatch, norms: np.ndarray) -> None:
        for rows in chunk_by_size(np.full(len(vectors), len(self._terms)), _TREE_CELLS):
            chunk = vectors[rows]
            matches, term_indices = self._index.find(
                chunk["terms"].flatten().to_numpy().astype(np.int64)
            )
            if len(matches):
                term_freqs = chunk["counts"].flatten().to_numpy()[matches]
                row_indices = np.repeat(
                    np.arange(len(chunk)), chunk["terms"].value_lengths()
                )[matches]
                counts = np.zeros(
                    (len(chunk), len(self._terms)), np.min_scalar_type(term_freqs.max())
                )
                counts[row_indices, self._columns[term_indices]] = term_freqs
                ids = chunk["doc_id"].fill_null(NO_ID)
                null_id_mask = chunk["doc_id"].is_null()
                tree = DocumentTree(
                    counts, norms[rows], ids.to_numpy(), np.array(null_id_mask)
                )
                tree.search(self._queries, self._leaders)

    def hits(self) -> list:
        results = self._leaders
        hit_mask = self._leaders.scores > 0
        ids = pa.array(results.ids[hit_mask], mask=results.nameless[hit_mask])
        return [
            np.repeat(self._names, hit_mask.sum(axis=1)),
            ids,
            results.scores[hit_mask],
        ]


def _retrieve_candidates(
    documents: DataFrame, block: pa.Table, scoring: BM25Scoring, top: int
) -> DataFrame:
    """Return each task's top-k hits for a block of (``item``, ``term``) rows sorted by item."""
    item_ids = block["item"].to_numpy()
    starts = run_starts(block["item"].to_numpy())
    vocabulary, term_ids = np.unique(
        block["term"].to_numpy().view(np.uint64), return_inverse=True
    )
    vectors = _build_term_vectors(documents, vocabulary)
    schema = arrow_schema(_HITS_SCHEMA)
    queries = item_ids[starts], term_ids, np.append(starts, len(item_ids))
    query_broadcast = documents.sparkSession.sparkContext.broadcast(
        (*queries, *_compute_corpus_stats(vectors, len(vocabulary)))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, values, bounds, *stats_fields = query_broadcast.value
        terms = Ragged(values, bounds)
        stats = _CorpusStats(*stats_fields)
        searches = [
            _TopKSearch(items[chunk], terms.part(chunk), stats, top)
            for chunk in chunk_by_size(terms.counts, _TREE_TERMS)
        ]
        for batch in rebatch(batches, _VECTOR_BATCH_SIZE):
            norms = stats.norms(batch["length"].to_pylist(), scoring)
            for search in searches:
                search.add(batch, norms)
        return (to_record_batch(search.hits(), schema) for search in searches)

    return vectors.where(size("terms") > 0).mapInArrow(search_partition, _HITS_SCHEMA)


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return distinct (``key``, ``term``) pairs, where ``key`` is a struct wrapping ``item_id``."""

    def explode_terms(batch: pa.RecordBatch) -> list:
        terms = _terms(batch["text"]).distinct()
        return [batch["item_id"].take(terms.owners), terms.values.view(np.int64)]

    texts = items.select("item_id", text_or_empty().alias("text"))
    terms = map_texts(texts, explode_terms, f"item_id {texts.dtypes[0][1]}, term long")
    return stored(terms.select(struct("item_id").alias("key"), "term").distinct())


def ranked_search(
    documents: DataFrame,
    items: DataFrame,
    top: int = 10,
    scoring: BM25Scoring = BM25Scoring(),
    block_terms: int = 2**20,
) -> DataFrame:
    """Retrieve the ``top`` documents with a positive score for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``; see :class:`BM25Scoring`.
    Terms are runs of ASCII letters, digits and non-ASCII characters. They are ASCII-lowercased and
    compared by their 64-bit hashes. Ties are broken by ascending ``doc_id``.

    Items are broadcast in blocks, at 24 bytes per term. A block ends with the item that reaches
    ``block_terms`` terms. Each block requires one scan of the corpus.

    Null and empty texts have no terms: such documents never match and are excluded from corpus
    statistics, and such items return no rows. Each row of ``documents`` is ranked independently,
    even if ids repeat, and null ids sort last in ties. Rows of ``items`` with the same id,
    including null, are merged into one item with the union of their terms.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if top < 1 or scoring.k1 < 0 or not 0 <= scoring.b <= 100:
        raise ValueError(
            f"top must be positive, k1 not negative and b a percentage: {scoring}"
        )
    terms = _extract_item_terms(items)
    # Use each item's offset (the total term count of preceding items) as its surrogate key.
    sizes = terms.groupBy("key").agg(count("*").alias("size"))
    offsets = stored(
        with_prefix_sums(sizes, ["key"], {"item": col("size")}).drop("size")
    )
    item_terms = terms.join(offsets, "key").drop("key")
    max_offset = offsets.agg(F.max("item")).first()[0] or 0
    blocks = (
        item_terms.where(col("item").between(start, start + block_terms - 1)).toArrow()
        for start in range(0, max_offset + 1, block_terms)
    )
    block_hits = (
        _retrieve_candidates(documents, block.sort_by("item"), scoring, top)
        for block in blocks
        if block
    )
    hits = reduce(
        DataFrame.union,
        block_hits,
        create_literal_table(documents.sparkSession, [], _HITS_SCHEMA),
    )
    rank_window = Window.partitionBy("item").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top
    )
    return ranked.join(offsets, "item").select("key.item_id", "rank", "doc_id", "score")
