"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two generative models. Adding Gumbel noise to
the log weights and taking the top ``k`` samples ``k`` documents without replacement, in proportion
to their weights (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fleetspark.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    map_texts,
    with_prefix_sums,
    stored,
    text_or_empty,
)
from fleetspark.llm.words import Ragged, Words, hash_ngrams, slice_batches

_WEIGHTS_SCHEMA = "doc_id long, text_hash long, n_features long, log_weight double"
_UNIFORM_BITS = 52


def _hash_features(texts: pa.Array, num_buckets: int) -> list[Ragged]:
    """Hash unigrams and bigrams into buckets. Runs of punctuation count as words."""
    unigrams = Words(pc.ascii_lower(texts), marks=string.punctuation).hashes()
    return [
        Ragged((hashes % np.uint64(num_buckets)).view(np.int64), bounds)
        for hashes, bounds in (unigrams, hash_ngrams(unigrams, range(2)))
    ]


def count_features(documents: DataFrame, num_buckets: int) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, dtype=np.int64)
        for batch in slice_batches(batches):
            for features in _hash_features(batch["text"], num_buckets):
                counts += np.bincount(features.values, minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    totals = (
        documents.select(text_or_empty().alias("text"))
        .mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(num_buckets, dtype=np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = 10_000, prior: float = 10.0
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target model is smoothed towards the raw model with a weight of ``prior`` pseudocounts per
    bucket. A small target corpus thus gives ratios near one, and an empty one gives exactly one.
    """
    raw_counts = count_features(raw, num_buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = count_features(target, num_buckets)
    prior_total = prior * num_buckets
    return np.log(
        (target_counts / raw_probs + prior_total) / (target_counts.sum() + prior_total)
    )


def compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    """Return each row's ``ROW_KEY`` with ``n_features`` and ``log_weight`` (both 0 if no words)."""

    def compute_weights(batch: pa.RecordBatch) -> list:
        features = _hash_features(batch["text"], len(log_ratios))
        log_weights = sum(
            np.bincount(ngrams.owners, log_ratios[ngrams.values], len(batch))
            for ngrams in features
        )
        return [
            batch["doc_id"],
            batch["text_hash"],
            sum(ngrams.counts for ngrams in features),
            log_weights,
        ]

    return map_texts(select_keyed_texts(documents), compute_weights, _WEIGHTS_SCHEMA)


def importance_resample(
    documents: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction ``share`` of the rows by weight, rounded to the nearest row count.

    Returns one row per input row: ``doc_id``, ``n_features``, ``log_weight``, ``sample_key`` (log
    weight plus Gumbel noise), its 1-based ``rank`` and a ``selected`` flag. The noise depends only
    on the seed, id and text, so sampling is deterministic. Texts without words have a null key and
    rank last. Ties are broken by ascending id, nulls last; duplicate rows get consecutive ranks.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    random_bits = shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 64 - _UNIFORM_BITS)
    gumbel = -log(-log((random_bits + 0.5) / 2.0**_UNIFORM_BITS))
    key = when(col("n_features") > 0, col("log_weight") + gumbel)
    scored = stored(
        compute_importance_weights(documents, log_ratios).withColumn("sample_key", key)
    )
    order = [desc_nulls_last("sample_key"), asc_nulls_last("doc_id"), "text_hash"]
    rank = col("ahead") + 1
    return with_prefix_sums(scored, order, {"ahead": lit(1)}).select(
        "doc_id",
        "n_features",
        "log_weight",
        "sample_key",
        rank.alias("rank"),
        (rank <= round(share * scored.count())).alias("selected"),
    )
