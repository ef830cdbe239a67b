"""Toxicity classification with multiple-instance learning: document labels, sentence scores.

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores.
Fitting that score to document labels learns weights for toxic words and stems (cues), which are
then used to locate the offending sentences. There is no built-in word list.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    lit,
    log,
    octet_length,
    size,
    try_divide,
    when,
    xxhash64,
)

from fleetspark.llm.frames import (
    join_texts_with_labels,
    map_texts,
    with_prefix_sums,
    stored,
    select_texts,
    text_or_empty,
)
from fleetspark.llm.words import (
    SPACE_AND_PUNCTUATION,
    WHITESPACE,
    HashIndex,
    Ragged,
    Words,
    to_list_array,
    run_starts,
    slice_batches,
    to_struct_array,
)

# Word prefixes are also features, so that unseen inflections of a known stem are recognised.
_STEM_BYTES = 5, 7
# Baseline logit of a sentence without cues. Scores are relative to it, so such a sentence scores
# exactly 0 and neutral sentences cannot add up to make a long document toxic.
_NEUTRAL_LOGIT = -4.0
_TRAINING_STEPS = 300

_SCORES_SCHEMA = (
    "doc_id long, score double, n_sentences long, "
    "offending array<struct<start: int, end: int, score: double>>"
)
_FLAG_COLUMNS = "toxic", "sampled"
_COUNTS_SCHEMA = "cue long, docs long, toxic long, sampled long"
_BAGS_SCHEMA = "draw long, toxic boolean, cues array<struct<sentence: int, cue: int>>"


class ToxicityModel(NamedTuple):
    """Sorted hashes of the ``cues``, their ``weights``, and the score of a text with no cues."""

    cues: np.ndarray
    weights: np.ndarray
    background: float


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), SPACE_AND_PUNCTUATION)


def _hash_features(words: Words) -> list[np.ndarray]:
    return [words.hashes(length).values for length in (None, *_STEM_BYTES)]


class _Sentences:
    """Splits texts into sentences at line breaks and at . ! or ? followed by whitespace."""

    def __init__(self, texts: pa.Array):
        self.words = words = _tokenize(texts)
        breaks = words.data == ord("\n")
        breaks[1:] |= words.is_any_of(".!?")[:-1] & words.is_any_of(WHITESPACE)[1:]
        breaks = np.flatnonzero(breaks)
        bounds = np.concatenate(([0], np.searchsorted(words.starts, breaks)))
        has_words = np.diff(bounds) > 0
        self.first_words = bounds[:-1][has_words]
        self.ends = breaks[has_words]
        self.bounds = np.searchsorted(self.first_words, words.bounds)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def find(self, cues: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches, ordered by sentence."""
        matches = [cues.find(hashes) for hashes in _hash_features(self.words)]
        word_idx, cue_idx = (
            np.concatenate(column) for column in zip(*matches, strict=True)
        )
        sentence_idx = np.searchsorted(self.first_words, word_idx, side="right") - 1
        return np.divmod(np.unique(sentence_idx << 32 | cue_idx), 1 << 32)


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Convert per-sentence weight sums to ``-log(1 - p)``, which is additive under noisy-OR."""
    return np.logaddexp(0, _NEUTRAL_LOGIT + weight_sums) - np.logaddexp(
        0, _NEUTRAL_LOGIT
    )


def _probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _count_features(part: pa.RecordBatch) -> list:
    """Count the total, toxic and sampled documents that contain each word or stem."""
    words = _tokenize(part["text"])
    hash_arrays = _hash_features(words)
    features = Ragged(
        np.column_stack(hash_arrays).ravel(), len(hash_arrays) * words.bounds
    ).distinct()
    order = np.argsort(features.values)
    hashes = features.values[order]
    doc_idx = features.owners[order]
    starts = run_starts(hashes)
    flag_counts = (
        np.add.reduceat(np.array(part[name], int)[doc_idx], starts)
        for name in _FLAG_COLUMNS
    )
    return [
        hashes[starts].view(np.int64),
        np.diff(starts, append=len(hashes)),
        *flag_counts,
    ]


def _with_sample_flag(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Flag examples as ``sampled`` in ``draw`` order until their text reaches ``max_bytes``."""
    sizes = examples.select("draw", octet_length("text").cast("long").alias("size"))
    cumulative = with_prefix_sums(sizes, ["draw"], {"taken": col("size")})
    cutoff = cumulative.where(col("taken") < max_bytes).agg(F.max("draw")).first()[0]
    return examples.withColumn("sampled", col("draw") <= lit(cutoff))


def _select_candidate_cues(
    examples: DataFrame, rate: float, min_evidence: float
) -> np.ndarray:
    """Return the sampled features whose toxicity rate is significantly above the base ``rate``."""
    docs, toxic = col("docs"), col("toxic")

    def llr_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    log_likelihood_ratio = llr_term(toxic, docs * rate) + llr_term(
        docs - toxic, docs * (1 - rate)
    )
    candidates = (
        map_texts(
            examples.select("text", *_FLAG_COLUMNS), _count_features, _COUNTS_SCHEMA
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in ("docs", *_FLAG_COLUMNS)))
        .where((toxic > docs * (1 + rate) / 2) & (log_likelihood_ratio >= min_evidence))
        .where(col("sampled") > 0)
        .select("cue")
    )
    return np.sort(candidates.toArrow()["cue"].to_numpy().view(np.uint64))


def _build_training_bags(
    examples: DataFrame, cues: np.ndarray, max_entries: int
) -> pa.Table:
    """Collect examples as bags of (sentence, cue) pairs in ``draw`` order, up to ``max_entries``."""

    def encode_bags(part: pa.RecordBatch) -> list:
        sentences = _Sentences(part["text"])
        sentence_idx, cue_idx = sentences.find(HashIndex(cues))
        sentence_in_doc = (
            sentence_idx - sentences.bounds[sentences.owners[sentence_idx]]
        )
        entries = to_struct_array(sentence=sentence_in_doc, cue=cue_idx)
        bounds = np.searchsorted(sentence_idx, sentences.bounds)
        return [part["draw"], part["toxic"], to_list_array(bounds, entries)]

    bags = stored(map_texts(examples, encode_bags, _BAGS_SCHEMA))
    entry_count = size("cues").cast("long") + 1
    cumulative = with_prefix_sums(bags, ["draw"], {"taken": entry_count})
    return (
        cumulative.where(col("taken") + entry_count <= max_entries)
        .toArrow()
        .sort_by("draw")
    )


def _fit(bags: pa.Table, cue_count: int, penalty: float) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the background score with Adam on the noisy-OR likelihood."""
    toxic = bags["toxic"].to_numpy()
    cue_lists = bags["cues"].combine_chunks()
    entry_doc_idx = pc.list_parent_indices(cue_lists).to_numpy()
    sentence_in_doc, cue_idx = (
        field.to_numpy() for field in cue_lists.flatten().flatten()
    )
    starts = run_starts(entry_doc_idx, sentence_in_doc)
    sentence_idx = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(cue_idx))
    )
    sentence_doc_idx = entry_doc_idx[starts]

    # The last parameter is the log of the background hazard. One pseudo-example per label keeps
    # that hazard away from 0 and infinity.
    params = np.append(np.full(cue_count, 2.0), -3.0)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        weight_sums = np.bincount(sentence_idx, params[cue_idx], len(starts))
        background = np.exp(params[-1])
        hazard = background + np.bincount(
            sentence_doc_idx, _hazard(weight_sums), len(toxic)
        )
        grad_hazard = 1 - toxic / _probability(hazard)
        grad_sums = grad_hazard[sentence_doc_idx] / (
            1 + np.exp(-_NEUTRAL_LOGIT - weight_sums)
        )
        grad_background = grad_hazard.sum() + 2 - 1 / _probability(background)
        grad = np.append(
            np.bincount(cue_idx, grad_sums[sentence_idx], cue_count) + penalty,
            background * grad_background,
        )
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 1e-9)
        )
        params -= 0.3 * (1 - step / _TRAINING_STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(_probability(np.exp(params[-1])))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    min_evidence: float = 4.0,
    max_sample_bytes: int = 64 * 1024 * 1024,
    max_entries: int = 1_000_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a model on the documents whose ``labels`` (``doc_id``, ``toxic``) are 0 or 1.

    The model is fitted on a hash-based sample. Examples are added until their text reaches
    ``max_sample_bytes``, with documents plus candidate occurrences capped at ``max_entries``. Spark
    counts words and stems over all examples. Those in the sample become candidates if their
    association with the label has a log-likelihood ratio of at least ``min_evidence``. The L1
    ``penalty`` zeroes the weights of words that merely co-occur with offensive ones.

    Examples are deduplicated by text and label, and a document with both labels counts as toxic.
    Rows with a null id or label are ignored. With no examples, every text scores 0.5.
    """
    valid_labels = (
        labels.where(col("toxic").cast("int").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    examples = stored(
        join_texts_with_labels(documents, valid_labels)
        .select(xxhash64("text", "toxic").alias("draw"), "text", "toxic")
        .distinct()
    )
    rate = examples.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    examples = _with_sample_flag(examples, max_sample_bytes)
    cues = _select_candidate_cues(examples, rate, min_evidence)
    bags = _build_training_bags(examples.where("sampled"), cues, max_entries)
    weights, background = _fit(bags, len(cues), penalty)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], background)


def _score_texts(
    texts: pa.Array, model: ToxicityModel
) -> tuple[_Sentences, np.ndarray, np.ndarray]:
    """Return the sentences, the sentence scores and the document scores."""
    sentences = _Sentences(texts)
    sentence_idx, cue_idx = sentences.find(HashIndex(model.cues))
    hazards = _hazard(
        np.bincount(sentence_idx, model.weights[cue_idx], len(sentences.owners))
    )
    non_toxic_prob = np.exp(-np.bincount(sentences.owners, hazards, len(texts)))
    return sentences, _probability(hazards), 1 - (1 - model.background) * non_toxic_prob


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_sentences`` and ``offending`` for each input row.

    ``offending`` lists the sentences that score at least ``sentence_threshold``, with ``start`` and
    ``end`` offsets in code points. Null or empty text gets the model's background score. Scores
    depend only on the text, so duplicate rows score the same and rows with a null id are scored.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """

    def score_batch(part: pa.RecordBatch) -> list:
        sentences, sentence_scores, scores = _score_texts(part["text"], model)
        words = sentences.words
        flagged_idx = np.flatnonzero(sentence_scores >= sentence_threshold)
        start, end = (
            words.code_points(offsets[flagged_idx], sentences.owners[flagged_idx])
            for offsets in (words.starts[sentences.first_words], sentences.ends)
        )
        spans = to_struct_array(
            start=start, end=end, score=sentence_scores[flagged_idx]
        )
        offending = to_list_array(np.searchsorted(flagged_idx, sentences.bounds), spans)
        return [part["doc_id"], scores, np.diff(sentences.bounds), offending]

    return map_texts(select_texts(documents), score_batch, _SCORES_SCHEMA)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the documents that score strictly below ``threshold``, in one pass without a shuffle.

    Rows are scored as in :func:`score_toxicity`, so duplicates are kept or dropped together.
    Other columns pass through unchanged, and empty input returns no rows.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(_score_texts(part["text"], model)[2] for part in parts)]
            )
        )

    return documents.where(score(text_or_empty()) < threshold)
