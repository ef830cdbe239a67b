"""Exact token statistics from a histogram of document lengths.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram is small, and
its suffix sums give exact totals, quantiles and truncation statistics.
"""

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from fleetspark.llm.encoding import resolve_vocabulary_path
from fleetspark.llm.frames import with_prefix_sums, text_or_empty
from fleetspark.llm.words import slice_batches

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_WHITESPACE_LENGTH = 100_000
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{2,}")

TokenCounter = Callable[[list[str]], list[int]]


def _split_at_long_whitespace(text: str) -> list[str]:
    """Split before the last character of each very long whitespace run, as ``SPLIT_PATTERN`` does.

    tiktoken's regex engine overflows its stack on such a run unless it is at the end of the text.
    """
    if len(text) < _LONG_WHITESPACE_LENGTH:
        return [text]
    long_runs = (
        run
        for run in _WHITESPACE_RUN.finditer(text)
        if len(run[0]) >= _LONG_WHITESPACE_LENGTH
    )
    split_offsets = [run.end() - 1 for run in long_runs if run.end() < len(text)]
    return [text[start:end] for start, end in pairwise([0, *split_offsets, len(text)])]


def _make_tiktoken_counter(vocabulary: bytes) -> TokenCounter:
    import tiktoken

    entries = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encode = tiktoken.Encoding(
        "corpus",
        pat_str=rf"\s++$|{SPLIT_PATTERN}",
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary
    return lambda texts: [
        sum(map(len, map(encode, _split_at_long_whitespace(text)))) for text in texts
    ]


def _make_tokenizers_counter(vocabulary: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def _make_sentencepiece_counter(vocabulary: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_tokenizers_counter,
    ".model": _make_sentencepiece_counter,
}


def compute_token_lengths(
    documents: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Return ``n_tokens`` for each row, excluding special tokens; 0 for null or empty text.

    ``vocabulary`` is a tiktoken rank file, a ``tokenizers`` JSON file or a SentencePiece model,
    and defaults to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``. It is read on the driver and
    broadcast, so executors do not need access to the file.
    """
    path = resolve_vocabulary_path(vocabulary, DEFAULT_VOCABULARY)
    if path.suffix not in _COUNTER_FACTORIES:
        raise ValueError(
            f"a vocabulary's name ends in one of {', '.join(_COUNTER_FACTORIES)}: {path}"
        )
    make_counter = _COUNTER_FACTORIES[path.suffix]
    vocabulary_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_bytes()
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_tokens = make_counter(vocabulary_broadcast.value)
        for batch in slice_batches(batches):
            lengths = count_tokens(batch["text"].to_pylist())
            yield pa.record_batch({"n_tokens": pa.array(lengths, pa.int64())})

    return documents.select(text_or_empty().alias("text")).mapInArrow(
        count_batch_tokens, "n_tokens long"
    )


def compute_length_histogram(
    documents: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Return one row per distinct token length ``n_tokens``, counting every input row.

    * ``n_docs``: number of documents of exactly that length.
    * ``docs_at_least``, ``tokens_at_least``: documents of at least that length, and their tokens.
    * ``quantile``: fraction of documents of at most that length.
    * ``truncated_tokens``: tokens remaining if every document is truncated to that length.
    * ``total_docs``, ``total_tokens``: corpus-wide totals.

    Null and empty texts have length 0. Ids are not read, so duplicate rows are each counted.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    counts = (
        compute_token_lengths(documents, vocabulary)
        .groupBy(length)
        .agg(count("*").alias("n_docs"))
    )
    suffix_sums = with_prefix_sums(
        counts,
        [length.desc()],
        {"docs_longer": n_docs, "tokens_longer": n_docs * length},
    )
    totals = suffix_sums.agg(F.sum(n_docs), F.sum(n_docs * length)).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    dropped_tokens = col("tokens_longer") - length * col("docs_longer")
    return suffix_sums.select(
        length,
        n_docs,
        (col("docs_longer") + n_docs).alias("docs_at_least"),
        (col("tokens_longer") + n_docs * length).alias("tokens_at_least"),
        ((total_docs - col("docs_longer")) / total_docs).alias("quantile"),
        (total_tokens - dropped_tokens).alias("truncated_tokens"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the longer documents (``truncated_docs``) and ``kept_tokens`` per ``context_limit``."""

    def aggregate_for_limit(limit: int):
        exceeds_limit = col("n_tokens") > limit
        n_docs, n_tokens = (
            coalesce(F.max(when(exceeds_limit, col(name))), lit(0))
            for name in ("docs_at_least", "tokens_at_least")
        )
        kept_tokens = (
            coalesce(F.max("total_tokens"), lit(0)) - n_tokens + limit * n_docs
        )
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            n_docs.alias("truncated_docs"),
            kept_tokens.alias("kept_tokens"),
        )

    return histogram.agg(
        array(*map(aggregate_for_limit, limits)).alias("answers")
    ).select(inline("answers"))


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each ``share`` of documents, or null if none."""

    def aggregate_quantile(probability: float):
        fraction = Fraction(probability).limit_denominator(10**6)
        docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
        meets_quantile = (
            docs_at_most * fraction.denominator
            >= col("total_docs") * fraction.numerator
        )
        length = F.min(when(meets_quantile, col("n_tokens")))
        return struct(lit(float(probability)).alias("share"), length.alias("n_tokens"))

    return histogram.agg(
        array(*map(aggregate_quantile, probabilities)).alias("answers")
    ).select(inline("answers"))
