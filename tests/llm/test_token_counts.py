import base64
import math
import os
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from fleetspark.llm.token_counts import (
    SPLIT_PATTERN,
    compute_length_histogram,
    compute_length_quantiles,
    compute_token_lengths,
    compute_truncation_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    create_numbered_documents,
)
from tests.support import assert_rows


def get_vocabulary_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def length_of():
    entries = map(
        bytes.split,
        get_vocabulary_path("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_histogram_statistics_match_per_document_lengths(spark, length_of):
    generator = RandomTextGenerator(7)
    texts = [
        generator.text(generator.randint(1, 40)) for _ in range(89)
    ] + EDGE_CASE_TEXTS
    texts += ["<|endoftext|>", "a" + "\n" * 150_001 + "b" + " " * 120_000 + "c"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    lengths = sorted(length_of(text) for _, text in rows)
    histogram = compute_length_histogram(documents(spark, rows))

    def build_expected_row(n):
        lengths_at_least = [length for length in lengths if length >= n]
        cumulative_count = sum(m <= n for m in lengths)
        retained_tokens = sum(min(m, n) for m in lengths)
        return (
            n,
            lengths.count(n),
            len(lengths_at_least),
            sum(lengths_at_least),
            cumulative_count / 100,
            retained_tokens,
            100,
            sum(lengths),
        )

    assert_rows(histogram, map(build_expected_row, set(lengths)))
    limits = [0, 1, 77, lengths[50], 2048, 10**7]
    assert_rows(
        compute_truncation_totals(histogram, limits),
        [
            (n, sum(m > n for m in lengths), sum(min(m, n) for m in lengths))
            for n in limits
        ],
    )
    percentiles = [0, 7, 50, 99, 100]
    assert_rows(
        compute_length_quantiles(
            histogram, [percentile / 100 for percentile in percentiles]
        ),
        [
            (percentile / 100, lengths[max(math.ceil(percentile) - 1, 0)])
            for percentile in percentiles
        ],
    )


def test_supports_json_and_sentencepiece_vocabularies(spark, length_of):
    texts = ["Plain words, naïve 😀 <|endoftext|>\n\n  done", "", None]
    docs_df = create_numbered_documents(spark, texts).coalesce(1)
    assert_rows(
        compute_token_lengths(docs_df, get_vocabulary_path("byte_bpe_50k.json")),
        [(length_of(t),) for t in texts],
    )
    model_path = str(get_vocabulary_path("piece_bpe_32k.model"))
    tokenizer = SentencePieceProcessor(model_file=model_path)
    assert_rows(
        compute_token_lengths(docs_df, model_path),
        [(len(tokenizer.encode(text or "")),) for text in texts],
    )


def test_counts_tokens_in_very_long_whitespace_run(spark):
    assert_rows(
        compute_token_lengths(
            create_numbered_documents(spark, [" " * 1_500_000 + "a"])
        ),
        [(1_500_000,)],
    )


def test_length_statistics_handle_empty_input(spark):
    histogram = compute_length_histogram(documents(spark, []))
    assert_rows(histogram, [])
    assert_rows(compute_truncation_totals(histogram, [8]), [(8, 0, 0)])
    assert_rows(compute_length_quantiles(histogram, [0.5]), [(0.5, None)])
