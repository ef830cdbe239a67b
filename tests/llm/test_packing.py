import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetspark.llm import encoding
from fleetspark.llm.encoding import Encoder, resolve_vocabulary_path
from fleetspark.llm.packing import (
    BinConfig,
    pack_best_fit,
    pack_documents,
    build_training_sequences,
)
from fleetspark.llm.queries import packing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    create_numbered_documents,
)
from tests.support import assert_rows, read_rows

TEXT_FRAGMENTS = [
    *"    aZ'sé×1.@{-\n\n\t\x00\x1c\x85\xa0 　語я😀",
    "'ll",
    "<|endoftext|>",
]


def load(name):
    path = resolve_vocabulary_path(None, name)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return Encoder(path.read_bytes()), tokenizer


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return load(request.param)


@pytest.fixture(scope="module")
def tokenizer():
    return load("byte_bpe_50k.json")[1]


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def split_into_pieces(tokenizer, doc_id, text, max_length):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for piece_index, end in enumerate(reversed(range(len(ids), 0, -max_length))):
        start = max(end - max_length, 0)
        yield doc_id, piece_index, start, end - start, np.array(
            ids[start:end], "<u4"
        ).tobytes()


def lengths_by_sequence(pieces_df):
    """Return the piece lengths of each sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(pieces_df.collect(), key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 100)
    for _ in range(3):
        assert_same_ids(*encoders, [RandomTextGenerator(1).text(2000)])


@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from(["norm", "dot"]))
@settings(deadline=None)
def test_assigns_each_piece_to_best_fit_bin(lengths, rule):
    capacities, weights, residuals, expected = (32, 4, 256), (1, 0.5, 0.25), [], {}
    for piece_index, length in sorted(enumerate(lengths), key=lambda pair: -pair[1]):
        demand, costs = (length, 1, length**2), {}
        for bin_id, residual in enumerate(residuals):
            if all(required <= free for required, free in zip(demand, residual)):
                costs[bin_id] = sum(
                    weight
                    * ((free - required) ** 2 if rule == "norm" else -free * required)
                    / capacity**2
                    for weight, free, required, capacity in zip(
                        weights, residual, demand, capacities
                    )
                )
        residuals += [] if costs else [capacities]
        expected[piece_index] = best_bin = min(
            costs, key=costs.get, default=len(residuals) - 1
        )
        residuals[best_bin] = [
            free - required for free, required in zip(residuals[best_bin], demand)
        ]
    assignments, _, _ = pack_best_fit(
        np.array(lengths, dtype=int), BinConfig(*capacities, rule, weights)
    )
    assert dict(enumerate(assignments.tolist())) == expected


def test_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, data_dir, tokenizer
):
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for row in read_rows(data_dir, "documents")
        for piece in split_into_pieces(tokenizer, row["doc_id"], row["text"], 2048)
    ]
    pieces_df = packing(spark, data_dir)
    assert_rows(pieces_df.drop("sequence_id", "offset"), expected)
    sizes = list(map(sum, lengths_by_sequence(pieces_df)))
    assert max(sizes) <= 2048 and len(sizes) <= 1.005 * math.ceil(sum(sizes) / 2048)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_no_sequence_exceeds_any_capacity(spark, rule):
    rng = RandomTextGenerator(2)
    bin_config = BinConfig(tokens=100, documents=4, attention=3600, rule=rule)
    df = create_numbered_documents(
        spark, [rng.text(rng.randint(0, 25)) for _ in range(400)]
    )
    sequences = lengths_by_sequence(pack_documents(df, bin_config, window=64))
    usage = [
        (sum(lengths), len(lengths), sum(length**2 for length in lengths))
        for lengths in sequences
    ]
    assert np.max(usage, axis=0).tolist() == [100, 4, 3600]


def test_input_sorted_by_length_is_mixed_in_later_rounds(spark):
    df = create_numbered_documents(spark, [" a" * 59] * 300 + [" a" * 39] * 300)
    assert (
        len(lengths_by_sequence(pack_documents(df, BinConfig(tokens=100), window=100)))
        == 300
    )


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(20, "twice")] * 2]
    rows += [(30 + extra, " a" * (2046 + extra)) for extra in range(3)]
    expected = [
        piece for row in rows for piece in split_into_pieces(tokenizer, *row, 2048)
    ]
    pieces_df = pack_documents(documents(spark, rows))
    assert_rows(pieces_df.drop("sequence_id", "offset"), expected)
    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in build_training_sequences(pieces_df).collect()
        for piece in row.pieces
    ]
    assert sorted(unpacked, key=repr) == sorted(
        ((*p[:2], p[4]) for p in expected), key=repr
    )


def test_empty_input(spark):
    assert_rows(build_training_sequences(pack_documents(documents(spark, []))), [])


def test_rejects_invalid_config(monkeypatch):
    with pytest.raises(ValueError, match="positive"):
        BinConfig(documents=0)
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path(None, "any.json")
