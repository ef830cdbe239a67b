import math
from collections import Counter
from fractions import Fraction
from itertools import groupby

import pytest

from fleetspark.llm import mixing
from fleetspark.llm.mixing import mix_sources, summarize_source_usage, with_piece_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, RandomTextGenerator, documents
from tests.support import assert_rows, get_executed_plan

# Sorting by deadline alone would schedule the highest-weight source several blocks early.
WEIGHTS = {"a": 0.5, "b": 0.2, "c": 0.1, "d": 0.05, "e": 0.05, "f": 0.05, "g": 0.05}


def earliest_deadline_first(weights, num_slots):
    weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    slot_counts = Counter()
    for slot in range(num_slots):
        released = (
            name
            for name in weights
            if math.floor(slot_counts[name] / weights[name]) <= slot
        )
        next_source = min(
            released,
            key=lambda name: (math.ceil((slot_counts[name] + 1) / weights[name]), name),
        )
        slot_counts[next_source] += 1
        assert all(
            abs(slot_counts[name] - weights[name] * (slot + 1)) < 1 for name in weights
        )
        yield next_source


def get_slot_sources(pieces, block_size):
    """Return the source of each slot, asserting that the pieces fill the slots without gaps."""
    sources = []
    for slot, slot_pieces in groupby(
        sorted(pieces, key=lambda p: p[:2]), key=lambda p: p.slot
    ):
        offset = 0
        for piece in slot_pieces:
            assert piece.offset == offset and piece.release <= slot < piece.deadline
            offset += piece.end - piece.start
        assert (slot, offset) == (len(sources), block_size)
        sources.append(piece.source)
    return sources


@pytest.fixture(scope="module")
def rows():
    rng = RandomTextGenerator(8)
    return [
        (n, rng.text(rng.randint(1, 40)), rng.choice("aabbbcdefgz")) for n in range(200)
    ]


def test_schedule_is_earliest_deadline_first_and_uses_every_document(spark, rows):
    mixture_df = mix_sources(
        documents(spark, rows), {**WEIGHTS, "z": 0}, block_size=100
    )
    pieces = mixture_df.collect()
    sources = get_slot_sources(pieces, 100)
    assert sources == list(earliest_deadline_first(WEIGHTS, len(sources)))
    used_chars = Counter()
    for piece in pieces:
        used_chars[piece.doc_id] += (piece.end - piece.start) * (piece.epoch == 0)
    assert used_chars == {
        doc_id: len(text) + 1 for doc_id, text, source in rows if source != "z"
    }
    assert any(piece.epoch == 0 and piece.slot == len(sources) - 1 for piece in pieces)
    assert not any(
        keyword in get_executed_plan(mixture_df)
        for keyword in ("Python", "Arrow", "Cartesian")
    )


def test_stopping_at_first_exhausted_source_uses_single_epoch(spark, rows):
    pieces = mix_sources(
        documents(spark, rows), WEIGHTS, block_size=100, until="first"
    ).collect()
    sources = get_slot_sources(pieces, 100)
    assert {piece.epoch for piece in pieces} == {0}
    assert (
        sources.count("a")
        == sum(len(text) + 1 for _, text, source in rows if source == "a") // 100
    )


def test_edge_case_rows_with_temperature_scaled_weights(spark):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None), (50, "twice", "tiny"), (50, "twice", "tiny")]
    df = documents(spark, rows)
    pieces = with_piece_texts(mix_sources(df, block_size=4000), df).collect()
    get_slot_sources(pieces, 4000)
    text_by_source = dict.fromkeys(("odd", None, "tiny"), "")
    for piece in sorted(pieces, key=lambda p: p[:2]):
        text_by_source[piece.source] += piece.text
    assert text_by_source[None] == ("no id\n" * 4000)[:4000]
    assert text_by_source["tiny"].startswith("twice\n" * 600)
    assert all(f"{text or ''}\n" in text_by_source["odd"] for text in EDGE_CASE_TEXTS)
    weights = {piece.source: piece.weight for piece in pieces}
    assert weights == pytest.approx(
        {"odd": 0.989, None: 0.004, "tiny": 0.006}, abs=1e-3
    )


def test_preserves_temperature_scaled_weights_with_many_sources(spark):
    num_small_sources = 20_001
    rows = [(n, "abc", f"small {n}") for n in range(num_small_sources)] + [
        (num_small_sources, "x" * 39_999, "large")
    ]
    pieces = mix_sources(documents(spark, rows), block_size=4, until="first").collect()
    sources = get_slot_sources(pieces, 4)
    expected_weight = 200 / (200 + 2 * num_small_sources)
    assert len(set(sources)) == num_small_sources + 1
    assert abs(sources.count("large") - expected_weight * len(sources)) < 1
    assert next(p.weight for p in pieces if p.source == "large") == pytest.approx(
        expected_weight
    )


def test_splits_long_texts_at_code_point_boundaries(spark):
    rng = RandomTextGenerator(9)
    lengths = 0, 110, 111, 112, 113, 224, 5000
    texts = ["".join(rng.choices("ab é😀\n\r\u2028", k=length)) for length in lengths]
    df = documents(spark, [(n, text, "ab"[n % 2]) for n, text in enumerate(texts)])
    pieces = with_piece_texts(mix_sources(df, block_size=7), df, end_mark="|").collect()
    get_slot_sources(pieces, 7)
    assert {piece.doc_id for piece in pieces} == set(range(len(texts)))
    assert all(
        piece.text == f"{texts[piece.doc_id]}|"[piece.start : piece.end]
        for piece in pieces
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    pieces_df = mix_sources(empty_df)
    assert_rows(pieces_df, [])
    assert_rows(with_piece_texts(pieces_df, empty_df), [])


def test_schedules_high_precision_weights_for_fixed_slot_count(spark, rows):
    weights = {"a": 0.33333, "b": 0.66667}
    df = documents(spark, rows)
    pieces_df = mix_sources(df, weights, block_size=100, until=30)
    assert get_slot_sources(pieces_df.collect(), 100) == list(
        earliest_deadline_first(weights, 30)
    )
    source_sizes = Counter()
    used_chars = Counter(a=1000, b=2000)
    for _, text, source in rows:
        source_sizes[source] += len(text) + 1
    expected = [
        (name, size, used_chars[name] / size, size - used_chars[name])
        for name, size in source_sizes.items()
    ]
    assert_rows(summarize_source_usage(pieces_df, df), expected)


def test_schedule_is_unchanged_when_ranges_exceed_task_limit(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "_LOCAL_LEVELS", 1)
    monkeypatch.setattr(mixing, "_TASK_LEVELS", 3)
    pieces = mix_sources(
        documents(spark, rows), WEIGHTS, block_size=100, until=45
    ).collect()
    assert get_slot_sources(pieces, 100) == list(earliest_deadline_first(WEIGHTS, 45))
