import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetspark.llm import substring_dedup
from fleetspark.llm.substring_dedup import _sliding_jaccard, deduplicate_passages
from fleetspark.llm.words import Words, hash_ngrams, mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_doc_id,
    documents,
    create_numbered_documents,
    words_of,
)
from tests.support import assert_rows


def find_exact_duplicate_positions(texts, length=50):
    """For each text, yield the word positions in `length`-word spans seen in an earlier text."""
    seen = set()
    for words in map(words_of, texts):
        spans = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        yield {
            start + n
            for start, span in enumerate(spans)
            if span in seen
            for n in range(length)
        }
        seen.update(spans)


def find_near_duplicate_positions(texts):
    """For each text, yield the word positions that must be removed and those that may be.

    Whole spans are compared. Removal is required if a span in an earlier text is similar,
    contains this span's first and last shingles, and matches at least half its MinHash values.
    """
    multipliers = mix64(np.arange(8, dtype=np.uint64)) | np.uint64(1)
    signatures = {}
    spans_by_shingle = defaultdict(set)
    for text in texts:
        shingle_hashes = hash_ngrams(Words(pa.array([text])).hashes(), range(5)).values
        required = set()
        allowed = set()
        doc_signatures = {}
        for start in range(len(shingle_hashes) - 45):
            span = shingle_hashes[start : start + 46]
            shingles, signature = frozenset(span.tolist()), np.outer(
                span, multipliers
            ).min(axis=0)
            doc_signatures[shingles] = signature
            for candidate in set().union(
                *(spans_by_shingle[shingle] for shingle in shingles)
            ):
                if len(shingles & candidate) >= 0.75 * len(shingles | candidate):
                    allowed.update(range(start, start + 50))
                    if {*span[[0, -1]].tolist()} <= candidate and sum(
                        signature == signatures[candidate]
                    ) >= 4:
                        required.update(range(start, start + 50))
        yield required, allowed
        signatures |= doc_signatures
        for shingles in doc_signatures:
            for shingle in shingles:
                spans_by_shingle[shingle].add(shingles)


def get_removed_word_positions(text, row):
    offsets = [word.start() for word in re.finditer(r"\S+", text)]
    return {
        n
        for n, offset in enumerate(offsets)
        if any(p.start <= offset < p.end for p in row.passages)
    }


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=6),
    st.integers(2, 6),
)
@settings(deadline=None)
def test_sliding_jaccard_matches_set_based_reference(pairs, width):
    left, right = zip(*pairs)
    spans = (slice(start, start + width) for start in range(len(pairs) - width + 1))
    sets = ((set(left[span]), set(right[span])) for span in spans)
    expected = [len(a & b) / len(a | b) for a, b in sets]
    assert _sliding_jaccard(np.array(left), np.array(right), width).tolist() == expected


def test_removes_all_exact_duplicates_and_keeps_unique_words(spark):
    rng = RandomTextGenerator(4)
    passages = [rng.words(length) for length in (49, 50, 50, 51, 55, 60, 90, 400)]
    # Every MinHash value of the passages first occurs in a fragment too short to be a duplicate.
    fragments = [
        passage[start : start + 24]
        for passage in passages
        for start in range(0, len(passage), 12)
    ]
    texts = [sum(rng.sample(fragments, 6), []) for _ in range(60)]
    passage_doc_ids = range(len(texts), len(texts) + 5 * len(passages))
    texts += [
        rng.words(rng.randint(0, 70)) + p + rng.words(rng.randint(0, 70))
        for p in 5 * passages
    ]
    texts = [*map(" ".join, texts)]

    result = collect_by_doc_id(
        deduplicate_passages(
            create_numbered_documents(spark, texts), shard_bytes=12_000
        )
    )
    for doc_id, expected in enumerate(find_exact_duplicate_positions(texts)):
        row, words = result[doc_id], texts[doc_id].split()
        removed = get_removed_word_positions(texts[doc_id], row)
        assert removed >= expected
        assert row.text.split() == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row.n_words, row.n_removed_words) == (len(words), len(removed))
        assert all(passage.source_id < doc_id for passage in row.passages)
        if doc_id in passage_doc_ids[len(passages) :]:
            assert removed == expected


def test_detects_near_duplicates_and_ignores_dissimilar_passages(spark):
    rng = RandomTextGenerator(5)
    originals = [rng.words(70) for _ in range(60)]
    edits = [rng.words(1), [], rng.words(2)]
    near_duplicates = [
        words[:35] + edits[n % 3] + words[36:] for n, words in enumerate(originals)
    ]
    dissimilar = [
        [word if i % 12 else "other" for i, word in enumerate(words)]
        for words in originals
    ]
    texts = [
        " ".join(rng.words(20) + words + rng.words(20))
        for words in originals + near_duplicates + dissimilar
    ]
    result = collect_by_doc_id(
        deduplicate_passages(create_numbered_documents(spark, texts))
    )
    matched_docs = {doc_id: row for doc_id, row in result.items() if row.passages}
    assert len(matched_docs) >= 57 and matched_docs.keys() <= set(range(60, 120))
    for doc_id, row in matched_docs.items():
        assert (
            50 <= row.n_removed_words <= 71 and row.passages[0].source_id == doc_id - 60
        )


def assert_full_recall(spark, word_lists, repeats):
    texts = [*map(" ".join, word_lists)]
    result = collect_by_doc_id(
        deduplicate_passages(create_numbered_documents(spark, texts))
    )
    expected = [*find_near_duplicate_positions(texts)]
    assert sum(bool(required) for required, _ in expected) >= repeats
    mismatched_ids = [
        doc_id
        for doc_id, (required, allowed) in enumerate(expected)
        if not required
        <= get_removed_word_positions(texts[doc_id], result[doc_id])
        <= allowed
    ]
    assert len(mismatched_ids) == 0


def test_detects_chained_near_duplicates(spark):
    rng, texts = RandomTextGenerator(11), []
    for _ in range(40):
        original = rng.words(50)
        variant = original[:15] + rng.words(1) + original[16:]
        texts += [original, variant, variant[:35] + rng.words(1) + variant[36:]]
    assert_full_recall(spark, texts, repeats=75)


def test_earlier_fragments_do_not_mask_near_duplicates(spark):
    rng, texts = RandomTextGenerator(12), []
    for _ in range(30):
        passage = rng.words(60)
        fragments = (
            passage[start : start + size]
            for size in (24, 42)
            for start in range(0, 61 - size, 9)
        )
        texts += [rng.words(20) + fragment + rng.words(20) for fragment in fragments]
        texts += [passage, passage[:30] + rng.words(1) + passage[31:]]
    assert_full_recall(spark, texts, repeats=28)


@pytest.mark.parametrize("tile", [512, 8])
def test_finds_later_source_documents_among_many_variants(spark, monkeypatch, tile):
    monkeypatch.setattr(substring_dedup, "_TILE", tile)
    rng = RandomTextGenerator(13)
    passage = rng.words(52)
    replacements = rng.words(52)
    # Every shingle occurs in many documents, but few of them meet the similarity threshold.
    texts = [
        [
            replacements[i] if i % 5 == 3 and rng.random() < 0.5 else passage[i]
            for i in range(52)
        ]
        for _ in range(250)
    ]
    chain = [rng.words(160)]
    for _ in range(8):
        chain.append(rng.edited(chain[-1], 3))
    assert_full_recall(spark, texts + chain, repeats=100)


def test_comparisons_scale_roughly_linearly_with_near_duplicates(spark, monkeypatch):
    rng = RandomTextGenerator(14)
    stored_dfs = []
    original_stored = substring_dedup.stored
    template = rng.words(100) + ["ho", "hum"] * 30
    texts = [" ".join(rng.edited(template, 3)) for _ in range(1200)]

    def stored_spy(df):
        stored_dfs.append(original_stored(df))
        return stored_dfs[-1]

    def count_comparisons(num_docs):
        stored_dfs.clear()
        deduplicate_passages(create_numbered_documents(spark, texts[:num_docs]))
        return sum(df.count() for df in stored_dfs if "section" in df.columns)

    monkeypatch.setattr(substring_dedup, "stored", stored_spy)
    assert 0 < count_comparisons(1200) < 2.5 * count_comparisons(600)


def test_edge_case_rows(spark):
    rng = RandomTextGenerator(6)
    passage = rng.text(60)
    long_text = rng.text(40_000)
    repetitive_text = "la " * 3000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, f"{passage} {passage}"),
        (20, passage),
    ]
    rows += [(30, long_text), (40, repetitive_text)]
    expected_unchanged = [
        (doc_id, len(words_of(text)), 0, [], text or "") for doc_id, text in rows
    ]
    duplicate = f"😀 {passage.replace('a', 'A')}\nend"
    rows += [(21, duplicate), (21, duplicate), (31, long_text), (41, repetitive_text)]
    expected_deduplicated = 2 * [(21, 62, 60, [(2, 2 + len(passage), 20)], "😀 \nend")]
    expected_deduplicated += [
        (31, 40_000, 40_000, [(0, len(long_text), 30)], ""),
        (41, 3000, 3000, [(0, 8999, 40)], " "),
    ]
    result = deduplicate_passages(documents(spark, rows)).collect()
    actual = [(*row[:3], [*map(tuple, row.passages)], row.text) for row in result]
    assert sorted(actual, key=repr) == sorted(
        expected_unchanged + expected_deduplicated, key=repr
    )


def test_empty_input(spark):
    assert_rows(deduplicate_passages(documents(spark, [])), [])
