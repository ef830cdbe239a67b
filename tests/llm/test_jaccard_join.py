from itertools import combinations

import pytest

from fleetspark.llm import jaccard_join as join
from fleetspark.llm.queries import JACCARD_COMPONENTS_SQL, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    get_shingles,
)
from tests.support import assert_matches_statement, assert_rows


def brute_force_clusters(rows, threshold_pct, shingle_size):
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, a), (right_id, b) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and a
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if root == high else root for doc_id, root in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    ]


def test_clusters_chains_threshold_ties_and_edge_case_rows(spark):
    rng = RandomTextGenerator(2)
    base = rng.words(120)
    chain = rng.words(300)
    tie = rng.words(44)
    footer = rng.words(60)
    texts = [
        rng.edited(base, rng.randint(0, 6))[rng.randint(0, 12) :] for _ in range(120)
    ]
    texts += [chain[start : start + 100] for start in range(0, 200, 10)]
    texts += [tie, tie[:34], tie[11:]]
    texts += [rng.words(rng.randint(5, 25)) + footer for _ in range(40)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tb ",
        "a b c",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (900, "a b"),
        (900, "a b c"),
        (None, "a b"),
    ]
    result = join.find_jaccard_components(
        documents(spark, rows), shard_bytes=60_000, tile=7
    )
    assert_rows(result, brute_force_clusters(rows, 75, 5))


def test_components_are_correct_without_hub_pairs(spark, monkeypatch):
    original_hub_pairs = join._hub_pairs
    monkeypatch.setattr(
        join, "_hub_pairs", lambda *args: original_hub_pairs(*args).limit(0)
    )
    rng = RandomTextGenerator(3)
    vocabulary = rng.words(22)
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(3, 10)))) for n in range(250)
    ]
    result = join.find_jaccard_components(
        documents(spark, rows), 0.6, shingle_words=1, tile=16
    )
    expected = brute_force_clusters(rows, 60, 1)
    assert 50 < len({row[2] for row in expected}) < 220
    assert_rows(result, expected)


@pytest.mark.parametrize("count", [400, 800])
def test_verifies_few_candidate_pairs_for_template_variants(spark, monkeypatch, count):
    rng = RandomTextGenerator(4)
    original_verify = join._verified
    pair_counts = []
    template = [rng.words(2 if i % 6 == 3 else 1) for i in range(150)]
    rows = [(n, " ".join(map(rng.choice, template))) for n in range(count)]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(join, "_verified", verify_spy)
    expected = brute_force_clusters(rows, 75, 5)
    assert len({row[2] for row in expected}) < count
    assert_rows(join.find_jaccard_components(documents(spark, rows)), expected)
    assert pair_counts[-1] < count


def test_empty_input(spark):
    assert_rows(join.find_jaccard_components(documents(spark, [])), [])


def test_threshold_must_be_positive(spark):
    with pytest.raises(ValueError, match="threshold"):
        join.find_jaccard_components(documents(spark, []), 0)


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        jaccard_join(spark, data_dir), data_dir, JACCARD_COMPONENTS_SQL
    )
