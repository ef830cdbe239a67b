import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetspark.llm import lexical_search as module
from fleetspark.llm.document_tree import DocumentTree, QueryBatch, TopKResults
from fleetspark.llm.lexical_search import BM25Scoring, ranked_search
from fleetspark.llm.queries import BEST_DOCUMENTS_SQL, lexical_search
from fleetspark.llm.words import Ragged
from tests.llm.corpus import EDGE_CASE_TEXTS, RandomTextGenerator, documents, lower
from tests.support import assert_matches_statement, assert_rows, create_df

ITEMS_SCHEMA = (
    "item_id long, text string, term string, item string, key string, doc_id string"
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def brute_force_bm25(rows, queries, top_k=10, k1=8, b=90):
    vectors = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    num_docs = len(vectors)
    total_length = sum(vector.total() for _, vector in vectors)
    doc_freqs = Counter(term for _, vector in vectors for term in vector)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(tokenize(text))

    def score(vector, terms):
        norm = k1 * (100 - b + b * vector.total() * num_docs // total_length)
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * vector[term] // (1000 * vector[term] + norm))
            for term in terms & vector.keys()
        )

    for item_id, terms in query_terms.items():
        hits = [(doc_id, score(vector, terms)) for doc_id, vector in vectors]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1) if hit[1]
        )


def build_document_tree(counts, norms):
    ids = np.arange(len(counts))
    return DocumentTree(np.array(counts, np.uint8), np.array(norms), ids, ids < 0)


def get_subtree_documents(tree, node):
    if node < tree.documents:
        return frozenset([node])
    children = tree.children.part(
        slice(node - tree.documents, node - tree.documents + 1)
    ).values
    return frozenset().union(
        *(get_subtree_documents(tree, child) for child in children.tolist())
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 1, 3]), min_size=11, max_size=11), min_size=1
    )
)
@settings(deadline=None)
def test_nodes_group_documents_by_prefix_with_max_counts_and_min_norms(counts):
    norms = [sum(row) % 7 for row in counts]
    tree = build_document_tree(counts, norms)
    docs_by_prefix = defaultdict(set)
    for doc_id, row in enumerate(counts):
        path = (*np.flatnonzero(row).tolist(), f"end of {doc_id}")
        for depth in range(len(path) + 1):
            docs_by_prefix[path[:depth]].add(doc_id)
    subtrees = [
        sorted(get_subtree_documents(tree, node)) for node in range(tree.root + 1)
    ]
    assert set(map(frozenset, subtrees)) == set(map(frozenset, docs_by_prefix.values()))
    assert tree.max_counts.tolist() == [
        np.array(counts)[s].max(axis=0).tolist() for s in subtrees
    ]
    assert tree.min_norms.tolist() == [
        min(norms[n] for n in subtree) for subtree in subtrees
    ]


def test_score_bounds_prune_most_nodes_even_with_ties():
    counts = np.random.default_rng(1).random((2000, 40)) < np.linspace(0.9, 0.01, 40)
    tree = build_document_tree(counts, [800] * 2000)
    top_results = TopKResults(1, 3)
    rarest_term = Ragged(np.array([39]), np.array([0, 1]))
    nodes_evaluated = tree.search(
        QueryBatch(rarest_term, np.ones(40, int)), top_results
    )
    assert top_results.ids[0].tolist() == np.flatnonzero(counts[:, 39])[:3].tolist()
    assert nodes_evaluated < tree.root / 5


@pytest.mark.parametrize("scoring", [BM25Scoring(), BM25Scoring(k1=12, b=100)])
def test_ranking_across_blocks_and_trees_matches_brute_force(
    spark, monkeypatch, scoring
):
    monkeypatch.setattr(module, "_TREE_TERMS", 40)
    monkeypatch.setattr(module, "_TREE_CELLS", 1000)
    rng = RandomTextGenerator(3)
    vocabulary = rng.words(200)
    weights = [1 / rank for rank in range(1, 201)]

    def generate_text(max_words):
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))

    texts = [generate_text(80) for _ in range(500)] + [generate_text(9)] * 200
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    queries = list(enumerate([texts[-1], *(generate_text(15) for _ in range(40))]))
    result = ranked_search(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, queries), 7, scoring, 120
    )
    assert_rows(result, brute_force_bm25(rows, queries, 7, *scoring))


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "One"),
        (4, "one"),
        (2**63 - 1, "ONE!"),
        (9, "ÄÖ_x2-é"),
    ]
    rows.append((10, "long " * 70_000 + "tail"))
    queries = [(1, "one ONE"), (2, None), (3, "?!"), (4, "absent"), (None, "äö x")]
    queries += [(5, "x" * 300_000), (6, "long"), (6, "tail x2"), (6, "long")]
    result = ranked_search(
        documents(spark, rows).coalesce(1), create_df(spark, ITEMS_SCHEMA, queries)
    )
    expected = list(brute_force_bm25(rows, queries))
    assert [hit[2] for hit in expected if hit[0] == 1] == [4, 4, 2**63 - 1, None]
    assert_rows(result, expected)


def test_zero_idf_term_returns_no_hits(spark):
    rows = [(n, "common") for n in range(600)]
    queries_df = create_df(spark, ITEMS_SCHEMA, [(1, "common")])
    assert_rows(ranked_search(documents(spark, rows), queries_df), [])


def test_empty_inputs(spark):
    assert_rows(
        ranked_search(
            documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "word")])
        ),
        [],
    )
    assert_rows(
        ranked_search(
            documents(spark, [(1, "word")]), create_df(spark, ITEMS_SCHEMA, [])
        ),
        [],
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        lexical_search(spark, data_dir), data_dir, BEST_DOCUMENTS_SQL
    )
