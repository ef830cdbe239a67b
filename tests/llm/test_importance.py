import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetspark.llm.importance import fit_log_ratios, importance_resample
from fleetspark.llm.queries import quality_resampling, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_numbered_documents,
)
from tests.support import assert_rows, read_rows


def features(text):
    words = re.findall(r"\w+|[^\w\s]+", text.lower())
    return [*words, *zip(words, words[1:])]


def test_weights_equal_target_to_raw_likelihood_ratio(spark):
    target = ["the cat sat.", "The cat ran, and sat."]
    raw = [*target, "buy$$$ now!!! buy", "the dog sat"]
    num_buckets, prior = 100_003, 0.001
    ratios = fit_log_ratios(
        create_numbered_documents(spark, target),
        create_numbered_documents(spark, raw),
        num_buckets,
        prior,
    )
    target_counts, raw_counts = (
        Counter(f for text in texts for f in features(text)) for texts in (target, raw)
    )

    def log_ratio(feature):
        q = (raw_counts[feature] + 1) / (raw_counts.total() + num_buckets)
        p = (target_counts[feature] + prior * num_buckets * q) / (
            target_counts.total() + prior * num_buckets
        )
        return math.log(p / q)

    assert_rows(
        importance_resample(create_numbered_documents(spark, raw), ratios, 0.5).select(
            "doc_id", "n_features", "log_weight"
        ),
        [
            (n, len(features(text)), sum(map(log_ratio, features(text))))
            for n, text in enumerate(raw)
        ],
    )


def test_samples_documents_in_proportion_to_weight(spark):
    # Each feature doubles the weight: one unigram gives 2, and two unigrams plus a bigram give 8.
    df = create_numbered_documents(spark, ["light", "heavy one"] * 10_000)
    rows = (
        importance_resample(df, np.full(16, math.log(2)), 0.05)
        .orderBy("rank")
        .collect()
    )
    assert [row["rank"] for row in rows] == list(range(1, 20_001))
    assert [row.sample_key for row in rows] == sorted(
        (row.sample_key for row in rows), reverse=True
    )
    assert [row.selected for row in rows] == [True] * 1000 + [False] * 19_000
    assert np.mean([row.doc_id % 2 for row in rows[:1000]]) == pytest.approx(
        0.8, abs=0.04
    )


def test_held_out_accuracy(spark, data_dir):
    corpus_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_positives_df = labels_df.where(
        (col("quality") == 1) & (col("doc_id") % 2 == 0)
    )
    ratios = fit_log_ratios(corpus_df.join(train_positives_df, "doc_id"), corpus_df)
    result = collect_by_doc_id(importance_resample(corpus_df, ratios, 0.85))
    held_out = [row for row in read_rows(data_dir, "labels") if row["doc_id"] % 2]
    assert (
        np.mean([result[row["doc_id"]].selected == row["quality"] for row in held_out])
        > 0.93
    )


def test_job_sample_fraction_matches_positive_label_rate(spark, tiny_dir):
    positive_rate = np.mean([row["quality"] for row in read_rows(tiny_dir, "labels")])
    selected = [row.selected for row in quality_resampling(spark, tiny_dir).collect()]
    assert sum(selected) == round(positive_rate * len(read_rows(tiny_dir, "documents")))


def test_edge_case_rows_with_empty_target(spark):
    df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id"), (None, None)]
    )
    ratios = fit_log_ratios(documents(spark, []), df)
    assert not ratios.any()
    rows = importance_resample(df, ratios, 0.5).orderBy("rank").collect()
    assert Counter(row.doc_id for row in rows if row.selected) == Counter(
        [4, 4, 5, 6, None]
    )
    assert [(row.doc_id, row.sample_key) for row in rows[5:]] == [
        (n, None) for n in (0, 1, 2, 3, None)
    ]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert_rows(
        importance_resample(empty_df, fit_log_ratios(empty_df, empty_df), 0.5), []
    )
