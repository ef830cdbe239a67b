from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetspark.llm.compact_windows import CartesianTrees
from fleetspark.llm.frames import with_prefix_sums, select_texts
from fleetspark.llm.frequencies import map_with_frequencies
from fleetspark.llm.words import Ragged, Words, counts_to_bounds, mix64
from tests.llm.corpus import RandomTextGenerator, create_numbered_documents, words_of

TEXTS = st.lists(
    st.none() | st.text("aaab \n\té😀\x00", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(texts, pa.string()))
    hashes = words.hashes()
    expected_words = [word for text in texts for word in words_of(text)]
    assert hashes.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected_words, hashes.values)))
        == len(set(expected_words))
        == len(set(hashes.values))
    )
    starts, ends = (
        words.code_points(offsets, hashes.owners)
        for offsets in (words.starts, words.ends)
    )
    assert [
        texts[row][start:end] for row, start, end in zip(hashes.owners, starts, ends)
    ] == expected_words


@given(
    st.lists(st.lists(st.integers(0, 30), max_size=80), min_size=1, max_size=4),
    st.integers(2, 12),
)
@settings(deadline=None)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(texts, width):
    values = mix64(
        np.array([token for text in texts for token in text], dtype=np.uint64)
    )
    tokens = Ragged(values, counts_to_bounds([len(text) for text in texts]))
    trees = CartesianTrees.of(tokens, width, function=3)
    hashes = values * trees.multiplier >> np.uint64(32)

    def build_nodes(left, right):
        if right - left + 1 < width:
            return []
        centre = left + int(np.argmin(hashes[left : right + 1]))
        return [
            *build_nodes(left, centre - 1),
            (left, centre, right),
            *build_nodes(centre + 1, right),
        ]

    left, right = trees.extents()
    expected = [
        node
        for start, end in zip(tokens.bounds, tokens.bounds[1:])
        for node in build_nodes(start, end - 1)
    ]
    assert list(zip(left, trees.centres, right)) == expected


@pytest.mark.parametrize("max_tasks", [3, 100])
def test_document_frequencies_are_counted_across_shards(spark, max_tasks):
    generator = RandomTextGenerator(1)
    vocabulary = generator.words(400)
    texts = [
        " ".join(["everywhere", *generator.sample(vocabulary, 6)]) for _ in range(150)
    ]

    def hash_words(batch):
        return Words(batch["text"]).hashes().values

    def get_word_frequencies(batch, lookup_frequency):
        return [
            " ".join(batch["text"].to_pylist()).split(),
            lookup_frequency(hash_words(batch)),
        ]

    texts_df = select_texts(create_numbered_documents(spark, texts))
    result = map_with_frequencies(
        texts_df,
        hash_words,
        get_word_frequencies,
        "word string, holders long",
        shard_bytes=1500,
        max_tasks=max_tasks,
    )
    assert set(map(tuple, result.collect())) == set(
        Counter(" ".join(texts).split()).items()
    )


def test_prefix_sums_of_large_group_span_range_partitions(spark):
    df = spark.range(3000).withColumn("group", (col("id") % 10 == 0).cast("int"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = with_prefix_sums(df, ["id"], {"before": col("id")}, ["group"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    totals = Counter()
    for row in sorted(rows):
        assert row.before == totals[row.group]
        totals[row.group] += row.id
