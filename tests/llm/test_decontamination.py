import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence

from fleetspark.llm.decontamination import (
    OverlapConfig,
    _candidate_alignments,
    find_benchmark_overlaps,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    create_numbered_documents,
)
from tests.support import assert_rows, create_df

BENCHMARK_SCHEMA = "item_id long, text string"


def is_contaminated(item_words, doc_words):
    """Return whether any window of the benchmark item matches enough words at any alignment."""
    width = min(len(item_words), 16)
    min_matches = {5: 5, 8: 8, 11: 10, 14: 12, 16: 13}[width]
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[i : i + width]) >= min_matches
            for i in range(len(item_words) - width + 1)
        ):
            return True
    return False


def test_contamination_matches_brute_force(spark):
    rng = RandomTextGenerator(9)
    items = [rng.words(length) for length in (5, 8, 11, 14, 16, 17, 30, 45)]
    texts = []
    for item in items * 25:
        passage = rng.edited(item, rng.randint(0, len(item) // 3))[
            rng.choice([0, 0, 2, 9]) :
        ]
        texts.append(
            rng.words(rng.randint(0, 4)) + passage + rng.words(rng.randint(0, 4))
        )
    texts.append(items[3] + items[6])
    expected_ids = [
        [n for n, item in enumerate(items) if is_contaminated(item, words)]
        for words in texts
    ]
    assert 60 < sum(map(bool, expected_ids)) < 160
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    result = detect_contamination(
        create_numbered_documents(spark, map(" ".join, texts)), benchmark_df
    )
    assert_rows(
        result.drop("matched_words"),
        [(n, bool(ids), ids) for n, ids in enumerate(expected_ids)],
    )


def test_edge_case_rows(spark):
    rng = RandomTextGenerator(10)
    item, null_id_text = rng.words(24), rng.text(20)
    text = " ".join(item)
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, text), (1, text), (2, None), (3, ""), (None, null_id_text)],
    )
    # No 6-gram is left intact, and case and punctuation differ.
    perturbed = ",\n".join(
        word.replace("é", "É") if i % 6 else "x" for i, word in enumerate(item)
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (20, "shares an id")]
    contaminated_rows = [
        (20, perturbed),
        (20, perturbed),
        (None, f"{rng.text(60_000)} {text}"),
        (21, null_id_text),
    ]
    df = documents(spark, clean_rows + contaminated_rows)
    assert_rows(
        detect_contamination(df, benchmark_df),
        [(doc_id, False, [], 0) for doc_id, _ in clean_rows]
        + [
            (20, True, [1], 20),
            (20, True, [1], 20),
            (None, True, [1], 24),
            (21, True, [], 20),
        ],
    )
    assert_rows(
        drop_contaminated(df, benchmark_df), documents(spark, clean_rows).collect()
    )


def test_detects_short_items_and_scripts_without_spaces(spark):
    # Synthetic questions written for this test.
    question = "Which river flows through the old capital?"
    chinese = "哪一条河流穿过古老的首都并且最后流入东边的大海"
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, enumerate([question, chinese, "Yes", "答案是七个"])
    )
    texts = [question, f"Quiz: {question.upper()} Nobody knows.", question[6:]]
    texts += [
        chinese,
        f"请问{chinese.replace('古', '年')}呢",
        "yes!",
        "Yes, it is.",
        "我想答案是七个吧",
    ]
    expected = [[0], [0], [], [1], [1], [2], [], [3]]
    result = detect_contamination(create_numbered_documents(spark, texts), benchmark_df)
    assert_rows(result.select("doc_id", "item_ids"), enumerate(expected))


@pytest.mark.parametrize("length", [20_000, 40_000])
def test_repeated_seed_yields_distinct_candidate_alignments(spark, length):
    doc_positions, item_positions = (
        sequence(lit(0), lit(size - 1)) for size in (length, 200)
    )
    assert (
        spark.range(1)
        .select(F.size(_candidate_alignments(doc_positions, item_positions)))
        .first()[0]
        == length + 199
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "0 " * 200)])
    result = detect_contamination(
        create_numbered_documents(spark, ["0 " * length]), benchmark_df
    )
    assert_rows(result, [(0, True, [1], 200)])


def test_matches_are_exact_when_filter_is_saturated(spark):
    rng = RandomTextGenerator(13)
    items = [rng.text(30) for _ in range(20)]
    texts = [f"{rng.text(20)} {item}" for item in items] + [rng.text(50) for _ in items]
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    result = find_benchmark_overlaps(
        create_numbered_documents(spark, texts), benchmark_df, max_filter_bytes=8
    )
    assert_rows(result.select("doc_id", "item_id"), [(n, n) for n in range(20)])


def test_empty_inputs(spark):
    text = RandomTextGenerator(11).text(20)
    assert_rows(
        detect_contamination(
            create_numbered_documents(spark, [text]),
            create_df(spark, BENCHMARK_SCHEMA, []),
        ),
        [(0, False, [], 0)],
    )
    assert_rows(
        detect_contamination(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(0, text)])
        ),
        [],
    )


def test_rejects_masks_that_could_miss_overlaps():
    assert list(OverlapConfig().matches_needed())[-1] == 13
    with pytest.raises(ValueError, match="miss"):
        list(OverlapConfig(masks=["111111"]).matches_needed())
