import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fleetspark.llm.queries import toxicity
from fleetspark.llm.toxicity import (
    ToxicityModel,
    _select_candidate_cues,
    _fit,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from fleetspark.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_doc_id,
    documents,
    create_numbered_documents,
)
from tests.support import assert_rows, create_df, write_parquet_file

# Synthetic placeholders for real insults.
INSULTS = "zorvak", "quuxjub", "wyxxy"
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(seed, count):
    """Yield (text, toxic sentence or None) pairs. Every fourth text has a toxic sentence."""
    generator = RandomTextGenerator(seed)
    vocabulary = RandomTextGenerator(0).words(300)
    for index in range(count):
        num_sentences = generator.randint(1, 12)
        sentences = [
            f"É {' '.join(generator.choices(vocabulary, k=8))}."
            for _ in range(num_sentences)
        ]
        toxic_sentence = None
        if index % 4 == 0:
            toxic_sentence = f"É {generator.choice(INSULTS).upper()}, {generator.choice(vocabulary)}!"
            sentences.insert(generator.randint(0, len(sentences)), toxic_sentence)
        yield generator.choice(" \n").join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_sentences = zip(*generate_labelled_texts(1, 400))
    labels = [(n, int(bool(sentence))) for n, sentence in enumerate(toxic_sentences)]
    labels += [(0, 1), (4, 0), (1, None), (None, 1), (2, -1), (9999, 1)]
    return train_toxicity(
        create_numbered_documents(spark, [*texts, None]),
        create_df(spark, LABELS_SCHEMA, labels),
        max_entries=600,
    )


def test_model_trained_on_document_labels_identifies_toxic_sentences(spark, model):
    texts, toxic_sentences = zip(*generate_labelled_texts(2, 200))
    for doc_id, row in collect_by_doc_id(
        score_toxicity(create_numbered_documents(spark, texts), model)
    ).items():
        flagged_sentences = [
            texts[doc_id][span.start : span.end] for span in row.offending
        ]
        assert flagged_sentences == [toxic_sentences[doc_id]] * bool(
            toxic_sentences[doc_id]
        )
        assert (row.score >= 0.7) == bool(toxic_sentences[doc_id])


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scaled_model = model._replace(weights=model.weights / 4)
    row = score_toxicity(
        create_numbered_documents(spark, ["Zorvak. Fine 1.5 words? wyxxy"]),
        scaled_model,
        0,
    ).first()
    assert row.n_sentences == 3
    assert [span.score > 0 for span in row.offending] == [True, False, True]
    non_toxic_prob = math.prod(1 - span.score for span in row.offending) * (
        1 - model.background
    )
    assert row.score == pytest.approx(1 - non_toxic_prob)


def compute_noisy_or(background, sentence_weights):
    """Compute a reference noisy-OR score in plain Python from per-sentence weight sums."""
    non_toxic_probs = (
        (1 + math.exp(-4)) / (1 + math.exp(weight - 4)) for weight in sentence_weights
    )
    return 1 - (1 - background) * math.prod(non_toxic_probs)


def test_sentence_counts_and_scores_match_python_reference(spark):
    weights = {"zor": 3.0, "qux": 1.5, "wyx": 0.25}
    generator = RandomTextGenerator(5)
    cues = Words(pa.array([" ".join(weights)])).hashes().values
    fixed_model = ToxicityModel(
        np.sort(cues), np.array([*weights.values()])[np.argsort(cues)], 0.02
    )
    fragments = [*weights, "ZOR", "é", *"   .!?,\n"]
    texts = ["".join(generator.choices(fragments, k=n)) for n in range(200)]
    expected = []
    for doc_id, text in enumerate(texts):
        parts = re.split(r"\n|(?<=[.!?]) ", text.lower())
        sentences = [
            words for part in parts if (words := set(re.findall(r"\w+", part)))
        ]
        sentence_weights = [
            sum(weights.get(word, 0) for word in words) for words in sentences
        ]
        expected.append(
            (doc_id, compute_noisy_or(0.02, sentence_weights), len(sentences))
        )
    assert_rows(
        score_toxicity(create_numbered_documents(spark, texts), fixed_model).drop(
            "offending"
        ),
        expected,
    )


def test_fitted_weights_are_local_minimum_of_penalized_loss():
    generator = RandomTextGenerator(6)
    bags = [
        [generator.sample(range(4), 2) for _ in range(generator.randint(0, 2))]
        for _ in range(300)
    ]
    labels = [
        generator.random() < 0.1 + 0.6 * any(0 in cues for cues in bag) for bag in bags
    ]
    cue_entries = [
        [(n, cue) for n, cues in enumerate(bag) for cue in cues] for bag in bags
    ]
    entries_type = pa.list_(pa.struct({"sentence": pa.int32(), "cue": pa.int32()}))
    examples = pa.table({"toxic": labels, "cues": pa.array(cue_entries, entries_type)})
    weights, background = _fit(examples, cue_count=4, penalty=0.1)

    def compute_loss(trial_weights):
        probs = (
            compute_noisy_or(background, [trial_weights[cues].sum() for cues in bag])
            for bag in bags
        )
        return 0.1 * trial_weights.sum() - sum(
            math.log(p if y else 1 - p) for p, y in zip(probs, labels)
        )

    perturbations = np.vstack((np.eye(4), -np.eye(4))) / 10
    assert all(
        compute_loss(np.maximum(weights + delta, 0)) >= compute_loss(weights)
        for delta in perturbations
    )


def test_candidate_cue_count_is_not_capped(spark):
    insults = " ".join(f"{number:04x}" for number in range(25_000))
    rows = [(insults, True, True)] * 5 + [("fine", False, True)] * 45
    examples = create_df(spark, "text string, toxic boolean, sampled boolean", rows)
    assert len(_select_candidate_cues(examples, rate=0.1, min_evidence=4.0)) == 25_000


def test_drops_document_with_score_equal_to_threshold(spark, model):
    docs_df = create_numbered_documents(spark, ["fine"])
    threshold_model = model._replace(background=0.7)
    assert (
        score_toxicity(docs_df, threshold_model).first().score == 0.7
        and drop_toxic(docs_df, threshold_model).count() == 0
    )


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark, model):
    long_text = "All is well. " * 100_000
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (20, long_text),
        (21, "fine"),
        (21, "fine"),
    ]
    docs_df = documents(
        spark, [*clean_rows, (None, "wyxxy"), (21, long_text + "zorvak")]
    )
    scores = sorted(row.score for row in score_toxicity(docs_df, model).collect())
    assert (
        scores[:-2] == pytest.approx([model.background] * len(clean_rows))
        and scores[-2] > 0.7
    )
    assert_rows(drop_toxic(docs_df, model), documents(spark, clean_rows).collect())


def test_training_and_scoring_handle_empty_input(spark):
    empty_model = train_toxicity(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    row = score_toxicity(
        create_numbered_documents(spark, ["zorvak"]), empty_model
    ).first()
    assert row.score == pytest.approx(0.5, abs=0.01)
    assert_rows(score_toxicity(documents(spark, []), empty_model), [])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(200)]
    texts = [
        text + " Marked." * held_out[n]
        for n, (text, _) in enumerate(generate_labelled_texts(3, 200))
    ]
    write_parquet_file(
        tmp_path / "documents.parquet", "doc_id long, text string", enumerate(texts)
    )
    write_parquet_file(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [(n, int(n % 4 == 0 or held_out[n])) for n in range(200)],
    )
    result = toxicity(spark, str(tmp_path)).select("doc_id", "held_out", "predicted")
    assert_rows(result, [(n, held_out[n], int(n % 4 == 0)) for n in range(200)])
