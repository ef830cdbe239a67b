import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, RandomTextGenerator
from tests.llm.test_toxicity import LABELS_SCHEMA, generate_labelled_texts
from tests.support import assert_rows, create_df, write_parquet_file

SCHEMA = "doc_id long, text string, source string, n_chars long" + "".join(
    f", {name} string" for name in CONFLICTING_COLUMNS
)
FOOTER = "This footer is in three documents"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = RandomTextGenerator(12)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    original = rng.words(150)
    benchmark_text = rng.text(25)
    texts = {n: text for n, (text, _) in enumerate(generate_labelled_texts(4, 120))}
    texts |= {200 + n: f"{rng.text(9)}\n{FOOTER}" for n in range(3)}
    texts |= {300: " ".join(original), 301: " ".join(rng.edited(original, 2))}
    texts |= {400: f"{rng.text(30)} {benchmark_text}", None: "no id"}
    rows = [
        (doc_id, text, rng.choice("ab"), len(text)) for doc_id, text in texts.items()
    ]
    rows += [(500 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        rows[1]
    ]
    write_parquet_file(corpus_dir / "documents.parquet", SCHEMA, rows)
    write_parquet_file(
        corpus_dir / "labels.parquet",
        LABELS_SCHEMA,
        [(n, int(n % 4 == 0)) for n in range(120)],
    )
    write_parquet_file(
        corpus_dir / "benchmark.parquet",
        "item_id long, text string",
        [(0, benchmark_text)],
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder, monkeypatch):
    stage_outputs = []
    original_stored = corpus_pipeline.stored

    def stored_spy(df):
        stage_outputs.append(original_stored(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", stored_spy)
    mixture = corpus_pipeline.run(spark, folder).collect()
    dfs = [spark.read.parquet(f"{folder}/documents.parquet"), *stage_outputs]
    assert all(df.dtypes == dfs[0].dtypes for df in dfs)
    ids_by_stage = [{row.doc_id for row in df.collect()} for df in dfs]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [set(range(0, 120, 4)), set(), {300}, {400}]

    final_rows = stage_outputs[-1].collect()
    assert [row.doc_id for row in final_rows if FOOTER in (row.text or "")] == [202]
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in final_rows
    )
    assert [row.doc_id for row in final_rows].count(1) == 2
    assert {piece.doc_id for piece in mixture} == ids_by_stage[-1]


def test_deduplication_keeps_one_intact_copy(spark, folder):
    rng = RandomTextGenerator(15)
    paragraph = rng.text(80)
    page = "\n".join([rng.text(4), *rng.words(100)])
    rows = [(n, paragraph) for n in range(10)] + [(n, page) for n in range(10, 13)]
    df = create_df(spark, SCHEMA, [*rows, (20, ""), (21, None)])
    for _, stage in corpus_pipeline.STAGES[1:3]:
        df = stage(spark, df, folder)
    assert_rows(
        df.select("doc_id", "text"), [(9, paragraph), (12, page), (20, ""), (21, None)]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, create_df(spark, SCHEMA, []), folder).collect() == []
