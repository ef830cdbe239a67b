from collections import defaultdict

from fleetspark.llm.line_dedup import drop_repeated_lines, deduplicate_lines
from fleetspark.llm.queries import REPEATED_LINES_SQL, line_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    lower,
    create_numbered_documents,
)
from tests.support import assert_matches_statement, assert_rows

FOOTER = "twenty 😀 code points"
SHORT_LINE = FOOTER[:-1]
RARE_LINE = "a line in only two documents"


def test_keeps_frequent_lines_only_in_document_with_largest_id(spark):
    rows = [
        (1, f"first\n \t{FOOTER.upper()}\r\n{SHORT_LINE}\n\n{FOOTER}"),
        (2, FOOTER),
        (2, FOOTER),
        (2, f"{RARE_LINE}\n{RARE_LINE}\n{FOOTER}\n{SHORT_LINE}"),
        (None, f"{RARE_LINE}\n{FOOTER}"),
        (9, f"{FOOTER}\n{SHORT_LINE}\n{RARE_LINE}\n{FOOTER}\n"),
        (3, f" {FOOTER}"),
        (4, f"{FOOTER}\nown\n" * 30_000),
    ]
    assert_rows(
        deduplicate_lines(documents(spark, rows)),
        [
            (1, 5, 2, f"first\n{SHORT_LINE}\n"),
            (2, 1, 1, ""),
            (2, 1, 1, ""),
            (2, 4, 1, f"{RARE_LINE}\n{RARE_LINE}\n{SHORT_LINE}"),
            (None, 2, 1, RARE_LINE),
            (9, 5, 0, rows[5][1]),
            (3, 1, 0, rows[6][1]),
            (4, 60_001, 30_000, "own\n" * 30_000),
        ],
    )


def test_random_texts_match_python_reference(spark):
    rng = RandomTextGenerator(8)
    doc_ids_by_line = defaultdict(set)
    line_pool = [rng.text(rng.randint(0, 5)) for _ in range(300)]
    formatters = [str, str.upper, "\t{} \r".format, "\xa0{}".format]
    texts = [
        [rng.choice(formatters)(line) for line in rng.choices(line_pool, k=9)]
        for _ in range(150)
    ]

    def normalize(line):
        return lower(line.strip(" \t\r"))

    for doc_id, lines in enumerate(texts):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    expected_lines = [
        [line for line in lines if keep_id_by_line.get(normalize(line), n) == n]
        for n, lines in enumerate(texts)
    ]
    assert len(keep_id_by_line) > 30
    assert_rows(
        deduplicate_lines(create_numbered_documents(spark, map("\n".join, texts))),
        [
            (n, 9, 9 - len(lines), "\n".join(lines))
            for n, lines in enumerate(expected_lines)
        ],
    )


def test_preserves_edge_case_texts_and_other_columns(spark):
    df = create_numbered_documents(spark, EDGE_CASE_TEXTS)
    assert_rows(drop_repeated_lines(df), df.collect())
    assert_rows(deduplicate_lines(df.limit(2)), [(0, 1, 0, ""), (1, 1, 0, "")])


def test_empty_input(spark):
    assert_rows(deduplicate_lines(documents(spark, [])), [])


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_statement(line_dedup(spark, data_dir), data_dir, REPEATED_LINES_SQL)
