"""Test that an import reports its stored line count without rereading the collection."""

import pytest

from fleetspark.operators.transfer import import_collection
from tests.support import create_df

# The malformed line is synthetic test data.
EDGE_CASE_LINES = [
    None,
    "",
    " \t",
    "{cut",
    '{"_id":null}',
    '{"_id":"a"}',
    '{"_id":"a"}',
    '{"_id":"b"}',
]


@pytest.mark.parametrize("arrivals", [False, True])
def test_import_counts_lines_without_separate_count_action(
    spark, store, monkeypatch, arrivals
):
    for texts, expected_stored, expected_rejected in [
        (EDGE_CASE_LINES, 2, 3),
        ([], 0, 0),
    ]:
        lines_df = create_df(
            spark, "line_no bigint, line_text string", enumerate(texts)
        )
        with monkeypatch.context() as patch:
            patch.setattr(
                type(lines_df), "count", lambda _: pytest.fail("a pass just to count")
            )
            result = import_collection(lines_df, store, arrivals=arrivals)
        assert (result.stored, result.rejected) == (expected_stored, expected_rejected)
        assert result.collection.count() == expected_stored
