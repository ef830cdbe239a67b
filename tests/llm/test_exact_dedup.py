import hashlib
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetspark.llm.exact_dedup import (
    _collapse_duplicate_runs,
    _flag_boundary_runs,
    find_exact_duplicates,
)
from fleetspark.llm.queries import EXACT_DUPLICATES_SQL, exact_dedup
from fleetspark.session import using_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, RandomTextGenerator, documents, lower
from tests.support import assert_matches_statement, assert_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_dedup(rows, select_id):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(lower(text), []).append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), digest


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_cross_partition_duplicates_and_edge_case_rows(spark, keep, best):
    rng = RandomTextGenerator(1)
    prefix = rng.text(30)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one ", "äö İß 😀 \x00  x"]
    texts += [prefix + rng.choice(["", "", "a", "A", rng.text(1)]) for _ in range(900)]
    rows = [*enumerate(texts), (-5, "twice"), (-5, "twice"), (-5, "other text")]
    rows += [(None, "one"), (None, "no id"), (None, "NO ID")]
    with using_settings(spark, NO_COALESCE_CONF):
        assert_rows(
            find_exact_duplicates(documents(spark, rows), keep),
            brute_force_dedup(rows, best),
        )


@given(st.lists(st.sampled_from([b"", b"a", b"a\0", b"b"])), st.integers(1, 5))
@settings(deadline=None)
def test_duplicate_runs_are_independent_of_batch_boundaries(texts, batch_rows):
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    actual = [
        ids
        for runs in _collapse_duplicate_runs(table.to_batches(batch_rows))
        for ids in runs["ids"].to_pylist()
    ]
    assert actual == [
        list(ids) for _, ids in groupby(range(len(texts)), texts.__getitem__)
    ]


@pytest.mark.parametrize("batch_rows", [1, 2, 5])
def test_flags_all_hash_collisions_at_range_boundary(batch_rows):
    table = pa.table({"number": range(5), "text": 5 * [b"a"], "tie": [5, 1, 9, 1, 7]})
    flagged_runs = _flag_boundary_runs(table.to_batches(batch_rows))
    flags = {
        number: is_boundary
        for runs, is_boundary in flagged_runs
        for number in runs["number"].to_pylist()
    }
    assert flags == {0: False, 1: True, 2: True, 3: True, 4: False}


def test_empty_input(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        exact_dedup(spark, data_dir), data_dir, EXACT_DUPLICATES_SQL
    )
