import json
import math
import re

import pytest

from fleetspark.operators import throughput
from fleetspark.plans.ingest import ingest_metrics, ingest_statistics_log
from fleetspark.plans.maps import load_and_map
from fleetspark.schemas import LOG_SCHEMA
from fleetspark.sources.tables import read_table
from tests.support import assert_rows, time_at, create_df, run_query


@pytest.mark.parametrize("job", [ingest_metrics])
def test_stored_documents_match_deduplicated_deliveries(spark, data_dir, job):
    stored = job(spark, data_dir)
    expected = run_query(
        data_dir,
        "SELECT * REPLACE (date_trunc('millisecond', coalesce(sampleperiod, received_at))"
        " AS sampleperiod) FROM first_deliveries",
    )
    assert_rows(stored.drop("id"), expected)
    ids = {row.id for row in stored.select("id").collect()}
    assert len(ids) == len(expected)
    assert all(re.fullmatch("[0-9a-f]{24}", key) for key in ids)


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        ([], (0, None)),
        ([(None, "a", 7)], (7, None)),
        (
            [
                (None, "a", 9),
                (time_at(0), "a", 8),
                (time_at(1), " ", 3),
                (time_at(1), "b", 4),
            ],
            (4, time_at(1)),
        ),
        (
            [(time_at(0), "a", 1), (time_at(5), "", 2), (time_at(6), "a", None)],
            (1, time_at(0)),
        ),
    ],
)
def test_latest_total(spark, entries, expected):
    log_df = create_df(
        spark, LOG_SCHEMA, [(str(entry), *entry, math.nan, 0.0) for entry in entries]
    )
    assert_rows(throughput.latest_total(log_df), [expected])


def test_invalid_log_row_aborts_write(spark, store):
    log_df = create_df(
        spark, LOG_SCHEMA, [("1", time_at(0), "", 5, 1.0, 1.0)]
    ).repartition(2)
    with pytest.raises(Exception, match="Origin is required"):
        store.replace("log", throughput.require_valid(log_df))
    assert store.last("log") == -1
