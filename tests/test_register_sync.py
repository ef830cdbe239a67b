"""Tests for syncing the typed device table from exports."""

import json

import pytest

from fleetspark.plans import maps, views
from fleetspark.plans.fleet import materialize_devices
from fleetspark.plans.inputs import REPORT_TIME, Inputs
from fleetspark.plans.transfer import sync_device_table
from fleetspark.sources import catalog
from tests.support import assert_rows, stopping_at, write_tables
from tests.test_maps import STUMP, device, make_reading

COLLECTION_NAME = "synced_devices"


def make_device_json_line(key, machine, **overrides):
    return json.dumps(
        json.loads(device(key, machine, **overrides)[2]) | {"_id": {"$oid": key}}
    )


@pytest.fixture
def folder(spark, tmp_path, store):
    lines = [
        make_device_json_line("1", "same"),
        make_device_json_line("2", "moved", lon=5.0),
        make_device_json_line("2", "moved", lon=7.0),
    ]
    # The malformed line is synthetic test data.
    lines += [
        make_device_json_line("4", "new"),
        make_device_json_line("5", "twice"),
        make_device_json_line("6", "twice"),
        '{"_id":"cut',
        "",
    ]
    folder = write_tables(
        tmp_path / "data",
        forest_nodes=STUMP,
        devices=[
            device(str(n), name)
            for n, name in enumerate(["twice", "same", "moved", "gone"])
        ],
        device_export=enumerate(lines),
        device_metrics=[
            make_reading(key, 0, key[:-1], 100) for key in ("moved1", "moved2", "gone1")
        ],
    )
    materialize_devices(
        spark, folder, name=COLLECTION_NAME, buckets=3, target=store.root
    )
    return folder


def test_synced_changes_are_visible_to_sql_and_existing_map(spark, folder, store):
    dashboard = maps.FailureMap(Inputs(spark, folder), COLLECTION_NAME)
    assert {(row.id, row.lon) for row in dashboard.refresh(REPORT_TIME).collect()} == {
        ("moved", 1.0),
        ("gone", 1.0),
    }
    changes_df = sync_device_table(
        spark, folder, name=COLLECTION_NAME, target=store.root
    )
    assert_rows(
        changes_df.select("id_machine", "action", "lon", "located_readings"),
        [
            ("same", "unchanged", 1.0, 0),
            ("moved", "updated", 7.0, 2),
            ("new", "inserted", 1.0, 0),
            ("gone", "removed", None, 0),
            ("twice", "removed", None, 0),
        ],
    )
    sql_df = views.named_subquery(spark, folder, device_table=COLLECTION_NAME)
    for map_df in (dashboard.refresh(REPORT_TIME), sql_df):
        assert_rows(
            map_df.select("id", "lon"), [("moved", 7.0), ("moved", 7.0), ("gone", None)]
        )
    assert catalog.get_table_details(spark, COLLECTION_NAME)["Num Buckets"] == "3"
    assert_rows(
        store.read("line_quarantine", "line_no long, reason string"),
        [(6, "not_object")],
    )
    assert_rows(store.read("device_quarantine", "id string"), [("5",), ("6",)])


def test_sync_preserves_table_on_interruption_and_is_idempotent(spark, folder, store):
    original_rows = spark.table(COLLECTION_NAME).collect()
    with stopping_at(catalog, "serve_bucketed"):
        sync_device_table(spark, folder, name=COLLECTION_NAME, target=store.root)
    assert_rows(spark.table(COLLECTION_NAME), original_rows)
    sync_device_table(spark, folder, name=COLLECTION_NAME, target=store.root)
    written_files = spark.table(COLLECTION_NAME).inputFiles()
    rerun_df = sync_device_table(spark, folder, name=COLLECTION_NAME, target=store.root)
    assert [row.action for row in rerun_df.collect()] == ["unchanged"] * 3
    assert spark.table(COLLECTION_NAME).inputFiles() == written_files
