"""Test the cutover of the live system to a new store."""

import json

import pytest

from fleetspark.operators.cutover import CollectionMigration
from fleetspark.plans.inputs import AFTER_FEED_TIME
from fleetspark.plans.maps import failure_map_on_write
from fleetspark.plans.transfer import cut_over_to_new_store
from fleetspark.schemas import VOLTAGE
from fleetspark.sources import files
from fleetspark.sources.store import Store
from fleetspark.sources.tables import read_table
from tests.support import assert_rows, time_at, stopping_at, write_tables
from tests.test_maps import STUMP, device


def stored(key, doc_id, machine):
    return key, time_at(0), json.dumps({"_id": doc_id, "id_machine": machine})


def make_feed_row(number, seconds, machine, voltage=100.0):
    return {
        "reading_no": number,
        "received_at": time_at(seconds),
        "id_machine": machine,
        VOLTAGE: voltage,
    }


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path / "data",
        forest_nodes=STUMP,
        # B is valid only in the new store, which rejects its second document.
        devices=[
            device("1", "A", _id="1"),
            device("2", "B", 5.0, _id="2"),
            device("3", "B", _id="2"),
        ],
        # The malformed body is synthetic test data.
        device_metrics=[
            stored("a", "a", "A"),
            stored("b", "a", "B"),
            ("c", time_at(0), "{cut"),
        ],
        sensor_feed=[
            *(
                make_feed_row(1, 20, "A"),
                make_feed_row(2, 599.999999, "A"),
                make_feed_row(3, 600, "A"),
            ),
            *(
                make_feed_row(1, 1195, "A"),
                make_feed_row(2, 1195, "A"),
                make_feed_row(4, 1195, "B"),
                make_feed_row(5, 1195, "B", 250.0),
            ),
        ],
    )


def test_interruptions_and_reruns_cause_no_data_loss_or_duplicates(
    spark, folder, tmp_path
):
    roots = {
        name: f"{tmp_path}/{name}" for name in ("old", "transfer_folder", "target")
    }
    with stopping_at(
        files, "put_in_place", lambda *args: "metrics/rejected" in args[-1]
    ):
        cut_over_to_new_store(spark, folder, **roots)
    with stopping_at(CollectionMigration, "verify"):
        cut_over_to_new_store(spark, folder, **roots)
    for _ in range(2):
        assert_rows(
            cut_over_to_new_store(spark, folder, **roots),
            [
                ("A", 3, 0, 1, None, 1.0, 2.0),
                ("B", 0, 1, 2, "red", 5.0, 2.0),
                (None, 0, 1, 0, None, None, None),
            ],
        )
    assert read_table(spark, roots["old"], "device_metrics").count() == 5
    metrics_store = Store(spark, f"{roots['target']}/device_metrics")
    differences = metrics_store.read("differences", "id string, status string")
    assert_rows(differences, [("b", "missing"), ("c", "missing")])

    target_dir = write_tables(roots["target"], forest_nodes=STUMP)
    map_df = failure_map_on_write(spark, target_dir, as_of=AFTER_FEED_TIME)
    assert_rows(map_df.select("id", "lon"), [("B", 5.0)] * 3)
    assert all(target_dir in path for path in map_df.inputFiles())
