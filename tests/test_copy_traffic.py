"""Test that a migration between stores transfers documents compressed and without sorting."""

import json

from fleetspark.operators.cutover import CollectionMigration
from fleetspark.operators.layout import with_minute_partition
from fleetspark.schemas import BODY, COLLECTION_SCHEMA, SENSORS
from fleetspark.sources.store import Store
from tests.support import assert_rows, time_at, create_df


def test_compressed_migration_keeps_smallest_key_per_id(spark, tmp_path):
    def make_document_row(key, doc_id):
        return (
            key,
            time_at(0),
            json.dumps({"_id": doc_id, "key": key} | dict.fromkeys(SENSORS, 1.5)),
        )

    stores = (Store(spark, f"{tmp_path}/{name}") for name in ("old", "way", "new"))
    migration = CollectionMigration("device_metrics", *stores)
    retained_rows = [
        *(make_document_row(f"k{number}", f"k{number}") for number in range(2000)),
        make_document_row('a "$1', "x"),
    ]
    for batch in (
        [make_document_row("é", "x"), make_document_row("a\\", "x"), *retained_rows],
        [make_document_row("0", "x")],
    ):
        migration.old.append(
            with_minute_partition(create_df(spark, COLLECTION_SCHEMA, batch))
        )
        migration.catch_up()

    copied_df = migration.copied().selectExpr("id", f"get_json_object({BODY}, '$.key')")
    assert_rows(
        copied_df, [(json.loads(body)["_id"], key) for key, _, body in retained_rows]
    )
    assert json.loads(migration.copied().where("id = 'x'").first()[BODY]) == json.loads(
        retained_rows[-1][2]
    )
    assert_rows(migration.rejected().select("reason"), [("repeated_id",)] * 3)
    exported_bytes = sum(
        path.stat().st_size for path in (tmp_path / "way").rglob("part-*")
    )
    assert 0 < exported_bytes < sum(len(body) for *_, body in retained_rows) / 4
