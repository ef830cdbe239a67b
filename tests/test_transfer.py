import json
from pathlib import Path

import pytest

from fleetspark.operators.transfer import compare_collections, import_collection
from fleetspark.plans import transfer
from fleetspark.plans.maps import device_metrics_view
from fleetspark.schemas import BODY
from fleetspark.session import using_settings
from fleetspark.sources.collection import Collection
from fleetspark.sources.tables import read_table
from tests import brute_force
from tests.brute_force import as_text, load
from tests.support import NOW, assert_rows, time_at, collection, read_rows, write_tables

# The malformed lines are synthetic test data.
LINES = [
    '{"_id":{"$oid":"a"},"state":"first","serviced":{"$date":"2021"},"deep":{"x":{"$oid":"k"}}}',
    "",
    " \t",
    '{"_id":"a","state":"second"}',
    '{"_id":{"$oid":"b"},"sta',
    "[]",
    '{"_id":17}',
    '{"_id":{"$oid":"c","more":1}}',
    ' {"_id":"d","n":1.0e2,"tags":null} ',
]


@pytest.fixture
def odd_dir(spark, tmp_path):
    devices = [
        ("a", time_at(-9), '{"_id":"a","state":"old","city":"X"}'),
        ("d", time_at(-8), '{"tags":null,"n":100,"_id":"d"}'),
        ("gone", time_at(-7), "{cut"),
    ]
    return write_tables(
        tmp_path / "data", device_export=enumerate(LINES, 1), devices=devices
    )


@pytest.fixture
def awkward_dir(spark, tmp_path):
    json_strings = brute_force.generate_edge_case_documents(1500, seed=2)
    keys = [
        "",
        "x",
        "1.5",
        "0",
        *(f"k{number}" for number in range(len(json_strings) - 4)),
    ]
    rows = [(key, NOW, text) for key, text in zip(keys, json_strings, strict=True)]
    return write_tables(
        tmp_path,
        devices=rows,
        device_metrics=rows[::2],
        device_export=enumerate(json_strings),
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def deduplicate_by_id(json_strings):
    documents_by_id = {}
    for document in filter(None, map(load, json_strings)):
        document = brute_force.unwrap_extended_json(document)
        if isinstance(document.get("_id"), str):
            documents_by_id.setdefault(document["_id"], document)
    return documents_by_id


def test_export_writes_objects_as_extended_json(spark, folder, store):
    bodies = [load(row[BODY]) for row in read_rows(folder, "devices")]
    wrappers = {"_id": "$oid", "serviced": "$date"}
    expected = [
        brute_force.wrap_extended_json(body, wrappers)
        for body in bodies
        if body is not None
    ]
    rows = transfer.export_devices(spark, folder, target=store.root).collect()
    assert sorted(repr(load(row.line_text)) for row in rows) == sorted(
        map(repr, expected)
    )
    for row in rows:
        document = load(row.line_text, brute_force.RawJsonNumber)
        assert (row.id_machine, row.field_count) == (
            as_text(document.get("id_machine")),
            len(document),
        )
        for actual, (name, wrapper) in zip((row.oid, row.serviced), wrappers.items()):
            value = document.get(name)
            unwrapped = (
                value[wrapper]
                if isinstance(value, dict) and list(value) == [wrapper]
                else None
            )
            assert actual == (unwrapped if type(unwrapped) is str else None)
    quarantined_df = spark.read.json(
        f"{store.latest_folder('export')}/outcome=quarantined"
    )
    assert quarantined_df.count() == len(bodies) - len(expected)


def test_import_keeps_first_line_per_id(spark, folder):
    lines = sorted(read_rows(folder, "device_export"), key=lambda row: row["line_no"])
    expected = deduplicate_by_id(row["line_text"] for row in lines)
    rows = transfer.import_devices(spark, folder).collect()
    assert sorted(row.id for row in rows) == sorted(expected)
    for row in rows:
        assert load(row.json_document) == expected[row.id]
        document = load(row.json_document, brute_force.RawJsonNumber)
        field_values = [
            as_text(document.get(name)) for name in ("id_machine", "state", "serviced")
        ]
        assert list(row[1:6]) == [NOW, *field_values, len(document)]


def test_migration_reports_missing_extra_and_changed_documents(spark, folder):
    expected = []
    for name in ("devices", "device_metrics"):
        source = {row["id"]: row[BODY] for row in read_rows(folder, name)}
        target = deduplicate_by_id(source[key] for key in sorted(source))
        expected += [(name, key, "missing") for key in source.keys() - target.keys()]
        expected += [(name, key, "extra") for key in target.keys() - source.keys()]
        common_keys = source.keys() & target.keys()
        expected += [
            (name, key, "changed")
            for key in common_keys
            if load(source[key]) != target[key]
        ]
    assert_rows(transfer.migrate_collections(spark, folder), expected)


def test_compare_collections_ignores_json_formatting(spark):
    source_df = collection(spark, ['{"a":1,"b":2}', '{"a":1}', "{}"])
    target_df = collection(spark, ['{"b":2.0, "a":1}', '{"a":2}'])
    assert_rows(
        compare_collections(source_df, target_df),
        [("d001", "changed"), ("d002", "missing")],
    )


def test_rejected_lines_are_quarantined_with_reasons(spark, odd_dir, store):
    result = import_collection(read_table(spark, odd_dir, "device_export"), store)
    assert (result.stored, result.rejected) == (2, 5)
    reasons = [
        "repeated_id",
        "not_object",
        "not_object",
        "no_string_id",
        "no_string_id",
    ]
    assert_rows(
        store.read("quarantine", "line_no bigint, reason string, line_text string"),
        zip(range(4, 9), reasons, LINES[3:8]),
    )


def test_import_from_text_file(spark, odd_dir, tmp_path):
    Path(tmp_path, "export.json").write_text("\n".join(LINES))
    imported_df = transfer.import_devices(
        spark, odd_dir, export=str(tmp_path / "export.json")
    )
    expected = [("a", "first", "2021"), ("d", None, None)]
    assert_rows(imported_df.select("id", "state", "serviced"), expected)
    assert json.loads(imported_df.orderBy("id").first()[BODY])["deep"] == {
        "x": {"$oid": "k"}
    }


def test_rejected_lines_are_numbered_per_file_across_splits(spark, tmp_path, store):
    for name in "ab":
        lines = [f'{{"_id":"{name}{number}"}}' for number in range(1, 1001)]
        lines[1], lines[2], lines[899] = "", "[]", '{"_id":"a1"}'
        (tmp_path / "export" / name).mkdir(parents=True)
        (tmp_path / "export" / name / "same.json").write_text("\n".join(lines))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        transfer.import_devices(
            spark, "", export=str(tmp_path / "export"), target=store.root
        )
    rejected = store.read("quarantine", "file string, line_no bigint").collect()
    actual = sorted((Path(row.file).parent.name, row.line_no) for row in rejected)
    assert actual == [("a", 3), ("a", 900), ("b", 3), ("b", 900)]


def test_migration_preserves_reading_timestamps(spark, tmp_path):
    rows = [
        (key, time_at(t), f' {{ "_id":"{key}","id_machine":"{key}"}}')
        for key, t in [("old", -99.5), ("new", 0)]
    ]
    source = write_tables(tmp_path, devices=[], device_metrics=rows)
    target = str(tmp_path / "moved")
    assert_rows(transfer.migrate_collections(spark, source, target=target), [])
    migrated_df = read_table(spark, target, "device_metrics")
    assert_rows(migrated_df.select("id", "created_on"), [row[:2] for row in rows])
    assert_rows(device_metrics_view(spark, target).select("id_machine"), [("new",)])


def test_upsert_is_idempotent(spark, odd_dir, store):
    first_run_df = transfer.import_upsert_devices(spark, odd_dir, target=store.root)
    assert_rows(
        first_run_df.select("id", "action", "state", "city"),
        [
            ("a", "updated", "second", None),
            ("d", "unchanged", None, None),
            ("gone", "kept", None, None),
        ],
    )
    documents = Collection(store).read().collect()
    second_run_df = transfer.import_upsert_devices(spark, odd_dir, target=store.root)
    assert {row.action for row in second_run_df.collect()} == {"unchanged", "kept"}
    assert_rows(Collection(store).read(), documents)
    assert store.read("quarantine", "line_no bigint").count() == 4


def test_reconcile_export_ignores_json_formatting(spark, odd_dir):
    assert_rows(
        transfer.reconcile_export(spark, odd_dir),
        [
            ("a", "state", "changed", "old", "second"),
            ("a", "city", "removed", "X", None),
        ],
    )
