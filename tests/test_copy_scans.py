"""Test that a migration between stores does not rescan all documents to process a few."""

import json

import pytest

from fleetspark.operators import transfer
from fleetspark.operators.cutover import CollectionMigration
from fleetspark.operators.layout import with_minute_partition
from fleetspark.schemas import COLLECTION_SCHEMA
from fleetspark.session import using_settings
from fleetspark.sources.json_lines import read_lines
from fleetspark.sources.store import Store
from tests.support import NOW, assert_rows, collection, create_df, count_scanned_rows

LINES_SCHEMA = "line_no bigint, line_text string"


def documents(spark, *keys):
    rows = [(key, NOW, json.dumps({"_id": key})) for key in keys]
    return with_minute_partition(create_df(spark, COLLECTION_SCHEMA, rows))


@pytest.fixture
def copy(spark, tmp_path):
    return CollectionMigration(
        "devices",
        *(Store(spark, f"{tmp_path}/{name}") for name in ("old", "way", "new")),
    )


def test_reading_rejected_lines_does_not_scan_accepted_lines(spark, tmp_path):
    # The malformed line is synthetic test data.
    lines = [
        *(f'{{"_id":"k{number}"}}' for number in range(1000)),
        '{"_id":"k7","n":2}',
        "{cut",
    ]
    (tmp_path / "export.json").write_text("\n".join(lines))
    _, rejected_df = transfer.validate_lines(
        read_lines(spark, str(tmp_path / "export.json"))
    )
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rejected_df = rejected_df.select("reason", "line_text")
        assert count_scanned_rows(rejected_df) < 10
    assert_rows(rejected_df, [("repeated_id", lines[-2]), ("not_object", lines[-1])])


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_skips_blank_lines_and_rejects_null_duplicate_and_existing_ids(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(transfer, "_BROADCAST_IDS", broadcast_ids)
    texts = [None, " ", '{"_id":null}', *(f'{{"_id":"{key}"}}' for key in "bccdee")]
    existing_ids_df = create_df(
        spark, "id string", [(None,), ("a",), ("b",), ("e",), ("e",), ("f",)]
    )
    valid_df, rejected_df = transfer.validate_lines(
        create_df(spark, LINES_SCHEMA, enumerate(texts)), taken=existing_ids_df
    )
    assert_rows(valid_df.select("id"), [("c",), ("d",)])
    duplicates = [(line_no, "repeated_id") for line_no in (3, 5, 7, 8)]
    assert_rows(
        rejected_df.select("line_no", "reason"), [(2, "no_string_id"), *duplicates]
    )


def test_comparison_ignores_removed_line_breaks_without_rescanning_bodies(spark, store):
    source = store.replace("source", collection(spark, ['{\r\n "a": 1\n}', "{}", "{}"]))
    target = store.replace("target", collection(spark, ['{ "a": 1}', "{}"]))
    differences = transfer.compare_collections(source, target)
    assert_rows(differences, [("d002", "missing")])
    assert not any(store.root in path for path in differences.inputFiles())


def test_line_break_removed_from_malformed_body_is_reported_as_changed(spark):
    # The malformed bodies are synthetic test data.
    source = collection(spark, ['{"a":"x\ny"}', "{cut\n", "{cut\n"])
    target = collection(spark, ['{"a":"xy"}', "{cut", "{cut\n"])
    source = source.union(
        create_df(spark, COLLECTION_SCHEMA, [(None, NOW, "{}"), ("k", NOW, None)] * 2)
    )
    assert_rows(
        transfer.compare_collections(source, target),
        [
            ("d000", "changed"),
            ("d001", "changed"),
            *[(None, "missing"), ("k", "missing")] * 2,
        ],
    )


@pytest.mark.parametrize("keys", [[], [None], ["a", "a", "b", None]])
def test_successful_verification_counts_documents_during_comparison(
    spark, copy, monkeypatch, keys
):
    copy.old.append(documents(spark, *keys))
    copy.catch_up()
    count_calls = []
    original_count = type(copy.rejected()).count
    monkeypatch.setattr(
        type(copy.rejected()),
        "count",
        lambda df: count_calls.append(df.columns) or original_count(df),
    )
    assert_rows(copy.verify(), [(None, "missing")] * keys.count(None))
    assert count_calls == [copy.rejected().columns]


def test_verification_fails_on_missing_or_duplicate_document(spark, copy):
    copy.old.append(documents(spark, "a"))
    with pytest.raises(RuntimeError, match="off by 1 "):
        copy.verify()
    copy.new.publish(copy.new.stage(documents(spark, "a", "a")), last_copy=0)
    with pytest.raises(RuntimeError, match="off by -1 "):
        copy.verify()
    assert not copy.is_verified()
