from pathlib import Path

import pytest

from fleetspark.session import using_settings
from fleetspark.sources.catalog import register_batch_table, replace_table
from fleetspark.sources.files import list_names
from fleetspark.sources.json_lines import read_lines
from fleetspark.sources.scratch import materialize
from fleetspark.sources.store import BATCH
from tests.support import assert_rows, write_parquet_file


def test_append_accumulates_batches_and_replace_supersedes_versions(spark, store):
    assert store.read("log", "id bigint").count() == 0
    store.append("log", spark.range(2))
    store.append("log", spark.range(5, 6))
    assert_rows(store.read("log", "id bigint, batch bigint"), [(0, 0), (1, 0), (5, 1)])
    first_version_df = store.replace("t", spark.range(2))
    store.replace("t", spark.range(7, 8))
    assert_rows(store.read("t", "id bigint"), [(7,)])
    assert_rows(first_version_df, [(0,), (1,)])
    assert list(store.dead_folders()) == [f"{store.root}/t/version=0"]


def test_interrupted_write_is_not_visible(spark, store):
    store.replace("t", spark.range(1))
    for table in ("t", "u"):
        with pytest.raises(InterruptedError), store.new_version(table) as folder:
            spark.range(7, 9).write.parquet(folder)
            raise InterruptedError
    assert_rows(store.read("t", "id bigint"), [(0,)])
    with pytest.raises(LookupError):
        store.latest_folder("u")


def test_concurrent_write_fails_on_second_commit(spark, store):
    with pytest.raises(OSError, match="cannot put"), store.new_version("t") as folder:
        spark.range(5).write.parquet(folder)
        store.replace("t", spark.range(1))
    assert store.read("t", "id bigint").count() == 1


def test_registers_existing_and_new_batches_in_catalog(spark, store):
    for batch_id in range(50):
        folder = store.folder("t", BATCH, batch_id)
        write_parquet_file(f"{folder}/part=-{batch_id}/f.parquet", "id long", [(1,)])
    table_df = spark.table(
        register_batch_table(store, "t", "id bigint, part bigint", ["part"])
    )
    assert table_df.count() == 50
    store.append("t", spark.range(2).selectExpr("id", "id + 1 AS part"), ["part"])
    register_batch_table(store, "t", "id bigint, part bigint", ["part"])
    assert_rows(table_df.where("part = 2"), [(1, 50, 2)])
    assert len(table_df.where("part = 2").inputFiles()) == 1


def test_append_accepts_empty_partitioned_batches(spark, store):
    df = spark.range(2).selectExpr("id", "id AS part")
    for batch_df in (df.limit(0), df, df.limit(0)):
        store.append("t", batch_df, ["part"])
    assert_rows(store.read("t", df.schema), [(0, 0), (1, 1)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(checkpoint_dir in path for path in paths)


def test_replace_table_preserves_data_files(spark, store):
    for row_count in (1, 2):
        store.replace("t", spark.range(row_count))
        table_df = replace_table(
            spark, "replaced", store.latest_folder("t"), "id bigint"
        )
    assert table_df.count() == 2
    assert spark.read.parquet(f"{store.root}/t").count() == 3


def test_replace_table_rejects_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("owned")
    with pytest.raises(ValueError, match="external"):
        replace_table(spark, "owned", str(tmp_path), "id bigint")
    assert spark.table("owned").count() == 3


def test_line_numbers_preserve_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(3000)]
    Path(tmp_path, "part-99999").write_text("\n".join(lines[:1000]))
    Path(tmp_path, "part-100000").write_text("\n".join(lines[1000:]))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        rows = read_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [row.line_text for row in rows] == lines


def test_list_names_preserves_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b é%20"
    folder.mkdir()
    assert (
        list_names(spark, str(folder))
        == list_names(spark, str(folder / "absent"))
        == []
    )
    names = ["one,two=2", "with space", "{é}"]
    for name in names:
        (folder / name).touch()
    assert (
        list_names(spark, f"{folder}/")
        == list_names(spark, f"file://{folder}")
        == names
    )
