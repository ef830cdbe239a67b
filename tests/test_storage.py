import json
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetspark.operators import layout
from fleetspark.operators.quality import find_duplicate_readings
from fleetspark.operators.readings import filter_recent
from fleetspark.plans import maps, storage
from fleetspark.plans.ingest import ingest_metrics
from fleetspark.plans.inputs import AFTER_FEED_TIME, REPORT_TIME
from fleetspark.plans.scoring import score_history
from fleetspark.schemas import COLLECTION_SCHEMA, MINUTE, PARTITIONED_COLLECTION_SCHEMA
from fleetspark.sources.catalog import replace_table
from fleetspark.sources.collection import Collection
from fleetspark.sources.store import Store
from fleetspark.sources.tables import read_table
from tests.support import (
    assert_rows,
    time_at,
    get_executed_plan,
    create_df,
    read_rows,
    write_tables,
)


def test_partitions_by_minute_with_single_partition_before_floor(
    spark, tmp_path, store
):
    timestamps = [
        datetime(2020, 1, 1),
        time_at(-600.000001),
        time_at(-600),
        time_at(-540.000001),
        time_at(-540),
    ]
    folder = write_tables(
        tmp_path, device_metrics=[(str(t), t, "é") for t in timestamps]
    )
    for _ in range(2):
        result_df = storage.partition_by_minute(spark, folder, target=store.root)
    assert_rows(
        result_df.select("partition_end", "readings", "body_bytes"),
        [(time_at(-600), 2, 4), (time_at(-540), 2, 4), (time_at(-480), 1, 2)],
    )
    assert Collection(store).read().count() == 5


def test_rejects_invalid_floor_date_format(spark, tiny_dir):
    with pytest.raises(Exception, match="is not a day"):
        storage.partition_by_minute(spark, tiny_dir, floor="2021-09-01")


def test_writes_one_file_per_minute_partition(spark, store):
    df = create_df(
        spark,
        COLLECTION_SCHEMA,
        [(str(n), time_at(n % 60 * 60), "{}") for n in range(1200)],
    )
    written_df = store.replace(
        "t", layout.arrange_by_minute(df.repartition(8)), [MINUTE]
    )
    assert len(written_df.inputFiles()) == 60


def test_clustered_files_are_sorted_by_recency(spark, data_dir, store):
    storage.cluster_by_recency(spark, data_dir, target=store.root)
    files = list(Path(Collection(store).arrivals).rglob("*.parquet"))
    assert files
    for path in files:
        sort_keys = [
            (-row["created_on"].timestamp(), machine is None, machine or "", row["id"])
            for row in pq.ParquetFile(path).read().to_pylist()
            for machine in [row["id_machine"]]
        ]
        assert sort_keys == sorted(sort_keys)


def test_recent_readings_prunes_older_partitions(spark, tiny_dir, tmp_path):
    table_path = tmp_path / "device_metrics.parquet"
    df = layout.with_minute_partition(read_table(spark, tiny_dir, "device_metrics"))
    df.write.partitionBy(MINUTE).parquet(str(table_path))
    for partition in sorted(table_path.glob(f"{MINUTE}=*"))[:-2]:
        # Add a deliberately corrupt file so that any job reading it fails.
        (partition / "damaged.parquet").write_text("not Parquet")
    expected = storage.recent_readings(spark, tiny_dir).collect()
    assert expected
    assert_rows(storage.recent_readings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "job", [storage.partition_by_minute, storage.cluster_by_recency]
)
def test_layout_change_preserves_ingest_view_and_map_results(
    spark, tiny_dir, tmp_path, job
):
    tables = {
        name: read_rows(tiny_dir, name)
        for name in ("devices", "forest_nodes", "sensor_feed")
    }
    folder = write_tables(tmp_path, **tables)
    store = Store(spark, f"{folder}/device_metrics")

    def run_jobs():
        ingested_df = ingest_metrics(spark, folder, target=store.root)
        recent_df = storage.recent_readings(spark, folder, as_of=AFTER_FEED_TIME)
        return (
            ingested_df,
            recent_df,
            maps.failure_map_on_write(spark, folder, as_of=AFTER_FEED_TIME),
        )

    before = [result_df.collect() for result_df in run_jobs()]
    job(spark, folder, target=store.root)
    after = run_jobs()
    for result_df, expected in zip(after, before):
        assert expected
        assert_rows(result_df, expected)
    assert all("/layouts/batch=0/" in path for path in after[1].inputFiles())
    plan = get_executed_plan(after[1])
    assert (
        re.search(rf"PartitionFilters: \[[^]]*{MINUTE}", plan)
        and "json_document" not in plan
    )


def test_archive_expired_resumes_after_interruption_before_partition_drop(
    spark, tiny_dir, store
):
    source_df = read_table(spark, tiny_dir, "device_metrics")
    store.replace("live", layout.arrange_by_minute(source_df), [MINUTE])
    folder = store.latest_folder("live")
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }
    for minutes in (7, 5, 5):
        # Re-registering the table restores dropped partitions, simulating a drop that never ran.
        replace_table(spark, "live", folder, PARTITIONED_COLLECTION_SCHEMA, MINUTE)
        layout.archive_expired("live", store, timedelta(minutes=minutes), REPORT_TIME)
    assert (
        layout.archive_expired("live", store, timedelta(minutes=5), REPORT_TIME) == []
    )
    live_df = spark.table("live").drop(MINUTE)
    assert min(row.created_on for row in live_df.collect()) >= time_at(-300)
    assert_rows(
        store.read("archive", COLLECTION_SCHEMA).union(live_df), source_df.collect()
    )
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }


def test_validation_splits_all_input_into_clean_and_quarantined(spark, tiny_dir, store):
    violations_df = storage.validate_metrics(spark, tiny_dir, target=store.root)
    written_df = store.read("validated", f"{COLLECTION_SCHEMA}, outcome string")
    assert_rows(
        written_df.drop("outcome"),
        read_table(spark, tiny_dir, "device_metrics").collect(),
    )
    quarantined_df = written_df.where("outcome = 'quarantined'").select("id")
    assert_rows(quarantined_df, violations_df.select("id").distinct().collect())


def test_deduplication_compares_parsed_values(spark, tmp_path, store):
    def make_body(timestamp="2021-09-01T00:10:00Z", machine="M", **sensors):
        return json.dumps({"id_machine": machine, "sampleperiod": timestamp, **sensors})

    rows = [
        ("c", time_at(0), make_body(iron_fe=0.0, mill_rpm=1500)),
        (
            "b",
            time_at(0),
            make_body("2021-09-01T02:10:00+02:00", mill_rpm="1.5e3", iron_fe=-0.0),
        ),
        (
            "a",
            time_at(1),
            make_body(iron_fe=0, mill_rpm=1500, silicon_si="junk", extra=1),
        ),
        ("moved", time_at(2), make_body(mill_rpm=0, cathode_voltage=1500)),
        *((f"anonymous {n}", time_at(3), make_body(machine=None)) for n in range(2)),
        *((f"undated {n}", time_at(3), make_body(timestamp=None)) for n in range(2)),
    ]
    folder = write_tables(tmp_path, device_metrics=rows)
    duplicates_df = storage.deduplicate_metrics(spark, folder, target=store.root)
    assert_rows(
        duplicates_df, [("a", "M", time_at(0), "b"), ("c", "M", time_at(0), "b")]
    )
    deduplicated_df = (
        Collection(store).read().select("id", "created_on", "json_document")
    )
    assert_rows(deduplicated_df, [row for row in rows if row[0] not in "ac"])
    assert find_duplicate_readings(deduplicated_df).count() == 0


def test_rescoring_overwrites_scores(spark, tiny_dir, store):
    for _ in range(2):
        scores_df = score_history(spark, tiny_dir, target=store.root)
    assert store.read("scores", scores_df.schema).count() == scores_df.count() > 0
    assert all(f"{MINUTE}=" in path for path in scores_df.inputFiles())
