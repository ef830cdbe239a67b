import json
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fleetspark.operators.devices import DeviceValidationError
from fleetspark.operators.layers import build_heat_layer, build_marker_layer
from fleetspark.operators.readings import register_current_view
from fleetspark.plans import maps, views
from fleetspark.plans.fleet import device_constraint_violations, materialize_devices
from fleetspark.plans.inputs import PRODUCTION_MODEL, REPORT_TIME, Inputs
from fleetspark.schemas import COLLECTION_SCHEMA
from fleetspark.session import using_settings
from tests.support import (
    NOW,
    assert_rows,
    time_at,
    get_executed_plan,
    create_df,
    write_parquet_file,
    write_tables,
)

# Decision stump: above 200 volts, the failure probability equals the alert threshold.
# Null voltage is imputed as 100.
STUMP = [
    (1, PRODUCTION_MODEL, 1, False, "cathode_voltage", 200.0, 100.0, 2, 3, 0.5),
    (2, PRODUCTION_MODEL, 1, True, "", 0.0, 0.0, 2, 2, 0.125),
    (3, PRODUCTION_MODEL, 1, True, "", 0.0, 0.0, 3, 3, 0.8),
]


def device(key, machine, lon=1.0, **overrides):
    point = {"type": "Point", "coordinates": [lon, 2.0]}
    body = {
        "id_machine": machine,
        "country": "C",
        "state": "S",
        "city": "",
        "geometry": point,
    }
    return key, NOW, json.dumps(body | overrides)


def make_reading(key, seconds, machine, voltage):
    return (
        key,
        time_at(seconds),
        json.dumps({"id_machine": machine, "cathode_voltage": voltage}),
    )


@pytest.fixture
def fleet(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        forest_nodes=STUMP,
        devices=[
            device("1", "A", lon=10.0, city="😀" * 100),
            device("2", "twice"),
            device("3", "twice", state=None),
            device("4", "faulty", lon=20.0, city="x" * 101),
            device("5", "silent"),
        ],
        device_metrics=[
            make_reading("a1", -5, "A", 100),
            make_reading("a2", 3, "A", "250"),
            make_reading("a3", 3, "A", 250),
            make_reading("t", -10, "twice", 200),
            make_reading("f", -1, "faulty", "n/a"),
            make_reading("s", -10.000001, "silent", 250),
            make_reading("n", 0, None, 250),
        ],
    )


def expected_map(faulty_location):
    def make_green_marker(machine, location):
        return (
            machine,
            *location,
            f"Device {machine} (confidence:  87.5%)",
            "green",
            "1",
            "C9",
        )

    red = ("A", 10.0, 2.0, "Device A (confidence:  80.0%)", "red", "1", "C9")
    heat = ("A", 10.0, 2.0, "", "red", "heat", "C9")
    return [
        red,
        red,
        heat,
        heat,
        make_green_marker("twice", (None, None)),
        make_green_marker("faulty", faulty_location),
    ]


def test_schema_on_write_locates_only_valid_devices(spark, fleet):
    assert_rows(maps.failure_map_on_write(spark, fleet), expected_map((None, None)))
    assert spark.sql("SELECT * FROM device_metrics_view").count() == 4


def test_schema_on_read_locates_unique_devices_and_reports_duplicates(
    spark, fleet, store
):
    result = maps.failure_map_on_read(spark, fleet, target=store.root)
    assert_rows(result, expected_map((20.0, 2.0)))
    report = store.read("ambiguous_machines", "id_machine string, documents bigint")
    assert_rows(report, [("twice", 2)])


def test_strict_lookup_fails_only_for_duplicate_devices_with_current_readings(
    spark, fleet
):
    with pytest.raises(DeviceValidationError, match="several device documents"):
        maps.failure_map_on_read(spark, fleet, strict=True)
    result = maps.failure_map_on_read(
        spark, fleet, strict=True, lookback=timedelta(seconds=5)
    )
    assert result.count() == 5


def test_refresh_reuses_device_table(spark, fleet):
    materialize_devices(spark, fleet, name="prepared")
    result = maps.failure_map_on_write(
        spark, fleet, device_table="prepared", threshold=0.9
    )
    assert not any("devices.parquet" in path for path in result.inputFiles())
    assert [row.style for row in result.collect()] == ["green"] * 4


def test_unknown_model_raises_lookup_error(spark, fleet):
    with pytest.raises(LookupError, match="nonesuch"):
        maps.scored_devices(spark, fleet, model_name="nonesuch")


def test_invalid_devices_are_quarantined_with_reasons(spark, fleet, store):
    table = materialize_devices(spark, fleet, target=store.root)
    assert_rows(table.select("id_machine"), [("A",), ("silent",)])
    violations = [
        ("2", "id_machine", "duplicate"),
        ("3", "id_machine", "duplicate"),
        ("3", "state", "missing"),
        ("4", "city", "too_long"),
    ]
    quarantine = spark.read.parquet(store.latest_folder("device_quarantine"))
    assert_rows(quarantine.selectExpr("id", "inline(violations)"), violations)
    assert_rows(device_constraint_violations(spark, fleet), violations)


def test_failed_strict_load_preserves_existing_table(spark, fleet, store):
    materialize_devices(spark, fleet, name="kept", target=store.root)
    with pytest.raises(DeviceValidationError):
        materialize_devices(spark, fleet, name="kept", target=store.root, strict=True)
    assert store.last("device_table") == store.last("device_quarantine") == 0
    assert spark.table("kept").count() == 2


def test_view_lookback_is_relative_to_current_time_by_default(spark):
    now = datetime.now(UTC)
    rows = [("1", now, '{"id_machine":"new"}'), ("2", NOW, '{"id_machine":"old"}')]
    view = register_current_view(
        create_df(spark, COLLECTION_SCHEMA, rows), lookback=timedelta(hours=1)
    )
    assert [row.id_machine for row in view.collect()] == ["new"]


def test_heat_layer_has_only_alerts_and_marker_layer_has_all_devices(spark):
    schema = "id_machine string, lon double, lat double, failure_probability double"
    scored = create_df(
        spark,
        schema,
        [("a", 1.0, 2.0, 0.8), ("b", 3.0, 4.0, 0.7995), ("c", 5.0, 6.0, 0.0)],
    )
    assert_rows(build_heat_layer(scored), [("a", 1.0, 2.0, "", "red", "heat", "C9")])
    assert_rows(
        build_marker_layer(scored),
        [
            ("a", 1.0, 2.0, "Device a (confidence:  80.0%)", "red", "1", "C9"),
            ("b", 3.0, 4.0, "Device b (confidence:  80.0%)", "green", "1", "C9"),
            ("c", 5.0, 6.0, "Device c (confidence: 100.0%)", "green", "1", "C9"),
        ],
    )


def test_map_and_sql_jobs_do_not_modify_user_tables(spark, fleet, tiny_dir):
    original_rows = materialize_devices(spark, tiny_dir).collect()
    spark.range(3).createOrReplaceTempView("readings")
    for job in (maps.failure_map_on_write, views.named_subquery):
        assert_rows(job(spark, fleet), expected_map((None, None)))
    for statement in (
        "SELECT * FROM nonesuch",
        "SELECT nonesuch(struct(*)) FROM readings",
    ):
        with pytest.raises(AnalysisException, match="nonesuch"):
            views.named_subquery(spark, fleet, statement=statement)
    assert_rows(spark.table("devices_relational"), original_rows)
    assert spark.table("readings").count() == 3 and not spark.catalog.tableExists(
        "device_fields"
    )


def test_map_refresh_discovers_new_files_in_plain_parquet_table(spark, tmp_path):
    input_dir = write_tables(tmp_path, forest_nodes=STUMP, devices=[])
    dashboard = maps.FailureMap(
        Inputs(spark, input_dir), Inputs(spark, input_dir).device_table()
    )
    for count, machine in enumerate("AB", 1):
        rows = [make_reading(machine, 0, machine, 100)]
        write_parquet_file(
            f"{input_dir}/device_metrics.parquet/{machine}.parquet",
            COLLECTION_SCHEMA,
            rows,
        )
        assert len(dashboard.refresh(REPORT_TIME).collect()) == count


def test_bucketed_device_table_is_not_shuffled_when_broadcast_is_disabled(
    spark, data_dir
):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = maps.failure_map_on_write(spark, data_dir)
        plan = get_executed_plan(result)
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert_rows(result, maps.failure_map_on_write(spark, data_dir).collect())


def test_named_subquery_scores_once_and_reads_materialized_devices(spark, fleet):
    device_files = materialize_devices(spark, fleet).inputFiles()
    result = views.named_subquery(spark, fleet)
    plan = get_executed_plan(result)
    assert plan.count("ArrowEvalPython") == plan.count("ReusedExchange") == 1
    assert {
        path for path in result.inputFiles() if "device_metrics" not in path
    } == set(device_files)
    assert_rows(result, expected_map((None, None)))


def test_device_documents_are_not_read_when_device_table_exists(spark, fleet, tiny_dir):
    materialize_devices(spark, tiny_dir, name="elsewhere", target=fleet)
    for job in (maps.failure_map_on_write, views.named_subquery):
        input_files = job(spark, fleet).inputFiles()
        assert all(
            f"{fleet}/device_table/" in path or "device_metrics" in path
            for path in input_files
        )


def test_map_pushes_down_time_filter_and_scans_and_scores_once(spark, data_dir):
    plan = get_executed_plan(maps.failure_map_on_write(spark, data_dir))
    assert "GreaterThanOrEqual(created_on" in plan
    assert len(re.findall(r"FileScan parquet \S*json_document", plan)) == 1
    assert (
        plan.count("ArrowEvalPython")
        == plan.count("Generate inline(array(coalesce(")
        == 1
    )
    assert plan.rindex("Exchange hashpartitioning") < plan.index("json_document")


def test_geojson_matches_map_and_is_replaced_on_refresh(spark, fleet, store):
    for _ in range(2):
        rows = maps.failure_map_geojson(spark, fleet, target=store.root).collect()
    map_rows = []
    for row in rows:
        feature = json.loads(row.feature_text)
        props = feature["properties"]
        point = (
            None
            if row.lon is None
            else {"type": "Point", "coordinates": [row.lon, row.lat]}
        )
        assert (feature["type"], feature["geometry"]) == ("Feature", point)
        assert (props["id"], props["layer"], props["style"]) == (
            row.id,
            row.layer,
            row.style,
        )
        display_values = (
            props[name] for name in ("infotip", "style", "layer", "markersize")
        )
        map_rows.append((row.id, row.lon, row.lat, *display_values))
    assert sorted(map_rows) == sorted(expected_map((None, None)))
    (manifest,) = Path(store.root, "geojson").glob("[!.]*")
    published = {
        (layer, line)
        for layer, names in json.loads(manifest.read_text())["layers"].items()
        for name in names
        for line in (manifest.parent / name).read_text().splitlines()
        if f"/layer={layer}/" in name and "/version=1/" in name
    }
    assert published == {(row.layer, row.feature_text) for row in rows}


def test_hotspots_merge_transitive_and_diagonal_neighbours(spark, tmp_path):
    locations = {
        "d": (-0.1, 0.1),
        "c": (0.1, -0.1),
        "b": (0.6, -0.6),
        "e": (1.1, -0.1),
        "a": (2.1, 0),
    }
    locations["f"] = locations["d"]
    input_dir = write_tables(
        tmp_path,
        forest_nodes=STUMP,
        devices=[
            device(name, name, geometry={"type": "Point", "coordinates": location})
            for name, location in locations.items()
        ],
        device_metrics=[make_reading(name, 0, name, 250) for name in locations],
    )
    hotspots = maps.failure_hotspots(spark, input_dir).select(
        "id_machine", "hotspot", "hotspot_machines"
    )
    assert_rows(hotspots, [("a", "a", 1), *((name, "b", 5) for name in "bcdef")])
