from datetime import UTC, datetime, timedelta

import pytest

from fleetspark.cli import build_parser, get_commands, main
from fleetspark.plans.maps import (
    AFTER_FEED_TIME,
    failure_map_on_write,
    load_and_map,
    scored_devices,
)
from tests.support import assert_rows, read_rows, write_tables


def test_keyword_arguments_become_options():
    arguments = (
        "failure_map_on_read data --as-of 2021-09-01T00:05 --lookback 30 --strict"
    )
    options = build_parser().parse_args(arguments.split())
    assert options.as_of == datetime(2021, 9, 1, 0, 5, tzinfo=UTC)
    assert options.lookback == timedelta(seconds=30)
    assert (options.strict, options.threshold) == (True, 0.8)


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for name in get_commands():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_result_is_printed_or_saved(spark, tiny_dir, tmp_path, capsys):
    main(["top_states_json", tiny_dir, "--above", "0", "--count", "1"], spark)
    assert capsys.readouterr().out.count("machinesDeployed") == 1
    main(["latest_total", tiny_dir, "--save", str(tmp_path / "out")], spark)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_run_sql_can_query_views_and_call_models(spark, tiny_dir, tmp_path):
    statement = "SELECT id_machine, int(failure_forest(struct(*)) > 0.5) FROM device_metrics_view"
    main(
        [
            "run_sql",
            tiny_dir,
            "--statement",
            statement,
            "--save",
            str(tmp_path / "out"),
        ],
        spark,
    )
    expected = scored_devices(spark, tiny_dir).select("id", "prediction").collect()
    assert_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_migrated_folder_supports_ingestion_and_failure_map(spark, tiny_dir, tmp_path):
    folder = write_tables(tmp_path, forest_nodes=read_rows(tiny_dir, "forest_nodes"))
    main(["migrate_collections", tiny_dir, "--target", folder], spark)
    main(["ingest_metrics", tiny_dir, "--target", f"{folder}/device_metrics"], spark)
    map_df = failure_map_on_write(spark, folder, as_of=AFTER_FEED_TIME)
    # The migration rejects a few devices, so locations may differ.
    expected = load_and_map(spark, tiny_dir).drop("lon", "lat").collect()
    assert_rows(map_df.drop("lon", "lat"), expected)
    assert map_df.dropna().count() > 0
