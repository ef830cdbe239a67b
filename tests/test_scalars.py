from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from fleetspark.functions import clock, markers
from tests.support import create_df


def assert_scalar_results(spark, data_type, function, expected):
    df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(df.select("x", function(col("x"))).collect()) == expected


def test_parse_day_accepts_month_abbreviations_and_returns_null_for_invalid_dates(
    spark,
):
    valid_dates = {"07-MAR-2019": date(2019, 3, 7), "29-feb-2020": date(2020, 2, 29)}
    invalid_dates = [
        "29-FEB-2021",
        "7-MAR-2019",
        "07-MAR-2019 ",
        "07-MAR-2019\n",
        "07-XYZ-2019",
        "",
        None,
    ]
    assert_scalar_results(
        spark, "string", clock.parse_day, valid_dates | dict.fromkeys(invalid_dates)
    )


def test_interval_start_floors_timestamps_including_before_epoch(spark):
    expected = {
        datetime(2021, 9, 1, 0, 0, 10): datetime(2021, 9, 1, 0, 0, 10),
        datetime(2021, 9, 1, 0, 0, 9, 999999): datetime(2021, 9, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5): datetime(1969, 12, 31, 23, 59, 50),
    }
    assert_scalar_results(
        spark, "timestamp", lambda ts: clock.interval_start(ts, clock.TICK), expected
    )


def test_as_of_timestamp_requires_time_zone(spark):
    with pytest.raises(ValueError, match="time zone"):
        clock.as_of_timestamp(datetime(2021, 9, 1))


def test_probability_of_one_half_predicts_no_failure(spark):
    assert_scalar_results(
        spark, "double", markers.predicted_class, {0.1: 0, 0.5: 0, 0.51: 1}
    )
    assert_scalar_results(
        spark, "double", markers.confidence, {0.1: 0.9, 0.5: 0.5, 0.75: 0.75}
    )


def test_red_marker_threshold_is_inclusive(spark):
    expected = {0.0: "green", 0.799: "green", 0.8: "red", None: "red"}
    assert_scalar_results(spark, "double", markers.marker_style, expected)


def test_format_percent_pads_and_rounds_half_up(spark):
    expected = {0.8123: "  81.2", 1.0: " 100.0", 0.5125: "  51.3", 1 - 0.0375: "  96.3"}
    assert_scalar_results(spark, "double", markers.format_percent, expected)


def test_format_tooltip_handles_null_confidence(spark):
    expected = {
        0.875: "Device M1 (confidence:  87.5%)",
        None: "Device M1 (confidence:%)",
    }
    assert_scalar_results(
        spark,
        "double",
        lambda confidence: markers.format_tooltip(lit("M1"), confidence),
        expected,
    )
