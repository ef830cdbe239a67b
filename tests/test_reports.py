"""Test the fleet, log, availability, risk and sensor reports against hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from fleetspark.plans import availability, fleet, ingest, maps, scoring, sensors
from fleetspark.plans.inputs import REPORT_TIME
from fleetspark.schemas import VOLTAGE
from tests.support import NOW, assert_rows, time_at, write_tables
from tests.test_maps import STUMP, device
from tests.test_worked_examples import GREEN, RANGES, RED, RPM, make_feed_row, history

MIB = 1024 * 1024

# The malformed JSON body is synthetic test data.
TABLES = {
    "devices": [
        device(
            "1",
            "A",
            -0.5,
            _id="1",
            installed="07-MAR-2019",
            serviced="2021-08-17T00:00:00Z",
        ),
        device("2", "B", 0.1, _id="2 ", installed="31-mar-2019", city="Y"),
        device("3", "quiet", state="s", installed="01-JAN-2020"),
        device("4", "never", state=None, installed="30-FEB-2020"),
        ("5", NOW, '{"_id":"5"'),
    ],
    "device_metrics": [
        *history((-45, GREEN), (-41, RED), (-5, GREEN), (-5, RED)),
        *history((-10, 50), (-8, None), machine="B"),
        *history((-20, GREEN), machine="quiet"),
        *history((-20, GREEN), machine="a"),
    ],
    "load_statistics": [
        ("1", time_at(0), "x", 10, 1.0, 2.0),
        ("2", time_at(19), "x", 10, 3.0, math.inf),
        ("3", time_at(30), "x", 4, math.nan, 4.0),
        ("4", time_at(60), "y", 1, 5.0, 5.0),
        ("5", time_at(40), "x", None, 9.0, 9.0),
    ],
    "sensor_feed": [
        *(make_feed_row(n, 30 * n, 200.0 + 5 * n, **{RPM: 9.0 - n}) for n in range(3)),
        *[make_feed_row(3, 0, machine="B")] * 300,
        make_feed_row(4, 0, machine="rare"),
    ],
}

EXPECTED = {
    fleet.id_consistency: [
        ("1", "1", True),
        ("2", "2 ", False),
        *((key, None, False) for key in "345"),
    ],
    fleet.fleet_roster: list(zip("12345", ["A", "B", "quiet", "never", None], [5] * 5)),
    fleet.machines_sorted_by_state: [
        ("1", "A", "S", 1),
        ("2", "B", "S", 2),
        ("3", "quiet", "s", 3),
        ("4", "never", None, 4),
        ("5", None, None, 5),
    ],
    fleet.machines_per_state: [
        (1, "S", 2, False),
        (2, None, 2, False),
        (3, "s", 1, False),
    ],
    fleet.fleet_growth_by_month: [
        (date(2019, 3, 1), 2, 2),
        (date(2020, 1, 1), 1, 3),
        (None, 2, None),
    ],
    ingest.statistics_log_audit: [
        ("2", "stalled", "x", time_at(19), time_at(0), 0),
        ("3", "pause", "x", time_at(30), time_at(19), -6),
        ("3", "fell", "x", time_at(30), time_at(19), -6),
    ],
    ingest.throughput_by_minute: [
        ("x", time_at(0), 3, 2.0, 3.0, 3.0, 4),
        ("y", time_at(60), 1, 5.0, 5.0, 5.0, 1),
    ],
    availability.machine_last_seen: [("A", time_at(-5), 2), ("B", time_at(-8), 2)],
    availability.silent_machines: [
        ("quiet", time_at(-20), 20_000_000),
        ("never", None, None),
    ],
    availability.unregistered_machines: [("a", 1, time_at(-20), time_at(-20))],
    availability.reporting_gaps: [("A", time_at(-40), time_at(-10), 3)],
    maps.failure_risk_by_region: [
        ("city", "C", "S", "", 1, 1, 1, 1.0),
        ("city", "C", "S", "Y", 1, 1, 0, 0.0),
        ("city", "C", "s", "", 1, 0, 0, None),
        ("state", "C", "S", None, 2, 2, 1, 0.5),
        ("state", "C", "s", None, 1, 0, 0, None),
        ("country", "C", None, None, 3, 2, 1, 0.5),
        ("fleet", None, None, None, 3, 2, 1, 0.5),
    ],
    maps.failure_risk_by_service_age: [(2, 1, 1, 0.8), (None, 1, 0, 0.125)],
    maps.top_risk_machines: [("A", "C", "S", "", 0.8, 1)],
    maps.failure_heat_grid: [
        *((0, -1, 0, 2, 1, 0.4625), (1, -1, 2, 2, 1, 0.4625), (2, -2, 8, 2, 1, 0.4625)),
        *((0, 0, 0, 1, 0, 0.125), (1, 0, 2, 1, 0, 0.125), (2, 0, 8, 1, 0, 0.125)),
    ],
    scoring.model_input_coverage: [("failure_forest", VOLTAGE, 1, 8, 1)],
    sensors.range_breaches_by_state: [
        ("C", "S", VOLTAGE, 5, 1, 2, 0.6, 2),
        ("C", "s", VOLTAGE, 1, 0, 0, 0.0, 0),
        (None, None, VOLTAGE, 1, 0, 0, 0.0, 0),
    ],
    sensors.sensor_minute_rollup: [
        ("A", time_at(0), VOLTAGE, 2, 200.0, 205.0, 202.5, 205.0),
        ("A", time_at(0), RPM, 2, 8.0, 9.0, 8.5, 8.0),
        ("A", time_at(60), VOLTAGE, 1, 210.0, 210.0, 210.0, 210.0),
        ("A", time_at(60), RPM, 1, 7.0, 7.0, 7.0, 7.0),
    ],
    sensors.voltage_cutoff_forecast: [("A", 3, 10.0, 210.0, 5.0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    reference_tables = {"forest_nodes": STUMP, "sensor_ranges": RANGES}
    return write_tables(
        tmp_path_factory.mktemp("reports"), **TABLES, **reference_tables
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_returns_expected_rows(spark, folder, job):
    assert_rows(job(spark, folder), EXPECTED[job])


def test_chatty_machine_counts_include_duplicate_deliveries(spark, folder):
    result_df = availability.approx_chatty_machines(spark, folder)
    assert_rows(result_df.where("id_machine <> 'A'"), [("B", 300, 304)])


def test_correlation_is_null_unless_sensors_covary(spark, folder):
    correlations_df = sensors.sensor_correlations(spark, folder)
    assert correlations_df.count() == 66
    assert_rows(
        correlations_df.where("readings > 0 OR correlation IS NOT NULL"),
        [(VOLTAGE, RPM, 3, -1.0)],
    )


def test_batch_throughput_is_null_for_zero_duration(spark, tmp_path):
    rows = [("a", time_at(1), "é"), ("b", time_at(5), "{}"), ("c", time_at(30), "")]
    assert_rows(
        ingest.batch_throughput(spark, write_tables(tmp_path, device_metrics=rows)),
        [
            (time_at(0), 2, 4, 4_000_000, 0.5, 1 / MIB, 2),
            (time_at(30), 1, 0, 0, None, None, 3),
        ],
    )


def test_status_lasts_until_next_reading_and_is_clipped_to_report_period(spark, folder):
    start = REPORT_TIME - timedelta(seconds=44)
    # A is green from -45s and red from -41s and -5s. B is green from -10s and again from -8s.
    machine_stats = [
        ("A", 3, 15, 1),
        ("B", 10, 0, 0),
        ("quiet", 10, 0, 0),
        ("a", 10, 0, 0),
    ]
    expected = [
        (
            machine,
            green_secs * 10**6,
            red_secs * 10**6,
            (44 - green_secs - red_secs) * 10**6,
            onsets,
            green_secs / 44,
        )
        for machine, green_secs, red_secs, onsets in [
            *machine_stats,
            ("never", 0, 0, 0),
        ]
    ]
    report_df = scoring.machine_reliability_report(spark, folder, start=start)
    assert_rows(report_df, [(*row, 3.0 if row[4] else None) for row in expected])
