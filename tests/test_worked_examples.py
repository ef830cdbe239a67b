"""Test jobs on small tables against hand-computed results."""

import json
import math
import random

import pytest

from fleetspark.operators.nearest import find_nearest_machines
from fleetspark.plans import (
    availability,
    fleet,
    ingest,
    learning,
    maps,
    scoring,
    sensors,
)
from fleetspark.schemas import LOG_SCHEMA, SENSORS, VIEW_NAMES, VOLTAGE
from fleetspark.session import using_settings
from tests.support import assert_rows, time_at, create_df, write_tables
from tests.test_maps import STUMP, device, make_reading

# The decision stump scores readings above 200 volts as 0.8 (red) and all others as 0.125 (green).
RED, GREEN = 250, 100
RPM = "mill_rpm"
RANGES = [
    (name, VIEW_NAMES[name], 100.0, 200.0, name in (VOLTAGE, RPM)) for name in SENSORS
]
DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, options=None, **tables):
        folder = write_tables(
            tmp_path, forest_nodes=STUMP, sensor_ranges=RANGES, **tables
        )
        return job(spark, folder, **options or {})

    return run_job


def history(*values, machine="A"):
    """Build device_metrics rows from (seconds, volts) pairs."""
    return [
        make_reading(f"{machine}{n}", t, machine, volts)
        for n, (t, volts) in enumerate(values)
    ]


def make_feed_row(number, seconds, volts=None, machine="A", **extra_fields):
    timestamps = {"received_at": time_at(seconds), "sampleperiod": time_at(seconds)}
    return {
        "reading_no": number,
        "id_machine": machine,
        VOLTAGE: volts,
        **timestamps,
        **extra_fields,
    }


def cases(*values):
    """Build failure_cases rows from (volts, label) pairs."""
    return [
        {"case_id": n, VOLTAGE: v, "failure": label}
        for n, (v, label) in enumerate(values)
    ]


def test_replay_includes_boundary_reading_in_both_snapshots(run):
    rows = history((0, RED)) + history((1, RED), (9, GREEN), (9, GREEN), machine="B")
    result_df = run(scoring.failure_map_replay, device_metrics=rows)
    assert_rows(result_df, [(time_at(0), 1, 1, 1, 1), (time_at(10), 2, 3, 1, 1)])


def test_alert_episode_is_cleared_by_green_reading(run):
    rows = history((0, GREEN), (10, RED), (500, RED), (510, GREEN), (520, RED))
    result_df = run(scoring.failure_alert_episodes, device_metrics=rows)
    assert_rows(
        result_df.select(
            "first_id", "started_at", "ended_at", "readings", "cleared_at"
        ),
        [
            ("A1", time_at(10), time_at(500), 2, time_at(510)),
            ("A4", time_at(520), time_at(520), 1, None),
        ],
    )


def test_sensor_change_baseline_is_at_least_one_minute_before_alert(run):
    rows = history((-30, 110), (0, 120), (1, 130), (60, RED), (70, RED))
    assert_rows(
        run(scoring.sensor_change_before_alerts, device_metrics=rows),
        [
            ("A3", VOLTAGE, "A", "A1", 120.0, 250.0, 130.0),
            ("A3", RPM, "A", "A1", None, None, None),
        ],
    )


def test_drifts_sharing_only_an_endpoint_do_not_overlap(run):
    volts = [1, 2, 3, 4, 4, 5, 6, 7]
    speeds = [9, 9, 9, 9, 8, 7, 6, 6]
    rows = [
        make_feed_row(n, 10 * n, v, **{RPM: rpm})
        for n, (v, rpm) in enumerate(zip(volts, speeds))
    ]
    result_df = run(sensors.concurrent_drifts, sensor_feed=rows)
    assert_rows(result_df, [("A", VOLTAGE, 4, RPM, 3, time_at(40), time_at(60))])


def test_spike_baseline_spans_arrow_batches(spark, run):
    rows = [make_feed_row(n, n, 900 if n % 100 == 99 else 150) for n in range(400)]
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        spikes_df = run(sensors.sensor_spikes, sensor_feed=rows).select(
            "reading_no", "baseline"
        )
        assert_rows(spikes_df, [(n, 150.0) for n in (99, 199, 299, 399)])


def test_feature_drift_equals_ks_statistic(run):
    # At 2 volts, the empirical CDF is 3/4 for the labeled cases and 0 for the live readings.
    labeled_cases = cases((1, 0), (2, 1), (2, 0), (7, 0), (99, -1))
    result_df = run(
        scoring.feature_shift,
        failure_cases=labeled_cases,
        device_metrics=history((0, 3), (1, 7)),
    )
    assert_rows(result_df.where("live_values > 0"), [(VOLTAGE, 4, 2, 3.0, 5.0, 0.75)])


def test_model_evaluation_counts_auc_ties_as_half(run):
    labeled_cases = cases(
        (RED, 1), (RED, 1), (RED, 0), (GREEN, 1), (GREEN, 0), (math.nan, 0), (RED, -1)
    )
    brier = (2 * 0.2**2 + 0.8**2 + 0.875**2 + 2 * 0.125**2) / 6
    # Of the nine positive-negative pairs, four are ranked correctly and four are tied.
    expected = ("failure_forest", 2, 1, 1, 2, brier, 6 / 9)
    assert_rows(
        run(scoring.stored_model_evaluation, failure_cases=labeled_cases), [expected]
    )


def test_arrival_lags(run):
    def make_lagged_reading(key, lag):
        return (
            key,
            time_at(30),
            json.dumps({"sampleperiod": f"{time_at(30 - lag).isoformat()}Z"}),
        )

    rows = [
        *(make_lagged_reading(str(lag), lag) for lag in (-1, 2, 10, 11)),
        ("undated", time_at(30), "{}"),
    ]
    result_df = run(availability.arrival_lag_by_minute, device_metrics=rows)
    assert_rows(
        result_df, [(time_at(0), 5, 1, 1, 1, 2_000_000, 11_000_000, 11_000_000)]
    )


def test_sensor_range_includes_lower_bound_and_excludes_upper_bound(run):
    rows = history((0, 99.9), (0, 100), (0, 199.9), (0, "200"), (0, 260), (0, "junk"))
    result_df = run(sensors.out_of_range_values, device_metrics=rows).select(
        "id", "side", "at_cutoff"
    )
    assert_rows(
        result_df, [("A0", "low", False), ("A3", "high", False), ("A4", "high", True)]
    )


def test_top_states_require_over_fifty_machines_and_break_ties_by_name(run):
    machine_counts = {"d": 51, "c": 51, "B": 51, 'the "big" one': 60, "A": 50}
    rows = [
        device(f"{s}{n}", f"{s}{n}", state=s)
        for s, count in machine_counts.items()
        for n in range(count)
    ]
    actual = [
        row[-2:] for row in run(fleet.top_state_documents, devices=rows).collect()
    ]
    expected = [
        {"state": s, "machinesDeployed": machine_counts[s]}
        for s in ('the "big" one', "B", "c")
    ]
    assert [tuple(map(json.loads, json_strings)) for json_strings in actual] == [
        (doc, [doc]) for doc in expected
    ]


def test_writes_valid_log_rows_and_reports_violations(run, store):
    valid_row = ("valid", None, " ", 0, math.inf, 0.0)
    rows = [valid_row, ("faulty", time_at(0), "", None, 1.0, 1.0)]
    result_df = run(
        ingest.statistics_required_fields, {"target": store.root}, load_statistics=rows
    )
    assert sorted(row[:2] for row in result_df.collect()) == [
        ("faulty", "origin"),
        ("faulty", "total"),
    ]
    assert_rows(store.read("accepted_log", LOG_SCHEMA), [valid_row])


def test_backtest_classifies_each_outcome(run):
    volts_by_machine = {
        "warned": [RED, GREEN, RED, RED, 260, GREEN, RED],
        "missed": [RED, GREEN, 300],
        "unobserved": [260, RED],
        "unconfirmed": [RED, math.inf],
        "quiet": [GREEN],
    }
    rows = [
        make_feed_row(100 * machine_index + n, 10 * n, volts, machine)
        for machine_index, (machine, values) in enumerate(volts_by_machine.items())
        for n, volts in enumerate(values)
    ]
    assert_rows(
        run(scoring.cutoff_alert_backtest, sensor_feed=rows),
        [
            ("warned", 2, time_at(40), "warned", 20_000_000),
            ("missed", 1, time_at(20), "missed", None),
            ("unobserved", 0, time_at(0), "unobserved", None),
            ("unconfirmed", 1, None, "unconfirmed", None),
            ("quiet", 0, None, "quiet", None),
        ],
    )


def test_survival_curve_includes_censored_intervals_in_risk_set(run):
    inspections = [
        ("A", 0, 1),
        ("A", 1, 0),
        ("A", 2, 0),
        ("A", 3.9, 1),
        ("A", 3.9, 0),
        ("A", 5, 0),
    ]
    inspections += [
        ("B", 0, 0),
        ("B", 2, 0),
        ("C", 0, 0),
        ("C", 7, 1),
        ("C", 8, 1),
        (None, 0, 0),
    ]
    rows = [
        {
            "case_id": n,
            "id_machine": machine,
            "observed_at": time_at(day * DAY),
            "failure": label,
        }
        for n, (machine, day, label) in enumerate(inspections)
    ]
    assert_rows(
        run(learning.time_to_failure_curve, failure_cases=rows),
        [(0, 4, 0, 1, 1.0), (2, 3, 1, 1, 2 / 3), (7, 1, 1, 0, 0.0)],
    )


def test_forward_fills_up_to_five_ticks_without_backfilling(run):
    rows = [
        make_feed_row(2, 1, 2.0),
        make_feed_row(1, 1, 1.0),
        make_feed_row(3, 5),
        make_feed_row(4, 20, **{RPM: 7.0}),
        make_feed_row(5, 100, 3.0),
    ]
    result_df = run(sensors.readings_on_tick_grid, sensor_feed=rows)
    assert_rows(
        result_df.select("tick_start", "readings", "carried", VOLTAGE, RPM),
        [
            (time_at(0), 3, 0, 2.0, None),
            (time_at(10), 0, 1, 2.0, None),
            (time_at(20), 1, 1, 2.0, 7.0),
            *((time_at(t), 0, 2, 2.0, 7.0) for t in (30, 40, 50)),
            *((time_at(t), 0, 1, None, 7.0) for t in (60, 70)),
            (time_at(100), 1, 0, 3.0, None),
        ],
    )


def test_nearest_standby_crosses_antimeridian_and_breaks_ties_by_id(run):
    locations = {
        "red": (179.5, 0),
        "b": (178.5, 0),
        "a": (-179.5, 0),
        "off the globe": (180.1, 0),
    }
    result_df = run(
        maps.nearest_standby_machine,
        devices=[
            device(m, m, geometry={"type": "Point", "coordinates": p})
            for m, p in locations.items()
        ],
        device_metrics=[
            make_reading(m, 0, m, RED if m == "red" else GREEN) for m in locations
        ],
    )
    assert_rows(result_df, [("red", "a", 6371 * math.pi / 180)])


def test_nearest_machine_matches_brute_force(spark):
    uniform = random.Random(3).uniform
    locations = [(uniform(-180, 180), uniform(-90, 90)) for _ in range(300)]
    locations += [(8 + uniform(0, 0.01), 50 + uniform(0, 0.01)) for _ in range(300)]
    machines = [(f"M{n:03d}", *location) for n, location in enumerate(locations)]
    queries = machines[::3]
    candidates = machines[1::3] + machines[2::3]

    def haversine_km(origin, destination):
        (x, y), (u, v) = (
            map(math.radians, machine[1:]) for machine in (origin, destination)
        )
        haversine = (
            math.sin((y - v) / 2) ** 2
            + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
        )
        return 2 * 6371 * math.asin(math.sqrt(haversine))

    input_dfs = (
        create_df(spark, "id_machine string, lon double, lat double", r)
        for r in (queries, candidates)
    )
    expected = [
        (q[0], *min((haversine_km(q, c), c[0]) for c in candidates)[::-1])
        for q in queries
    ]
    assert_rows(find_nearest_machines(*input_dfs, cube_size=8), expected)
