from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, format_string, timestamp_seconds

from fleetspark.operators.availability import estimate_active_machines
from fleetspark.plans.availability import approx_active_machines
from fleetspark.plans.sensors import approx_sensor_quantiles
from fleetspark.schemas import BODY, COLLECTION_SCHEMA
from tests.support import assert_rows, time_at, create_df, run_query


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_machine_estimates_are_within_tolerance(spark, data_dir):
    machines_per_minute = run_query(
        data_dir,
        "SELECT date_trunc('minute', created_on), list(id_machine) FROM readings"
        " GROUP BY 1 ORDER BY 1",
    )
    rows = sorted(approx_active_machines(spark, data_dir).collect())
    seen_machines = set()
    for row, (minute, machines) in zip(rows, machines_per_minute, strict=True):
        active_machines = set(machines) - {None}
        seen_machines |= active_machines
        assert (row.minute_start, row.readings) == (minute, len(machines))
        assert is_close(row.machines, len(active_machines)) and is_close(
            row.machines_so_far, len(seen_machines)
        )


def test_counts_empty_machine_id_but_not_null(spark):
    rows = [
        ("1", time_at(0), "{}"),
        *((str(n), time_at(86400), '{"id_machine":""}') for n in (2, 3)),
    ]
    result = estimate_active_machines(create_df(spark, COLLECTION_SCHEMA, rows))
    assert_rows(result, [(time_at(0), 1, 0, 0), (time_at(86400), 2, 1, 1)])


def test_estimates_large_fleet_over_multiple_days(spark):
    documents = spark.range(150_000).select(
        timestamp_seconds(col("id") % 3 * 86400).alias("created_on"),
        format_string('{"id_machine":"M%d"}', "id").alias(BODY),
    )
    for day, row in enumerate(
        sorted(estimate_active_machines(documents).collect()), start=1
    ):
        assert is_close(row.machines, 50_000) and is_close(
            row.machines_so_far, day * 50_000
        )


def test_quantiles_are_within_half_a_percentage_point(spark, data_dir):
    groups = run_query(
        data_dir,
        "SELECT country, sensor, list(value ORDER BY value)"
        " FROM reading_values LEFT JOIN valid_devices USING (id_machine) GROUP BY ALL",
    )
    values_by_group = {(country, sensor): values for country, sensor, values in groups}
    rows = approx_sensor_quantiles(spark, data_dir).collect()
    assert len(rows) == len({row[:3] for row in rows}) == 3 * len(values_by_group)
    for row in rows:
        values = values_by_group[row.country, row.sensor]
        assert row.value_count == len(values)
        assert 100 * bisect_left(values, row.estimate) <= (row.pct + 0.5) * len(values)
        assert 100 * bisect_right(values, row.estimate) >= (row.pct - 0.5) * len(values)
