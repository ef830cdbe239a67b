"""Check that jobs match their reference SQL on edge-case and empty tables."""

import json
import math
import random
from datetime import UTC
from inspect import signature

import pytest

from fleetspark.cli import get_jobs
from fleetspark.plans.sql import load_statements
from fleetspark.schemas import FEATURES, INPUT_TABLES, SENSORS
from tests.support import assert_matches_statement, time_at, read_rows, write_tables

STATEMENTS = load_statements()
STATEMENTS_REQUIRING_CASES = {
    "train_failure_model",
    "tune_failure_model",
    "auto_select_failure_model",
    "sensor_importance",
    "failure_map_trained_model",
    "promote_failure_model",
}

# One hot key accounts for half of all rows. The other IDs differ in case, padding or Unicode form.
MACHINES = ["hot"] * 9 + ["a", "A", "a ", "", "é", "é", "😀", "￮", None]


class EdgeCaseTableGenerator:
    """Generate synthetic rows with ties, nulls, duplicates and boundary values."""

    def __init__(self, ranges):
        self.pick = random.Random(11).choice
        self.bounds = {
            row["sensor"]: (row["low_value"], row["high_value"]) for row in ranges
        }

    def time(self, start, stop):
        return time_at(
            self.pick(range(start, stop, 5)) + self.pick([0, 0, 0, 1e-6, -1e-6])
        )

    def sensors(self, edge_values):
        def sample_value(low, high):
            typical = low + self.pick(range(40))
            return self.pick(
                [low, high, 3 * high, 260.0, typical, self.pick(edge_values)]
            )

        values = {name: sample_value(*self.bounds[name]) for name in SENSORS}
        return values | {"casting_rate": 0.1, "silicon_si": None}

    def text(self, document):
        serialized = json.dumps(
            document, indent=self.pick([None, 1]), ensure_ascii=self.pick([0, 1])
        )
        return self.pick(
            [serialized] * 20 + [serialized[:-1], serialized + "x", f"[{serialized}]"]
        )

    def device(self, key, machine):
        position = [self.pick([-0.5, -0.25, 0, 0.5, 4]), self.pick([-4, 0, 0.25])]
        return {
            "_id": key,
            "id_machine": machine,
            "country": self.pick(["X", "x"]),
            "state": self.pick(['Ö "1"', "😀", "😀", None]),
            "city": self.pick(["", "c" * 100] * 5 + ["c" * 101]),
            "geometry": {"type": "Point", "coordinates": position},
            "installed": self.pick(["31-DEC-1999", "01-jan-2000", "31-APR-2020", None]),
        }

    def devices(self):
        machine_ids = [
            *dict.fromkeys(MACHINES),
            *["shared"] * 80,
            *map(str, range(160)),
        ]
        return [
            (f"d{n}", time_at(0), self.text(self.device(f"d{n}", m)))
            for n, m in enumerate(machine_ids)
        ]

    def device_export(self):
        keys = (self.pick(["d0", f"d{self.pick(range(300))}"]) for _ in range(200))
        return [
            (3 * n, self.text(self.device({"$oid": key}, key)))
            for n, key in enumerate(keys)
        ]

    def device_metrics(self):
        rows = []
        for i in range(900):
            sampled_at = self.time(-30, 10).replace(tzinfo=UTC).isoformat()
            body = {
                "id_machine": self.pick(MACHINES),
                "sampleperiod": self.pick([sampled_at, 17]),
            }
            body = self.text(body | self.sensors([None, "NaN", True, "12.5", [1]]))
            created_on = self.time(
                *self.pick([(-15, 5), (-200, 0), (-700, -500), (-200_000, 0)])
            )
            rows += [
                (f"r{i}.{copy}", created_on, body)
                for copy in range(self.pick([1, 1, 3]))
            ]
        return rows

    def sensor_feed(self):
        rows = []
        for i in range(-100, 1400):
            offset_seconds = self.pick(range(900, 1220, 10))
            for delay in self.pick([[0], [0], [0], [200, 0]]):
                sampled_at = self.pick(
                    [self.time(offset_seconds - 70, offset_seconds + 70)] * 9 + [None]
                )
                values = self.sensors([None, math.nan, -math.inf]).values()
                row = (
                    i,
                    time_at(offset_seconds + delay),
                    self.pick(MACHINES),
                    sampled_at,
                    *values,
                )
                rows += [row] * self.pick([1, 1, 2])
        return rows

    def load_statistics(self):
        return [
            (
                str(i),
                self.pick([self.time(-900, 0)] * 9 + [None]),
                self.pick(["busy", "busy", "busy", " ", "", None]),
                self.pick([None, 0, 5, 5, 2**40]),
                self.pick([None, 0.0, 2.5, math.nan, math.inf]),
                self.pick([1.0, 3.0, -math.inf]),
            )
            for i in range(400)
        ]

    def failure_cases(self):
        labels = [0, 1, -1]
        return [
            (
                n,
                self.pick(MACHINES),
                None,
                *self.sensors([math.nan]).values(),
                self.pick(labels),
            )
            for n in range(300)
        ]

    def forest_nodes(self):
        nodes = []
        for name, num_trees in (("failure_forest", 2), ("failure_forest_next", 10)):
            for sensor, feature in list(zip(SENSORS, FEATURES))[:num_trees]:
                root, (low, high) = len(nodes), self.bounds[sensor]
                nodes.append(
                    (
                        root,
                        name,
                        root,
                        False,
                        feature,
                        low,
                        high,
                        root + 1,
                        root + 2,
                        0.5,
                    )
                )
                for leaf, probability in (
                    (root + 1, 0.125),
                    (root + 2, self.pick([0.875, 1.0])),
                ):
                    nodes.append(
                        (leaf, name, root, True, "", 0.0, 0.0, leaf, leaf, probability)
                    )
        return nodes


@pytest.fixture(scope="module")
def tables(spark, tiny_dir):
    ranges = read_rows(tiny_dir, "sensor_ranges")
    generator = EdgeCaseTableGenerator(ranges)
    generated = {
        name: getattr(generator, name)()
        for name in INPUT_TABLES
        if name != "sensor_ranges"
    }
    return generated | {"sensor_ranges": ranges}


@pytest.fixture(scope="module")
def odd_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="module")
def empty_dir(tables, tmp_path_factory):
    static_tables = {name: tables[name] for name in ("sensor_ranges", "forest_nodes")}
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(tables, ()) | static_tables
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_statement(
        get_jobs()[name](spark, odd_dir), odd_dir, STATEMENTS[name]
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_statement(
        get_jobs()[name](spark, empty_dir), empty_dir, STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "name",
    [name for name in STATEMENTS if "slices" in signature(get_jobs()[name]).parameters],
)
def test_results_are_independent_of_batch_boundaries(spark, odd_dir, name):
    assert_matches_statement(
        get_jobs()[name](spark, odd_dir, slices=5), odd_dir, STATEMENTS[name]
    )


@pytest.mark.parametrize(
    "name", sorted(get_jobs().keys() - STATEMENTS.keys() - STATEMENTS_REQUIRING_CASES)
)
def test_jobs_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert get_jobs()[name](spark, empty_dir).collect() == []
