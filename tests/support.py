"""Helpers for comparing results and for building small tables."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetspark.plans.sql import with_definitions
from fleetspark.schemas import COLLECTION_SCHEMA, INPUT_TABLES

NOW = datetime(2021, 9, 1, 0, 10)


def time_at(seconds):
    """Return the UTC timestamp `seconds` after the jobs' default as-of time."""
    return NOW + timedelta(seconds=seconds)


def _build_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    return spark.createDataFrame(_build_arrow_table(schema, rows))


def collection(spark, bodies):
    """Create documents with keys d000, d001, ... and creation time NOW, serializing dicts as JSON."""
    texts = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    return create_df(
        spark,
        COLLECTION_SCHEMA,
        [(f"d{i:03d}", NOW, text) for i, text in enumerate(texts)],
    )


def write_parquet_file(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(schema, rows), path)


def write_tables(folder, **tables):
    """Write each list of rows as a Parquet input table in `folder` and return the folder path."""
    for name, rows in tables.items():
        write_parquet_file(f"{folder}/{name}.parquet", INPUT_TABLES[name], rows)
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_statement(data_dir, statement):
    """Run a DuckDB statement over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def run_query(data_dir, query):
    """Run a DuckDB query that may use the shared SQL definitions and return its rows."""
    return run_statement(data_dir, with_definitions(query))[1]


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_statement(df, data_dir, statement):
    columns, rows = run_statement(data_dir, statement)
    assert df.columns == columns
    assert_rows(df, rows)


def get_executed_plan(df):
    """Execute the query and return its final physical plan as a string."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def count_scanned_rows(df):
    """Execute the query and count the rows output by its file scans. It must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


@contextmanager
def stopping_at(owner, name, when=lambda *_: True):
    """Simulate a job interruption just before a call to the function `name` of `owner`.

    Only calls whose positional arguments satisfy `when` are interrupted. The block must
    exit with the injected error, which is then suppressed.
    """
    original = getattr(owner, name)

    def maybe_interrupt(*args, **kwargs):
        if when(*args):
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(owner, name, maybe_interrupt)
        yield
