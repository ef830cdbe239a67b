"""Spark SQL views and functions over the data folder."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetspark.functions.clock import TICK
from fleetspark.functions.json_fields import POINT, TEXT, TIME, with_json_fields
from fleetspark.operators.devices import MAX_LENGTHS, TYPED_TABLE
from fleetspark.operators.feed import deduplicate_deliveries
from fleetspark.operators.readings import CURRENT_VIEW, flatten
from fleetspark.plans.inputs import REPORT_TIME, Inputs
from fleetspark.schemas import FEATURES
from fleetspark.sources.catalog import table_matches_origin
from fleetspark.sources.tables import list_input_tables

FAILURE_MAP_STATEMENT = """
WITH scored AS (
  SELECT id_machine AS id, lon, lat, once(failure_forest(struct(*))) AS probability
  FROM device_metrics_view LEFT JOIN devices_relational USING (id_machine)
), judged AS (
  SELECT id, lon, lat, predicted_class(probability) = 1 AND confidence(probability) >= 0.8 AS red,
    CAST(CAST(confidence(probability) AS DECIMAL(14, 12)) * 100 AS DECIMAL(5, 1)) AS percent
  FROM scored
)
SELECT id, lon, lat, '' AS infotip, 'red' AS style, 'heat' AS layer, 'C9' AS markersize
FROM judged WHERE red
UNION ALL
SELECT id, lon, lat, concat('Device ', id, ' (confidence:', lpad(string(percent), 6), '%)'),
  if(red, 'red', 'green'), '1', 'C9'
FROM judged
"""

# SQL functions of a failure probability p. Catalyst inlines a CTE at every reference unless it
# considers it nondeterministic, in which case it is computed once and its exchange is reused.
_SQL_FUNCTIONS = {
    "predicted_class": "int(p > 0.5)",
    "confidence": "greatest(p, 1 - p)",
    "once": "if(spark_partition_id() >= 0, p, NULL)",
}

_DEVICE_FIELDS = dict.fromkeys((*MAX_LENGTHS, "installed"), TEXT) | {
    "serviced": TIME,
    "geometry": POINT,
}


def _build_views(
    inputs: Inputs, as_of: datetime | None, lookback: timedelta
) -> dict[str, DataFrame]:
    available_tables = list_input_tables(inputs.spark, inputs.data_dir)
    views = {name: inputs.table(name) for name in available_tables}
    if "devices" in available_tables:
        views["device_fields"] = with_json_fields(inputs.devices(), _DEVICE_FIELDS)
        views["valid_devices"] = inputs.valid_devices()
    if "device_metrics" in available_tables:
        views["readings"] = flatten(inputs.history())
        views[CURRENT_VIEW] = inputs.current(as_of, lookback).select(
            "id_machine", *FEATURES
        )
    if "sensor_feed" in available_tables:
        views["first_deliveries"] = deduplicate_deliveries(views["sensor_feed"])
    return views


@contextmanager
def _scoped_temp_views(
    spark: SparkSession, views: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register temp views for the duration of a block, then restore any that they replaced."""
    existing_names = (name for name in views if spark.catalog.tableExists(name))
    previous_views = {
        name: spark.table(name)
        for name in existing_names
        if spark.catalog.getTable(name).isTemporary
    }
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in previous_views.items():
            df.createTempView(name)


def register_functions(inputs: Inputs) -> None:
    """Register each model as a SQL function under its own name, plus the probability helpers."""
    for model in inputs.models().load_all():
        model.register(inputs.spark)
    for name, body in _SQL_FUNCTIONS.items():
        inputs.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p DOUBLE) RETURN {body}"
        )


def named_subquery(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = FAILURE_MAP_STATEMENT,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    device_table: str | None = None,
) -> DataFrame:
    """Run a Spark SQL statement over the tables and models. Defaults to the failure map query.

    The statement can read the data folder's tables and the typed views ``device_fields``,
    ``valid_devices``, ``readings``, ``device_metrics_view`` and ``first_deliveries``.
    ``devices_relational`` is the stored typed table. It resolves, in order, to the catalog table
    given by ``device_table``, the catalog's own ``devices_relational`` unless that was built from
    another folder, or the table that the map would use.

    ``<model>(struct(*))`` returns a row's failure probability from a supplied or trained model. A
    CTE containing ``once(<probability>)`` is scored once, however often it is referenced. The
    session's existing tables and views are left unchanged.
    """
    inputs = Inputs(spark, data_dir)
    register_functions(inputs)
    views = _build_views(inputs, as_of, lookback)
    use_catalog_table = not device_table and table_matches_origin(
        spark, TYPED_TABLE, str(data_dir)
    )
    if TYPED_TABLE in statement.lower() and not use_catalog_table:
        views[TYPED_TABLE] = inputs.device_table(device_table)
    with _scoped_temp_views(spark, views):
        return spark.sql(statement)
