"""Jobs that build the failure map and other views of current machine status."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from fleetspark.functions.clock import TICK
from fleetspark.functions.markers import ALERT_THRESHOLD, is_alert
from fleetspark.operators import risk
from fleetspark.operators.devices import (
    get_last_service_times,
    add_location,
    add_location_and_report_duplicates,
    write_device_table,
)
from fleetspark.operators.layers import (
    build_map_layers,
    publish_geojson,
    list_published_files,
    with_prediction,
)
from fleetspark.operators.loader import Loader
from fleetspark.operators.readings import (
    CURRENT_VIEW,
    get_current_readings,
    register_current_view,
)
from fleetspark.plans.inputs import (
    AFTER_FEED_TIME,
    PRODUCTION_MODEL,
    REPORT_TIME,
    Inputs,
)
from fleetspark.schemas import FEATURES
from fleetspark.sources.json_lines import read_lines
from fleetspark.sources.store import Store


class FailureMap:
    """A dashboard failure map that reuses its model and query plan between refreshes.

    No rows are cached: every refresh lists, reads and scores the current readings again. If
    ``device_table`` is a table name, each refresh also resolves its current storage location.
    """

    def __init__(
        self,
        inputs: Inputs,
        device_table: DataFrame | str,
        model_name: str = PRODUCTION_MODEL,
        threshold: float = ALERT_THRESHOLD,
    ):
        self._inputs = inputs
        self._device_table = device_table
        self._threshold = threshold
        self._version = inputs.models().version(model_name)
        self._model = inputs.model(model_name)
        self._view = f"failure_map_{uuid.uuid4().hex}"
        self._period = None
        self._tables = ()

    def _devices(self) -> DataFrame:
        table = self._device_table
        return self._inputs.spark.table(table) if isinstance(table, str) else table

    def draw(self, readings: DataFrame) -> DataFrame:
        """Build both map layers from flattened readings."""
        return build_map_layers(
            self._model.score(add_location(readings, self._devices())), self._threshold
        )

    def refresh(
        self, as_of: datetime | None = None, lookback: timedelta = TICK
    ) -> DataFrame:
        """Return both layers at ``as_of`` (default: now), reloading the model if it has changed."""
        registry = self._inputs.models()
        model_name = self._model.name
        if (version := registry.version(model_name)) != self._version:
            self._version, self._model, self._period = (
                version,
                registry.load(model_name),
                None,
            )
        spark = self._inputs.spark
        tables = (self._inputs.readings(), self._devices())
        plans_unchanged = all(map(DataFrame.sameSemantics, tables, self._tables))
        if plans_unchanged and self._period == (as_of, lookback):
            spark.catalog.refreshTable(self._view)
        else:
            current_df = get_current_readings(tables[0], as_of, lookback)
            self.draw(current_df).createOrReplaceTempView(self._view)
            self._period, self._tables = (as_of, lookback), tables
        return spark.table(self._view)


def device_metrics_view(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    name: str = CURRENT_VIEW,
) -> DataFrame:
    """Register and return the view of each machine's current readings."""
    readings_df = Inputs(spark, data_dir).readings()
    return register_current_view(readings_df, as_of, lookback, name)


def failure_map_on_write(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
    device_table: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build both failure map layers with locations from the typed device table (schema-on-write).

    ``device_table`` names a catalog table. If omitted, the data directory's table is used, or one
    is first written to the target. Dashboards should keep a :class:`FailureMap` and refresh it.
    """
    inputs = Inputs(spark, data_dir)
    devices = inputs.device_table(device_table, target)
    current_df = register_current_view(inputs.readings(), as_of, lookback)
    return FailureMap(inputs, devices, model_name, threshold).draw(current_df)


def _score_from_documents(
    inputs: Inputs,
    current_df: DataFrame,
    model_name: str,
    strict: bool,
    target: str | None,
) -> DataFrame:
    model = inputs.model(model_name)
    features_df = current_df.select("id_machine", *FEATURES)
    store = Store(inputs.spark, target)
    return model.score(
        add_location_and_report_duplicates(features_df, inputs.devices(), store, strict)
    )


def failure_map_on_read(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
    strict: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Build the failure map with locations parsed from the device documents (schema-on-read).

    Machines with multiple documents get no location and are reported; ``strict`` fails the job.
    """
    inputs = Inputs(spark, data_dir)
    current_df = inputs.current(as_of, lookback)
    scored_df = _score_from_documents(inputs, current_df, model_name, strict, target)
    return build_map_layers(scored_df, threshold)


def scored_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    model_name: str = PRODUCTION_MODEL,
    strict: bool = False,
    target: str | None = None,
) -> DataFrame:
    """List each current reading's predicted class and confidence, with the machine's location."""
    inputs = Inputs(spark, data_dir)
    current_df = inputs.current(as_of, lookback)
    scored_df = _score_from_documents(inputs, current_df, model_name, strict, target)
    return with_prediction(scored_df).select(
        col("id_machine").alias("id"),
        "lon",
        "lat",
        "prediction",
        "prediction_probability",
    )


def load_and_map(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = AFTER_FEED_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
    target: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: load the feed, rebuild the device table, then build the map.

    The target is initialized with a copy of the stored readings. Reruns append only new readings.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    model = inputs.model(model_name)
    loader = Loader(store)
    loader.start_from(collection=inputs.readings())
    loader.append(inputs.feed())
    devices_df = write_device_table(inputs.devices(), store)
    current_df = get_current_readings(loader.collection(), as_of, lookback)
    return build_map_layers(
        model.score(add_location(current_df, devices_df)), threshold
    )


def failure_map_geojson(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
    target: str | None = None,
) -> DataFrame:
    """Publish the map as newline-delimited GeoJSON, one directory per layer, and read it back.

    ``<target>/geojson/manifest.json`` always lists exactly the current files.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    located_df = add_location(inputs.current(as_of, lookback), inputs.valid_devices())
    layers_df = build_map_layers(inputs.model(model_name).score(located_df), threshold)
    publish_geojson(layers_df, store)
    lines_df = read_lines(spark, list_published_files(store))
    schema = (
        "geometry struct<coordinates: array<double>>, properties map<string, string>"
    )
    coordinates = col("feature.geometry.coordinates")
    return lines_df.withColumn("feature", from_json("line_text", schema)).select(
        *(f"feature.properties.{name}" for name in ("id", "layer", "style")),
        coordinates[0].alias("lon"),
        coordinates[1].alias("lat"),
        col("line_text").alias("feature_text"),
    )


def explain_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Return per-sensor score contributions for each current reading that triggers an alert."""
    inputs = Inputs(spark, data_dir)
    model = inputs.model(model_name)
    scored_df = model.score(inputs.current(as_of, lookback))
    return model.explain(
        scored_df.where(is_alert(col("failure_probability"), threshold))
    ).select(
        "id",
        "feature",
        "id_machine",
        "feature_value",
        "contribution",
        "failure_probability",
    )


def failure_risk_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Count reporting and alerting machines by city, state and country, and for the whole fleet."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_current(as_of, lookback, model_name)
    return risk.summarize_risk_by_region(scored_df, inputs.valid_devices(), threshold)


def failure_risk_by_service_age(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Summarize failure risk by time since each machine's last service."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_current(as_of, lookback, model_name)
    return risk.summarize_risk_by_service_age(
        scored_df, get_last_service_times(inputs.devices()), as_of, threshold
    )


def top_risk_machines(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    model_name: str = PRODUCTION_MODEL,
    per_state: int = 3,
) -> DataFrame:
    """List the machines most likely to fail in each state, for its service crew."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_current(as_of, lookback, model_name)
    return risk.find_riskiest_per_state(scored_df, inputs.valid_devices(), per_state)


def failure_heat_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Aggregate the map into grid cells at three zoom levels, for fleets too large to render."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_current(as_of, lookback, model_name)
    return risk.build_heat_grid(scored_df, inputs.valid_devices(), threshold=threshold)


def failure_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
    cell_width: float = risk.HOTSPOT_WIDTH,
) -> DataFrame:
    """Cluster nearby alerting machines into hotspots that one service trip each could cover."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_current(as_of, lookback, model_name)
    return risk.find_hotspots(scored_df, inputs.valid_devices(), cell_width, threshold)


def nearest_standby_machine(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Find the nearest healthy machine that could take over from each alerting machine."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.scored_current(as_of, lookback, model_name)
    return risk.find_standby_machines(scored_df, inputs.valid_devices(), threshold)
