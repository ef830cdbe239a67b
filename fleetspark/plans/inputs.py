"""Readers that prepare a data folder's tables as job inputs."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetspark.models.base import Model
from fleetspark.models.evaluation import get_labelled_cases
from fleetspark.models.registry import ModelRegistry
from fleetspark.operators.devices import (
    STORED_TABLE,
    open_device_table,
    valid_devices,
    write_device_table,
)
from fleetspark.operators.layout import arrange_by_minute
from fleetspark.operators.ranges import Ranges, load_ranges
from fleetspark.operators.readings import get_current_readings, flatten
from fleetspark.sources import catalog
from fleetspark.sources.store import Store
from fleetspark.sources.tables import (
    read_files,
    read_table,
    repartition_for_parsing,
    find_stored_collection,
    table_location,
    list_input_tables,
)

# Default ``as_of`` time for jobs, fixed so that results are reproducible.
# Pass ``None`` to use the current time.
REPORT_TIME = datetime(2021, 9, 1, 0, 10, tzinfo=UTC)
# Default ``as_of`` time for jobs that load the feed first.
AFTER_FEED_TIME = datetime(2021, 9, 1, 0, 30, tzinfo=UTC)

PRODUCTION_MODEL = "failure_forest"
NEXT_MODEL = "failure_forest_next"


@dataclass(frozen=True)
class Inputs:
    """Accessors for the tables in one data folder.

    The typed device table and ``models`` are under ``releases``, which defaults to ``data_dir``.
    """

    spark: SparkSession
    data_dir: str
    releases: str | None = None

    @property
    def _released(self) -> Store:
        return Store(self.spark, self.releases or str(self.data_dir))

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return read_table(self.spark, self.data_dir, name)

    def readings(self) -> DataFrame:
        """Read the readings collection, including any extra columns stored with the documents."""
        if collection := find_stored_collection(
            self.spark, self.data_dir, "device_metrics"
        ):
            return collection.read()
        location = table_location(self.data_dir, "device_metrics")
        return read_files(self.spark, location, "device_metrics")

    def feed(self, source: str | None = None) -> DataFrame:
        """Read deliveries from the Parquet files at ``source``, defaulting to ``sensor_feed``."""
        location = source or table_location(self.data_dir, "sensor_feed")
        return read_files(self.spark, location, "sensor_feed")

    def history(self) -> DataFrame:
        """Read the full readings collection, repartitioned for parsing."""
        return repartition_for_parsing(self.table("device_metrics"))

    def history_by_minute(self) -> DataFrame:
        """Read the full readings collection, arranged for writing by arrival minute."""
        return arrange_by_minute(self.history())

    def labelled_cases(self) -> DataFrame:
        """Return the inspections that labelled a machine as healthy or failed."""
        return get_labelled_cases(self.table("failure_cases"))

    def devices(self) -> DataFrame:
        """Read the device collection, repartitioned for parsing."""
        return repartition_for_parsing(self.table("devices"))

    def valid_devices(self) -> DataFrame:
        """Return the valid devices as typed rows."""
        return valid_devices(self.devices())

    def device_table(
        self, name: str | None = None, target: str | None = None
    ) -> DataFrame:
        """Return the keyed, typed device table: catalog table ``name``, or else the folder's own.

        The folder has one if it was the target of ``materialize_devices``. If not, one is written.
        """
        if name:
            return self.spark.table(name)
        if self._released.last(STORED_TABLE) >= 0:
            return open_device_table(self._released)
        return write_device_table(self.devices(), Store(self.spark, target))

    def device_version(self, name: str | None = None) -> str | int | None:
        """Return a version token that changes whenever the device table is rebuilt or synced."""
        if name:
            return catalog.get_table_details(self.spark, name).get("Location")
        return self._released.last(STORED_TABLE)

    def ranges(self) -> Ranges:
        """Load the sensors' normal ranges."""
        return load_ranges(self.table("sensor_ranges"))

    def models(self, store: Store | None = None) -> ModelRegistry:
        """Return a registry of the folder's forests and the models in ``store`` (default: released)."""

        def load_forest_nodes() -> DataFrame | None:
            table_exists = "forest_nodes" in list_input_tables(
                self.spark, self.data_dir
            )
            return self.table("forest_nodes") if table_exists else None

        return ModelRegistry(
            store or Store(self.spark, f"{self._released.root}/models"),
            load_forest_nodes,
        )

    def model(self, name: str) -> Model:
        """Load a trained model or predefined forest by name."""
        return self.models().load(name)

    def current(self, as_of: datetime | None, lookback: timedelta) -> DataFrame:
        """Return each machine's latest readings within the lookback window."""
        return get_current_readings(self.readings(), as_of, lookback)

    def scored_current(
        self, as_of: datetime | None, lookback: timedelta, model_name: str
    ) -> DataFrame:
        """Return the current readings with their failure probability."""
        return self.model(model_name).score(self.current(as_of, lookback))

    def scored_history(self, model_name: str) -> DataFrame:
        """Return all readings with their failure probability."""
        return self.model(model_name).score(flatten(self.history()))
