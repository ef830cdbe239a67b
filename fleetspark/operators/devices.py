"""Device registry: constraint validation, the typed device table and location lookups."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    first,
    length,
    lit,
    when,
)

from fleetspark.functions.basics import any_of, named_struct
from fleetspark.functions.json_fields import POINT, TEXT, TIME, with_json_fields
from fleetspark.operators.keyed import (
    lookup_join,
    find_duplicate_keys,
    filter_unique_key_rows,
)
from fleetspark.schemas import DEVICE_TABLE_SCHEMA
from fleetspark.session import run_concurrently
from fleetspark.sources import catalog
from fleetspark.sources.scratch import materialize
from fleetspark.sources.store import VERSION, Store

logger = logging.getLogger(__name__)

# The typed table's name in the catalog and in a store, respectively.
TYPED_TABLE = "devices_relational"
STORED_TABLE = "device_table"

# Maximum length, in characters, of each string column in the typed table.
MAX_LENGTHS = {"id_machine": 50, "country": 100, "state": 100, "city": 100}


class DeviceValidationError(ValueError):
    """Raised when device documents fail validation in strict mode."""


def _parse_devices(devices: DataFrame) -> DataFrame:
    return with_json_fields(
        devices, dict.fromkeys(MAX_LENGTHS, TEXT) | {"geometry": POINT}
    )


def _row_validation_rules() -> dict[tuple[str, str], Column]:
    """Map each (field, violation) pair to the row-level predicate that detects it."""
    missing = {
        (name, "missing"): col(name).isNull() for name in (*MAX_LENGTHS, "geometry")
    }
    too_long = {
        (name, "too_long"): length(name) > limit for name, limit in MAX_LENGTHS.items()
    }
    return missing | too_long


def valid_devices(devices: DataFrame) -> DataFrame:
    """Return typed rows for the documents that satisfy every device table constraint."""
    typed = _parse_devices(devices).select(
        *MAX_LENGTHS,
        "geometry.*",
        any_of(_row_validation_rules().values()).alias("is_faulty"),
    )
    return (
        filter_unique_key_rows(typed, "id_machine")
        .where(~col("is_faulty"))
        .drop("is_faulty")
    )


def find_invalid_devices(devices: DataFrame) -> DataFrame:
    """Return the original documents that fail validation, with a ``violations`` array added."""
    parsed = _parse_devices(devices)
    with_counts = lookup_join(
        parsed, find_duplicate_keys(parsed, "id_machine", "documents"), "id_machine"
    )
    rules = _row_validation_rules() | {
        ("id_machine", "duplicate"): col("documents").isNotNull()
    }
    violations = (
        when(is_violated, named_struct(field_name=lit(name), violation=lit(violation)))
        for (name, violation), is_violated in rules.items()
    )
    return with_counts.where(any_of(rules.values())).select(
        *devices.columns, array_compact(array(*violations)).alias("violations")
    )


def store_device_table(
    typed_devices: DataFrame, store: Store, buckets: int | None = None
) -> None:
    """Write typed devices to the store, bucketed and sorted by machine.

    The bucket count defaults to the number of shuffle partitions, so readings already partitioned
    by machine can be joined to the table without reshuffling either side.
    """
    num_buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    with store.new_version(STORED_TABLE, buckets=num_buckets) as path:
        catalog.save_bucketed(
            typed_devices, path, catalog.BucketSpec("id_machine", num_buckets)
        )


def open_device_table(store: Store, table_name: str | None = None) -> DataFrame:
    """Register the store's latest device table in the catalog as ``table_name`` and return it."""
    path = store.latest_folder(STORED_TABLE)
    num_buckets = store.note(STORED_TABLE, VERSION, int(path.rpartition("=")[2]))[
        "buckets"
    ]
    table_name = table_name or catalog.get_internal_table_name(store.spark, path)
    bucket_spec = catalog.BucketSpec("id_machine", num_buckets)
    return catalog.serve_bucketed(
        store.spark, table_name, path, DEVICE_TABLE_SCHEMA, bucket_spec
    )


def write_device_table(devices: DataFrame, store: Store) -> DataFrame:
    """Write the valid devices to the store and return them, without modifying any user table."""
    store_device_table(valid_devices(devices), store)
    return open_device_table(store)


def load_device_table(
    devices: DataFrame,
    store: Store,
    table_name: str = TYPED_TABLE,
    *,
    strict: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the catalog's typed device table with the valid devices and return that table.

    Invalid documents are written to the store's ``device_quarantine`` table. With ``strict``, any
    invalid document raises ``DeviceValidationError`` and the existing table is left unchanged.
    """
    if strict and (invalid_count := find_invalid_devices(devices).count()):
        raise DeviceValidationError(
            f"{invalid_count} device documents break the constraints of {table_name}"
        )
    writes = (
        lambda: store_device_table(valid_devices(devices), store, buckets),
        lambda: store.replace("device_quarantine", find_invalid_devices(devices)),
    )
    run_concurrently(store.spark, lambda write: write(), writes)
    return open_device_table(store, table_name)


def get_last_service_times(devices: DataFrame) -> DataFrame:
    """Return the latest ``serviced`` timestamp for each machine."""
    parsed = with_json_fields(devices, {"id_machine": TEXT, "serviced": TIME})
    return parsed.groupBy("id_machine").agg(F.max("serviced").alias("serviced"))


def add_location(readings: DataFrame, device_table: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from the typed device table; unmatched machines get nulls.

    Intended for roughly one reading per machine. A bucketed table needs no shuffle at any size.
    """
    return readings.join(
        device_table.select("id_machine", "lon", "lat"), "id_machine", "left"
    )


def add_location_skewed(readings: DataFrame, device_table: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` to readings that may be skewed by machine, at a shuffle's cost."""
    return lookup_join(
        readings, device_table.select("id_machine", "lon", "lat"), "id_machine"
    )


def add_location_from_documents(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from the machine's device document, without validating it.

    ``documents`` holds the number of matching documents. The location is null if several match.
    """
    document_count = count("*")
    locations = (
        with_json_fields(devices, {"id_machine": TEXT, "geometry": POINT})
        .groupBy("id_machine")
        .agg(
            document_count.alias("documents"),
            when(document_count == 1, first("geometry.lon")).alias("lon"),
            when(document_count == 1, first("geometry.lat")).alias("lat"),
        )
    )
    return lookup_join(readings, locations, "id_machine")


def add_location_and_report_duplicates(
    readings: DataFrame, devices: DataFrame, store: Store, strict: bool = False
) -> DataFrame:
    """Add locations and write machines with duplicate documents to ``ambiguous_machines``.

    Duplicates log a warning or, with ``strict``, raise ``DeviceValidationError``. If there are
    none, the table is written only to clear a previous report.
    """
    is_ambiguous = col("documents") > 1
    observation = Observation()
    metric = count_if(is_ambiguous).alias("readings")
    enriched = materialize(
        add_location_from_documents(readings, devices).observe(observation, metric)
    )
    ambiguous_count = observation.get["readings"]
    table_name = "ambiguous_machines"
    if ambiguous_count or store.last(table_name) >= 0:
        store.replace(
            table_name,
            enriched.where(is_ambiguous).select("id_machine", "documents").distinct(),
        )
    if ambiguous_count:
        path = store.latest_folder(table_name)
        message = (
            f"{ambiguous_count} readings match several device documents, see {path}"
        )
        if strict:
            raise DeviceValidationError(message)
        logger.warning(message)
    return enriched
