"""Jobs that query and validate the machine registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, posexplode, size, when

from fleetspark.functions.json_fields import is_object
from fleetspark.functions.json_text import (
    compact,
    field_count,
    json_array,
    pretty,
    serialize,
)
from fleetspark.operators import fleet
from fleetspark.operators.devices import (
    TYPED_TABLE,
    load_device_table,
    find_invalid_devices,
)
from fleetspark.operators.quality import check_ids
from fleetspark.plans.inputs import Inputs
from fleetspark.schemas import BODY
from fleetspark.sources.catalog import mark_origin
from fleetspark.sources.store import Store


def _devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).devices()


def _with_json_text(documents: DataFrame, text: Column) -> DataFrame:
    rendered = documents.withColumn("json_text", when(is_object(col(BODY)), text))
    return rendered.withColumn("field_count", field_count(col("json_text")))


def documents_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every device document as compact JSON, or null if its body is malformed."""
    rendered = _with_json_text(_devices(spark, data_dir), compact(col(BODY)))
    return rendered.select("id", "created_on", "field_count", "json_text")


def documents_pretty(
    spark: SparkSession, data_dir: str, *, indent: int = 2
) -> DataFrame:
    """Return every device document as indented JSON, or null if its body is malformed."""
    rendered = _with_json_text(_devices(spark, data_dir), pretty(col(BODY), indent))
    return rendered.select("id", "field_count", "json_text")


def id_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each device's key against the id inside its document."""
    return check_ids(_devices(spark, data_dir))


def fleet_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the machine id of every device document, along with the fleet size."""
    devices = _devices(spark, data_dir)
    fleet_size = devices.agg(F.count("*")).scalar()
    return fleet.extract_text_fields(devices, "id_machine").withColumn(
        "fleet_size", fleet_size
    )


def machines_sorted_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the machine id and state of every device document, sorted by state."""
    return fleet.sort_by_field(_devices(spark, data_dir), "state", also=["id_machine"])


def machines_per_state(
    spark: SparkSession, data_dir: str, *, above: int = fleet.LARGE_STATE_THRESHOLD
) -> DataFrame:
    """Rank states by machine count and flag those above the threshold."""
    counts = fleet.count_by_field(_devices(spark, data_dir), "state")
    return fleet.rank_groups(counts, "state").select(
        "sort_position",
        "state",
        "machines",
        (col("machines") > above).alias("over_bound"),
    )


def top_state_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    above: int = fleet.LARGE_STATE_THRESHOLD,
    count: int = fleet.TOP_STATES,
) -> DataFrame:
    """Return each top state by machine count as a JSON object and a single-element JSON array."""
    top_states = fleet.get_top_states(_devices(spark, data_dir), above, count)
    return top_states.select(posexplode("states").alias("index", "entry")).select(
        (col("index") + 1).alias("sort_position"),
        serialize(col("entry")).alias("state_object"),
        json_array(col("entry")).alias("state_array"),
    )


def top_states_json(
    spark: SparkSession,
    data_dir: str,
    *,
    above: int = fleet.LARGE_STATE_THRESHOLD,
    count: int = fleet.TOP_STATES,
) -> DataFrame:
    """Return the top states as one JSON array, or null if none exceeds the threshold."""
    states = col("states")
    top_states = fleet.get_top_states(_devices(spark, data_dir), above, count)
    return top_states.select(
        when(size(states) > 0, serialize(states)).alias("states_json")
    )


def fleet_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fleet growth from device installation dates."""
    return fleet.compute_monthly_growth(_devices(spark, data_dir))


def device_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the typed device table constraints that each device document violates."""
    return find_invalid_devices(_devices(spark, data_dir)).select(
        "id", inline("violations")
    )


def materialize_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = TYPED_TABLE,
    strict: bool = False,
    buckets: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the typed device table, quarantining invalid documents.

    The table is bucketed and sorted by machine. If ``target`` is the data folder, subsequent map
    and SQL queries use it, including those in other sessions.
    """
    devices = _devices(spark, data_dir)
    store = Store(spark, target)
    table = load_device_table(devices, store, name, strict=strict, buckets=buckets)
    mark_origin(spark, name, str(data_dir))
    return table
