"""Breakdowns of current failure risk, computed from scored readings and typed device tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    grouping_id,
    inline,
    lit,
    posexplode,
    row_number,
    try_add,
    try_divide,
)

from fleetspark.functions.basics import named_struct
from fleetspark.functions.clock import as_of_timestamp, to_micros, micros_between
from fleetspark.functions.markers import ALERT_THRESHOLD, is_alert, predicted_class
from fleetspark.operators.components import find_connected_components
from fleetspark.operators.keyed import lookup_join
from fleetspark.operators.nearest import find_nearest_machines
from fleetspark.sources.scratch import materialize

# Cell widths in degrees: one per zoom level of the heat grid, and one for hotspots.
ZOOM_WIDTHS = (4.0, 1.0, 0.25)
HOTSPOT_WIDTH = 0.5

_REGION_COLUMNS = ("country", "state", "city")
_CELL_COLUMNS = ("cell_x", "cell_y")
# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _machine_risk(scored_df: DataFrame) -> DataFrame:
    max_probability = F.max("failure_probability").alias("failure_probability")
    return scored_df.groupBy("id_machine").agg(max_probability)


def _grid_cell(width: float | Column) -> list[Column]:
    return [
        floor(col("lon") / width).alias("cell_x"),
        floor(col("lat") / width).alias("cell_y"),
    ]


def summarize_risk_by_region(
    scored_df: DataFrame, devices_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count registered, reporting and red machines at city, state, country and fleet level."""
    probability = col("failure_probability")
    count_exprs = {
        "machines": count("*"),
        "reporting": count(probability),
        "red_machines": count_if(is_alert(probability, threshold)),
    }
    city_counts_df = (
        devices_df.join(_machine_risk(scored_df), "id_machine", "left")
        .groupBy(*_REGION_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    # A rollup of empty input has no grand total, so add a row of zeros to guarantee a fleet row.
    zeros_df = devices_df.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in count_exprs)
    )
    region_level = lit(["city", "state", "country", "fleet"])[bit_count(grouping_id())]
    red_share = try_divide("red_machines", "reporting").alias("red_share")
    return (
        city_counts_df.unionByName(zeros_df, allowMissingColumns=True)
        .rollup(*_REGION_COLUMNS)
        .agg(
            region_level.alias("region_level"),
            *(F.sum(name).alias(name) for name in count_exprs)
        )
        .where((col("machines") > 0) | (col("region_level") == "fleet"))
        .select("region_level", *_REGION_COLUMNS, *count_exprs, red_share)
    )


def summarize_risk_by_service_age(
    scored_df: DataFrame,
    last_service_df: DataFrame,
    as_of: datetime | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Count reporting and red machines by whole weeks since last service (null if unknown)."""
    weeks = floor(
        micros_between("serviced", as_of_timestamp(as_of))
        / to_micros(timedelta(weeks=1))
    )
    probability = col("failure_probability")
    return (
        _machine_risk(scored_df)
        .join(last_service_df, "id_machine", "left")
        .groupBy(weeks.alias("weeks_since_service"))
        .agg(
            count("*").alias("reporting"),
            count_if(is_alert(probability, threshold)).alias("red_machines"),
            avg(probability).alias("mean_probability"),
        )
    )


def find_riskiest_per_state(
    scored_df: DataFrame, devices_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each state's ``top_n`` machines by failure probability, among those predicted to fail.

    Spark also applies the rank limit before the shuffle, so a large state shuffles only a few rows.
    """
    predicted_failures_df = _machine_risk(scored_df).where(
        predicted_class(col("failure_probability")) == 1
    )
    state_window = Window.partitionBy("country", "state")
    rank = row_number().over(
        state_window.orderBy(desc("failure_probability"), "id_machine")
    )
    return (
        predicted_failures_df.join(devices_df, "id_machine")
        .select(
            "id_machine",
            *_REGION_COLUMNS,
            "failure_probability",
            rank.alias("risk_rank")
        )
        .where(col("risk_rank") <= top_n)
    )


def build_heat_grid(
    scored_df: DataFrame,
    devices_df: DataFrame,
    widths: Sequence[float] = ZOOM_WIDTHS,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute marker count, alert count and mean failure probability per zoom level and cell."""
    return (
        lookup_join(scored_df, devices_df, "id_machine", how="inner")
        .select("*", posexplode(lit(list(widths))).alias("zoom", "width"))
        .groupBy("zoom", *_grid_cell(col("width")))
        .agg(
            count("*").alias("markers"),
            count_if(is_alert(col("failure_probability"), threshold)).alias("heat"),
            avg("failure_probability").alias("mean_probability"),
        )
    )


def find_hotspots(
    scored_df: DataFrame,
    devices_df: DataFrame,
    width: float = HOTSPOT_WIDTH,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Cluster red machines into hotspots, the connected components of adjacent grid cells.

    Graph nodes are cells rather than machines, so even a dense cell has at most eight edges. Each
    cell is identified by its minimum machine ID, and each hotspot by its minimum cell ID.
    """
    red_df = _machine_risk(scored_df).where(
        is_alert(col("failure_probability"), threshold)
    )
    machines_df = materialize(
        red_df.join(devices_df, "id_machine").select("id_machine", *_grid_cell(width))
    )
    cells_df = machines_df.groupBy(*_CELL_COLUMNS).agg(
        F.min("id_machine").alias("node"), count("*").alias("machines")
    )
    adjacent_cells = (
        named_struct(
            cell_x=try_add("cell_x", lit(dx)), cell_y=try_add("cell_y", lit(dy))
        )
        for dx, dy in _NEIGHBOUR_OFFSETS
    )
    neighbours_df = cells_df.select(
        col("node").alias("neighbour"), inline(array(*adjacent_cells))
    )
    components_df = find_connected_components(
        cells_df.join(neighbours_df, list(_CELL_COLUMNS)), "node", "neighbour"
    )

    labelled_df = cells_df.join(components_df, "node", "left").withColumn(
        "hotspot", coalesce("root", "node")
    )
    sizes_df = labelled_df.groupBy("hotspot").agg(
        F.sum("machines").alias("hotspot_machines")
    )
    return lookup_join(
        machines_df, lookup_join(labelled_df, sizes_df, "hotspot"), *_CELL_COLUMNS
    ).select("id_machine", *_CELL_COLUMNS, "hotspot", "hotspot_machines")


def find_standby_machines(
    scored_df: DataFrame, devices_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Match each red machine to the nearest green one, among machines with valid coordinates."""
    valid_locations_df = devices_df.where((F.abs("lon") <= 180) & (F.abs("lat") <= 90))
    is_red = is_alert(col("failure_probability"), threshold).alias("red")
    machines_df = materialize(
        valid_locations_df.join(_machine_risk(scored_df), "id_machine").select(
            "id_machine", "lon", "lat", is_red
        )
    )
    nearest_df = find_nearest_machines(
        machines_df.where("red"), machines_df.where("NOT red")
    )
    return nearest_df.withColumnRenamed("nearest", "standby_machine")
