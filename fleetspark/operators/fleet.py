"""Aggregations and rankings over device documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sort_array,
    struct,
    trunc,
    when,
    year,
)

from fleetspark.functions.basics import named_struct
from fleetspark.functions.clock import parse_day
from fleetspark.functions.json_fields import TEXT, with_json_fields
from fleetspark.operators.ordering import number_rows, with_running_totals
from fleetspark.sources.scratch import materialize

# A state is large if its machine count exceeds this threshold; summaries show only the top states.
LARGE_STATE_THRESHOLD = 50
TOP_STATES = 3


def extract_text_fields(documents: DataFrame, *field_names: str) -> DataFrame:
    """Select each document's ``id`` and extract the given JSON fields as text."""
    return with_json_fields(documents, dict.fromkeys(field_names, TEXT)).select(
        "id", *field_names
    )


def _nulls_last(column_name: str) -> list[Column]:
    return [col(column_name).isNull(), col(column_name)]


def sort_by_field(
    documents: DataFrame, field_name: str, also: Sequence[str] = ()
) -> DataFrame:
    """Assign each document a ``sort_position``, ordering by a text field (nulls last), then id."""
    fields_df = materialize(extract_text_fields(documents, *also, field_name))
    return number_rows(
        fields_df, [*_nulls_last(field_name), col("id")], "sort_position"
    )


def count_by_field(devices: DataFrame, field_name: str) -> DataFrame:
    """Count ``machines`` grouped by a text field; nulls form their own group."""
    return (
        extract_text_fields(devices, field_name)
        .groupBy(field_name)
        .agg(count("*").alias("machines"))
    )


def _count_desc_order(column_name: str) -> list[Column]:
    return [-col("machines"), *_nulls_last(column_name)]


def rank_groups(counts: DataFrame, column_name: str) -> DataFrame:
    """Assign each group a ``sort_position`` by descending machine count."""
    return number_rows(
        materialize(counts), _count_desc_order(column_name), "sort_position"
    )


def get_top_states(
    devices: DataFrame, threshold: int = LARGE_STATE_THRESHOLD, limit: int = TOP_STATES
) -> DataFrame:
    """Return the top ``limit`` states with more than ``threshold`` machines.

    The result is a single row with a ``states`` array sorted by descending machine count.
    """
    sort_keys = _count_desc_order("state")
    large_states = count_by_field(devices, "state").where(col("machines") > threshold)
    entry = named_struct(state="state", machinesDeployed="machines")
    sorted_entries = sort_array(collect_list(struct(*sort_keys, entry.alias("entry"))))
    return (
        large_states.orderBy(*sort_keys)
        .limit(limit)
        .agg(sorted_entries["entry"].alias("states"))
    )


def compute_monthly_growth(devices: DataFrame) -> DataFrame:
    """Compute monthly installation counts and the cumulative fleet size.

    Devices without an installation date are grouped under a null month.
    """
    month = col("month_start")
    installations = (
        extract_text_fields(devices, "installed")
        .groupBy(trunc(parse_day(col("installed")), "month").alias("month_start"))
        .agg(count("*").alias("machines"))
    )
    measures = {"fleet_size": when(month.isNotNull(), col("machines"))}
    return with_running_totals(
        installations, "month_start", measures, period=year(month)
    )
