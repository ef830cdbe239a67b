"""Reshape sensor columns from wide to long format, with one row per sensor or sensor pair."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, posexplode

from fleetspark.functions.basics import nested_literal


def unpivot_sensors(
    rows: DataFrame,
    sensors: Iterable[str],
    keep: Sequence[str],
    **fields: Callable[[str], Column | str],
) -> DataFrame:
    """Unpivot each row to one per sensor, with the ``keep`` columns, ``sensor`` and its fields.

    Works like ``unpivot`` with multiple value columns. Each field is packed into one array, which
    keeps the generated code small enough for the JVM to compile.
    """
    sensor_names = list(sensors)
    field_arrays = (
        array(*map(get_column, sensor_names)).alias(field)
        for field, get_column in fields.items()
    )
    sensor_index = col("slot")
    return (
        rows.select(*keep, *field_arrays)
        .select(
            "*",
            posexplode(nested_literal(sensor_names, "array<string>")).alias(
                "slot", "sensor"
            ),
        )
        .select(
            *keep,
            "sensor",
            *(get(field, sensor_index).alias(field) for field in fields),
        )
    )


def summarize_per_sensor(
    rows: DataFrame,
    sensors: Iterable[str],
    keys: Sequence[str],
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Return one row per group and ``sensor``, with that sensor's aggregates.

    Aggregation runs before the unpivot, so far fewer rows are shuffled.
    """
    sensor_names = list(sensors)
    wide_df = rows.groupBy(*keys).agg(
        *(
            agg_func(name).alias(f"{field}_{name}")
            for field, agg_func in measures.items()
            for name in sensor_names
        )
    )
    return unpivot_sensors(
        wide_df,
        sensor_names,
        keys,
        **{field: f"{field}_{{}}".format for field in measures},
    )


def unpivot_pairs(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Unpivot column pairs to a ``pair`` index and values ``x`` and ``y``, where both are present.

    One narrow aggregation by ``pair`` runs much faster than a wide one with a column per pair.
    """
    columns = sorted({name for pair in pairs for name in pair})
    pair_indices = nested_literal(
        [[columns.index(name) for name in pair] for pair in pairs], "array<array<int>>"
    )
    x, y = (get("values", get("slots", side)) for side in (0, 1))
    return (
        rows.select(array(*columns).alias("values"))
        .select("values", posexplode(pair_indices).alias("pair", "slots"))
        .select("pair", x.alias("x"), y.alias("y"))
        .dropna()
    )
