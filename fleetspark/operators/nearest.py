"""Exact nearest-neighbour search by great-circle distance, without a cross join.

Locations are mapped to points on the unit sphere, so the poles and antimeridian need no special
handling. Space is indexed by a hierarchical grid of cubes. At each level, a query point keeps only
the cubes that could contain a candidate at least as close as its best match so far, and refines
them at the next level. This leaves few cubes per query point in both dense and sparse regions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from fleetspark.operators.keyed import lookup_join
from fleetspark.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
# Distances that differ by no more than a millimetre are treated as ties.
TIE_TOLERANCE_KM = 1e-6

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
# Cubes at this level are smaller than a millimetre.
_MAX_LEVEL = 17


def _with_cartesian_coords(locations: DataFrame, prefix: str = "") -> DataFrame:
    lon, lat = radians("lon"), radians("lat")
    point = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return locations.withColumns(
        {prefix + axis: value for axis, value in zip(_AXES, point)}
    )


def _cube_index(level: int) -> Column:
    """Return the index of a candidate's cube. At level 0, one cube contains the whole sphere."""
    indices = (
        floor((col(f"offer_{axis}") + 1.5) / 3 * _SPLIT_FACTOR**level) for axis in _AXES
    )
    return struct(*(index.alias(axis) for axis, index in zip(_AXES, indices)))


def _euclidean_norm(*components: Column) -> Column:
    return sqrt(sum(component * component for component in components))


def _chord_distance() -> Column:
    return _euclidean_norm(*(col(axis) - col(f"offer_{axis}") for axis in _AXES))


def _refine_candidate_cubes(
    query_cubes: DataFrame, candidates: DataFrame, level: int
) -> DataFrame:
    """Subdivide each query point's cubes and prune those that cannot hold its nearest neighbour."""
    cubes = candidates.groupBy(
        _cube_index(level - 1).alias("cube"), _cube_index(level).alias("part")
    ).agg(
        count("*").alias("offers"),
        *(F.min(f"offer_{axis}").alias(f"low_{axis}") for axis in _AXES),
        *(F.max(f"offer_{axis}").alias(f"high_{axis}") for axis in _AXES),
        F.min(struct(*(f"offer_{axis}" for axis in _AXES))).alias("example"),
    )
    bbox_offsets = (
        greatest(
            col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"), lit(0)
        )
        for axis in _AXES
    )
    best_distance = F.min(_chord_distance()).over(Window.partitionBy("lon", "lat"))
    return (
        lookup_join(
            query_cubes.drop("offers"),
            cubes.select("*", "example.*"),
            "cube",
            how="inner",
        )
        .withColumn("reach", best_distance + 2 * TIE_TOLERANCE_KM / EARTH_RADIUS_KM)
        .where(_euclidean_norm(*bbox_offsets) <= col("reach"))
        .select("lon", "lat", *_AXES, col("part").alias("cube"), "offers")
    )


def find_nearest_machines(
    queries: DataFrame, candidate_machines: DataFrame, cube_size: int = 64
) -> DataFrame:
    """Return ``id_machine``, the ``nearest`` candidate and ``distance_km`` for each query machine.

    Both inputs need ``id_machine``, ``lon`` and ``lat``. Ties are broken by the smallest id, and
    both result columns are null if there are no candidates. Each distinct location is searched
    once. Cubes are subdivided until no remaining cube has more than ``cube_size`` locations; this
    setting does not affect the result.
    """
    candidates = candidate_machines.groupBy("lon", "lat").agg(
        F.min("id_machine").alias("nearest")
    )
    candidates = materialize(
        _with_cartesian_coords(candidates, "offer_").drop("lon", "lat")
    )
    root_cube = struct(*(lit(0).cast("bigint").alias(axis) for axis in _AXES))
    query_cubes = _with_cartesian_coords(
        queries.select("lon", "lat").distinct()
    ).withColumn("cube", root_cube)
    for level in range(1, _MAX_LEVEL + 1):
        query_cubes = materialize(
            _refine_candidate_cubes(query_cubes, candidates, level)
        )
        if query_cubes.where(col("offers") > cube_size).isEmpty():
            break

    antipodal_chord = _euclidean_norm(
        *(col(axis) + col(f"offer_{axis}") for axis in _AXES)
    )
    distance = col("distance_km")
    nearest_by_location = (
        query_cubes.join(candidates.withColumn("cube", _cube_index(level)), "cube")
        .withColumn(
            "distance_km",
            2 * EARTH_RADIUS_KM * atan2(_chord_distance(), antipodal_chord),
        )
        .withColumn("least", F.min(distance).over(Window.partitionBy("lon", "lat")))
        .where(distance <= col("least") + TIE_TOLERANCE_KM)
        .groupBy("lon", "lat")
        .agg(F.min(struct("nearest", distance)).alias("winner"))
    )
    return lookup_join(queries, nearest_by_location, "lon", "lat").select(
        "id_machine", "winner.*"
    )
