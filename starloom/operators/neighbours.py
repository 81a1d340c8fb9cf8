"""Exact geospatial nearest-neighbour search whose cost stays linear in dense areas.

Locations are joined on a 3D grid of cubic cells, which has no discontinuities at the poles or the
antimeridian. Query points in a dense cell first search a quarter of the radius on a finer grid,
recursively. Those left unmatched are well separated, so few of them fit in one cell and every
location is compared with a bounded number of query points.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starloom.functions.geo import EARTH_RADIUS_M, unit_vector
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.skew import salted_join
from starloom.sources.storage import Workspace, materialize
from starloom.sources.tables import overwrite_table

MAX_QUERIES_PER_CELL = 64

_AXES = ("x", "y", "z")
# Cell edge length in search radii. Larger cells mean less replication of query points but more comparisons.
_RADII_PER_EDGE = 4
# Distance and key are packed into one number, with the key in the last 20 digits. min() over a struct
# would make Spark sort all candidates, whereas min() over a number uses hash aggregation.
_KEY_DIGITS = Decimal(10**20)


def nearest_neighbours(locations: DataFrame, key: str, radius_m: int) -> DataFrame:
    """Return ``nearest_key`` and ``distance_m`` for each location (``key``, ``latitude``, ``longitude``).

    Distances are rounded to whole metres before comparison, and ties go to the smallest key.
    Keys must be integers. Both columns are null if there is no neighbour within the radius.
    """
    at_pole = F.abs("latitude") == 90
    locations = locations.select(
        key, "latitude", when(at_pole, 0).otherwise(col("longitude")).alias("longitude")
    )
    coord_cols = ["latitude", "longitude"]

    # Deduplicate locations with identical coordinates into one point, identified by their smallest key.
    points = (
        locations.groupBy(coord_cols)
        .agg(F.min(key).alias("point"))
        .withColumns(unit_vector(*coord_cols))
    )
    # A checkpoint would keep Spark's size estimate, which is far too low and could trigger a huge broadcast.
    points = overwrite_table(points, Workspace(locations.sparkSession, "points").path)
    members = salted_join(
        locations, points.select(*coord_cols, "point"), coord_cols, "inner", [key]
    ).select(key, "point")
    members = materialize(members)

    vectors = points.select("point", *_AXES)
    second_keys = (
        members.filter(col(key) != col("point"))
        .groupBy("point")
        .agg(F.min(key).alias("runner_up"))
    )
    candidates = _search_within_radius(vectors, vectors, radius_m).join(
        second_keys, "point", "full"
    )
    colocated_key = when(col(key) == col("point"), col("runner_up")).otherwise(
        col("point")
    )
    nearest = least(
        "nearest",
        when(colocated_key.isNotNull(), _neighbour_struct(lit(0), colocated_key)),
    )
    result = salted_join(members, candidates, ["point"], "left", [key]).select(
        key, nearest.alias("best")
    )
    return result.select(key, "best.nearest_key", "best.distance_m")


def _search_within_radius(
    queries: DataFrame, points: DataFrame, radius_m: int
) -> DataFrame:
    """Return ``point`` and ``nearest`` for the query points that have another point within the radius."""
    if radius_m == 0:
        return _compare_candidates(queries, points, radius_m)
    with_cell = queries.withColumn("cube", _grid_cell_key(radius_m))
    dense_cells = materialize(
        with_cell.groupBy("cube").count().filter(col("count") > MAX_QUERIES_PER_CELL)
    )
    if dense_cells.isEmpty():
        return _compare_candidates(queries, points, radius_m)
    dense_queries = materialize(
        adaptive_broadcast_join(
            with_cell, dense_cells, ["cube"], "left_semi", ["point"]
        ).drop("cube")
    )
    matches = materialize(_search_within_radius(dense_queries, points, radius_m // 4))
    return matches.unionByName(
        _compare_candidates(
            queries.join(matches, "point", "left_anti"), points, radius_m
        )
    )


def _compare_candidates(
    queries: DataFrame, points: DataFrame, radius_m: int
) -> DataFrame:
    max_chord = _unit_sphere_radius(radius_m)
    for axis in _AXES:
        cells = sequence(
            _grid_index(col(axis) - max_chord, radius_m),
            _grid_index(col(axis) + max_chord, radius_m),
        )
        queries = queries.withColumn(f"cube_{axis}", explode(cells))
    queries = queries.select(
        xxhash64(*(f"cube_{axis}" for axis in _AXES)).alias("cube"), "point", *_AXES
    )
    candidates = points.select(_grid_cell_key(radius_m), "point", *_AXES).toDF(
        "cube", "other", "other_x", "other_y", "other_z"
    )

    dx, dy, dz = (col(axis) - col(f"other_{axis}") for axis in _AXES)
    chord = sqrt(dx * dx + dy * dy + dz * dz)
    distance = floor(2 * EARTH_RADIUS_M * asin(chord / 2) + 0.5).cast("int")
    min_distance = F.round(col("least") / _KEY_DIGITS).cast("int")
    nearest_key = (col("least") - min_distance * _KEY_DIGITS).cast(
        points.schema["point"].dataType
    )
    return (
        salted_join(candidates, queries, ["cube"], "inner", ["other"])
        .filter((chord <= max_chord) & (col("other") != col("point")))
        .groupBy("point")
        .agg(F.min(distance * _KEY_DIGITS + col("other")).alias("least"))
        .filter(min_distance <= radius_m)
        .select("point", _neighbour_struct(min_distance, nearest_key).alias("nearest"))
    )


def _neighbour_struct(distance_m: Column, key: Column) -> Column:
    return struct(distance_m.alias("distance_m"), key.alias("nearest_key"))


def _unit_sphere_radius(radius_m: int) -> float:
    """Return the largest distance that rounds to the radius, plus a margin, scaled to the unit sphere."""
    return (radius_m + 0.501) / EARTH_RADIUS_M


def _grid_index(coordinate: Column, radius_m: int) -> Column:
    return floor(coordinate / (_RADII_PER_EDGE * _unit_sphere_radius(radius_m)))


def _grid_cell_key(radius_m: int) -> Column:
    return xxhash64(*(_grid_index(col(axis), radius_m) for axis in _AXES))
