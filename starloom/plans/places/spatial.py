"""Regions, market centres and nearest neighbours computed from the location dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, floor, lit

from starloom.functions.geo import is_valid_coordinate
from starloom.operators.clustering import assign_centroids, fit_centroids
from starloom.operators.components import connected_components
from starloom.operators.neighbours import nearest_neighbours
from starloom.sources.catalog import read_table
from starloom.sources.storage import Workspace, materialize
from starloom.sources.tables import overwrite_table

CELLS_PER_DEGREE = 10

# Cell ids are row-major. The stride is padded so that cells on opposite edges of the grid are never adjacent.
_GRID_ROW_STRIDE = 1_000 * CELLS_PER_DEGREE
# Offsets to the neighbours with a higher cell id: east, north-west, north and north-east.
_FORWARD_NEIGHBOUR_OFFSETS = [
    1,
    _GRID_ROW_STRIDE - 1,
    _GRID_ROW_STRIDE,
    _GRID_ROW_STRIDE + 1,
]


def location_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group non-empty 0.1-degree grid cells into connected regions, with cell, location and registration counts."""
    registration_counts = (
        read_table(spark, data_dir, "fact_user_registrations")
        .groupBy("location_key")
        .count()
    )
    cell_id = floor(col("latitude") * CELLS_PER_DEGREE) * _GRID_ROW_STRIDE + floor(
        col("longitude") * CELLS_PER_DEGREE
    )
    cells = materialize(
        _read_geocoded_locations(spark, data_dir)
        .join(registration_counts, "location_key", "left")
        .groupBy(cell_id.cast("long").alias("node"))
        .agg(
            F.min("location_key").alias("first_key"),
            count("*").alias("locations"),
            F.sum("count").alias("count"),
        )
    )
    edges = (
        cells.select(
            col("node").alias("source"),
            explode(lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("offset"),
        )
        .select("source", (col("source") + col("offset")).alias("target"))
        .join(cells.select(col("node").alias("target")), "target", "left_semi")
    )
    return (
        cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("region"))
        .agg(
            F.min("first_key").alias("region_key"),
            count("*").alias("cells"),
            F.sum("locations").alias("locations"),
            coalesce(F.sum("count"), lit(0)).alias("registrations"),
        )
        .drop("region")
    )


def location_market_centres(
    spark: SparkSession, data_dir: str, markets: int = 16, path: str | None = None
) -> DataFrame:
    """Cluster locations into markets and assign each location to its nearest centroid.

    The centroids are written to ``path``, which defaults to a scratch workspace.
    """
    locations = _read_geocoded_locations(spark, data_dir)
    centroids = overwrite_table(
        fit_centroids(locations, markets).coalesce(1),
        path or Workspace(spark, "markets").path,
    )
    return assign_centroids(locations, centroids).drop("latitude", "longitude")


def nearest_location(
    spark: SparkSession, data_dir: str, radius_m: int = 1_000
) -> DataFrame:
    """Find each location's nearest neighbour within the radius. It may be the same place under another address."""
    return nearest_neighbours(
        _read_geocoded_locations(spark, data_dir), "location_key", radius_m
    )


def _read_geocoded_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    locations = read_table(spark, data_dir, "dim_locations").select(
        "location_key", "latitude", "longitude"
    )
    return locations.filter(is_valid_coordinate("latitude", "longitude"))
