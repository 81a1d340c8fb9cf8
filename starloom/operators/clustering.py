"""Deterministic spherical k-means for geographic coordinates.

Spark first aggregates all points into weighted grid cells, which are clustered with several restarts
to avoid missing distant clusters. The best result is then refined on the full data until convergence.
Sums use decimal arithmetic, so the centroids do not depend on how the rows are partitioned.
"""

import math
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    floor,
    get,
    lit,
    shiftright,
    var_pop,
)

from starloom.functions.geo import unit_vector
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.storage import materialize

CENTROID_SCHEMA = "centre_id int, centre_latitude double, centre_longitude double"

# Maximum number of occupied cells. The finest grid within this limit is used, and it covers every point.
GRID_CELLS = 8_192
NUM_RESTARTS = 8
# Convergence tolerance: stop when an iteration reduces the sum of squared distances by less than this fraction.
MIN_GAIN = 0.01

_AXES = ("x", "y", "z")


def fit_centroids(points_df: DataFrame, k: int) -> DataFrame:
    """Fit at most ``k`` centroids to the ``latitude`` and ``longitude`` columns."""
    vectors_df = points_df.withColumns(unit_vector("latitude", "longitude")).select(
        *_AXES
    )
    cells = _aggregate_grid_cells(vectors_df)
    if not cells:
        return create_arrow_dataframe(points_df.sparkSession, [], CENTROID_SCHEMA)
    centroids = _select_initial_centroids(*_as_arrays(cells), k)
    while True:
        clusters = sorted(
            vectors_df.groupBy(_nearest(centroids).alias("centre"))
            .agg(*_cluster_aggregates())
            .collect()
        )
        sizes, sums = _as_arrays(clusters)
        prev_centroids, centroids = centroids[
            [cluster.centre for cluster in clusters]
        ], _to_unit_vectors(sums)
        prev_cost, cost = (
            2 * (sizes.sum() - (sums * positions).sum())
            for positions in (prev_centroids, centroids)
        )
        if prev_cost - cost <= MIN_GAIN * abs(prev_cost):
            break
    x, y, z = centroids.T
    coordinates = np.degrees(
        [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
    ).T.tolist()
    return create_arrow_dataframe(
        points_df.sparkSession,
        [
            (centroid_id, *lat_lon)
            for centroid_id, lat_lon in enumerate(sorted(coordinates))
        ],
        CENTROID_SCHEMA,
    )


def assign_centroids(points_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add the nearest centroid's columns to each point, given the output of :func:`fit_centroids`."""
    centroid_vector = unit_vector("centre_latitude", "centre_longitude")
    centroids = sorted(centroids_df.withColumns(centroid_vector).collect())
    if not centroids:
        return points_df.withColumns(
            {
                field.name: lit(None).cast(field.dataType)
                for field in centroids_df.schema
            }
        )
    nearest_index = _nearest(
        np.array([[centroid[axis] for axis in _AXES] for centroid in centroids])
    )
    return (
        points_df.withColumns(unit_vector("latitude", "longitude"))
        .withColumn("_nearest", nearest_index)
        .select(
            *points_df.columns,
            *(
                get(lit([centroid[name] for centroid in centroids]), "_nearest").alias(
                    name
                )
                for name in centroids_df.columns
            ),
        )
    )


def _aggregate_grid_cells(vectors_df: DataFrame) -> list[Row]:
    """Return the point count and coordinate sums per grid cell, using cells that are small relative to the data's spread."""
    stats = vectors_df.agg(
        *_cluster_aggregates(), sum(var_pop(axis) for axis in _AXES).alias("variance")
    ).first()
    if not stats.size:
        return []
    scale = 2.0 ** round(math.log2(max(stats.variance, 1e-20)) / 2)
    cell_keys = [
        floor(col(axis) / (scale / 16)).alias(f"cell_{axis}") for axis in _AXES
    ]
    fine_cells_df = materialize(
        vectors_df.groupBy(cell_keys).agg(*_cluster_aggregates())
    )
    for shift in count():
        coarse_keys = [shiftright(f"cell_{axis}", shift) for axis in _AXES]
        cells_df = fine_cells_df.groupBy(coarse_keys).agg(
            *(F.sum(name).alias(name) for name in ("size", *_AXES))
        )
        if cells_df.count() <= GRID_CELLS:
            return sorted(cells_df.collect())


def _select_initial_centroids(
    sizes: np.ndarray, sums: np.ndarray, k: int
) -> np.ndarray:
    points = _to_unit_vectors(sums)
    rng = np.random.default_rng(0)
    candidates = [
        _run_lloyd_iterations(_kmeans_plus_plus(points, sizes, k, rng), points, sums)
        for _ in range(NUM_RESTARTS)
    ]
    return min(
        candidates,
        key=lambda centroids: sizes @ _squared_distances(points, centroids).min(axis=1),
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample candidates in proportion to cost and keep the one that reduces it most."""
    selected = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_distances = _squared_distances(points, points[selected])[:, 0]
    while len(selected) < k and min_sq_distances.any():
        candidates = rng.choice(
            len(points),
            size=6,
            p=weights * min_sq_distances / (weights @ min_sq_distances),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances[:, None], _squared_distances(points, points[candidates])
        )
        best = (weights @ candidate_sq_distances).argmin()
        selected.append(candidates[best])
        min_sq_distances = candidate_sq_distances[:, best]
    return points[selected]


def _run_lloyd_iterations(
    centroids: np.ndarray, points: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    objective = -np.inf
    while True:
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        cluster_sums = np.array(
            [
                sums[assignments == cluster_id].sum(axis=0)
                for cluster_id in np.unique(assignments)
            ]
        )
        centroids = _to_unit_vectors(cluster_sums)
        prev_objective = objective
        objective = np.linalg.norm(cluster_sums, axis=1).sum()
        if objective <= prev_objective:
            return centroids


def _nearest(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to a row's ``x``, ``y`` and ``z``."""
    distance_exprs = (
        f"pow(x - {x:.17e}, 2) + pow(y - {y:.17e}, 2) + pow(z - {z:.17e}, 2)"
        for x, y, z in centroids
    )
    sq_distances = array(*map(expr, distance_exprs))
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")


def _cluster_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        *(F.sum(col(axis).cast("decimal(18,14)")).alias(axis) for axis in _AXES),
    ]


def _as_arrays(rows: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.array(
        [[row[name] for name in ("size", *_AXES)] for row in rows], dtype=float
    )
    return matrix[:, 0], matrix[:, 1:]


def _to_unit_vectors(sums: np.ndarray) -> np.ndarray:
    """Normalize vector sums to unit length. Zero vectors get an arbitrary fixed direction."""
    sums = np.where(sums.any(axis=1, keepdims=True), sums, 1.0)
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
