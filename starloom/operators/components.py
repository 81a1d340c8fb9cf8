"""Connected components of a graph stored as an edge list.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) until every component is a star rooted at its minimum node. Neither step increases the
edge count, and the number of iterations is logarithmic in path length. Adjacency lists are never
collected: each node's minimum neighbour is aggregated and joined back, salting high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from starloom.operators.skew import salted_join
from starloom.sources.storage import ScratchTables, materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return one row per ``node`` that has an edge (``source``, ``target``) to another node.

    ``component`` is the smallest reachable node, including the node itself.
    """
    edges_df = input_edges_df.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    with ScratchTables(input_edges_df.sparkSession, "components") as scratch:
        edges_df, converged = (
            scratch.keep(edges_df.filter(col("high") != col("low")).distinct()),
            False,
        )
        while not converged:
            edges_df = scratch.keep(_small_star(scratch.keep(_large_star(edges_df))))
            converged = _is_star_forest(edges_df)
        roots_df = edges_df.select("low").distinct().select("low", "low")
        return materialize(edges_df.union(roots_df).toDF("node", "component"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return salted_join(edges_df, min_neighbours_df, ["low"], "left", ["high"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = salted_join(
        edges_df, _min_neighbours(edges_df), ["high"], "inner", ["low"]
    )
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = (
        edges_df.select("high", lit(True))
        .union(edges_df.select("low", lit(False)))
        .toDF("node", "has_lesser")
    )
    not_converged = bool_or("has_lesser") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
