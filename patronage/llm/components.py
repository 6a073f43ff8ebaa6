"""Connected components by alternating large-star and small-star steps, in a logarithmic number of passes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from patronage.sources.storage import materialize, materialize_with_count

# The session's shuffle partitions are sized for document text. Edges are much smaller and need far fewer tasks.
EDGES_PER_TASK = 1_000_000


def _min_neighbours(edges: DataFrame, key_col: str, num_partitions: int) -> DataFrame:
    # Materialize before the join so that adaptive execution can split the skewed partition of a high-degree node.
    return materialize(
        edges.groupBy(col("high").alias(key_col))
        .agg(F.min("low").alias("lowest"))
        .coalesce(num_partitions)
    )


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low", num_partitions), "low", "left")
    return materialize(
        joined.select("high", coalesce("lowest", "low").alias("low")).coalesce(
            num_partitions
        )
    )


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges, "high", num_partitions), "high")
    return materialize(
        joined.select(source, "lowest")
        .toDF("high", "low")
        .distinct()
        .coalesce(num_partitions)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    violates_star = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``high``, ``low``) edges to one edge from each node to the minimum node in its component.

    The minimum node has no row of its own.
    """
    edges, num_edges = materialize_with_count(edges.select("high", "low").distinct())
    num_partitions = max(
        math.ceil(num_edges / EDGES_PER_TASK),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    edges = edges.coalesce(num_partitions)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, num_partitions), num_partitions)
    return edges
