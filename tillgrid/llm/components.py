"""Compute connected components with the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum, which benefits from partial aggregation, followed by a join whose skewed keys are
split by adaptive query execution. Adjacency lists are never collected, and each iteration is written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.frames import prepare_for_skew_join, store


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Edge direction, duplicate edges, self-loops and edges to null are ignored.
    """
    pairs_df = links.toDF("a", "b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges_df = store(pairs_df.filter(F.col("high") != F.col("low")))
    while True:
        edges_df = store(_small_star(_large_star(edges_df)).distinct())
        if _is_star_forest(edges_df):
            return edges_df.toDF("node", "root")


def _get_min_neighbours(edges_df: DataFrame, node_column: str) -> DataFrame:
    return prepare_for_skew_join(
        edges_df.groupBy("high").agg(F.min("low")).toDF(node_column, "smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(_get_min_neighbours(edges_df, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = edges_df.join(_get_min_neighbours(edges_df, "high"), "high")
    source_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(source_node.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return (
        degrees_df.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0
    )
