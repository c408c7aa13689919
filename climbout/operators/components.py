"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count and needs only about log(n) iterations, even on a long chain. Each step is
an aggregation and a join, so a high-degree node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.operators.skew import skew_safe_lookup_join
from climbout.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    endpoint_cols = edges_df.columns
    graph_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    graph_df = materialize(graph_df.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(graph_df):
        graph_df = materialize(_small_star(_large_star(graph_df)))
    return graph_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = skew_safe_lookup_join(edges_df, min_neighbour_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = skew_safe_lookup_join(edges_df, min_neighbour_df, ["node"])
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("is_upper") == 1) & (F.col("links") > 1)).isEmpty()
