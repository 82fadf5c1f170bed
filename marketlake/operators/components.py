"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import skew_join
from marketlake.session import checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    rewired_edges = skew_join(edges, min_neighbours, ["high"]).select(
        source_node.alias("high"), F.col("lowest").alias("low")
    )
    return rewired_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, meaning any node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with the smallest node in its component as `root`.

    Root nodes themselves are omitted from the result.
    """
    endpoint_columns = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = checkpoint(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
