"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and a path of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stashlens.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from stashlens.workspace import IterationCheckpointer


def connected_components(raw_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each connected ``node`` with ``component``, the smallest node reachable from it.

    Edges are undirected. Self-loops and edges with a null endpoint are ignored.
    """
    checkpointer = IterationCheckpointer()
    # Invariant: every edge points from a node to a smaller neighbour.
    edges = checkpointer.store(
        raw_edges.filter(F.col(src) != F.col(dst))
        .select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        hot_nodes = find_hot_keys(_symmetrize_edges(edges), "node")
        edges = checkpointer.store(
            _small_star(_large_star(edges, hot_nodes), hot_nodes).distinct()
        )
    members = edges.select("node", F.col("neighbour").alias("component"))
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "neighbour").union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    is_unconverged = (F.count("*") > 1) & (F.min("neighbour") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
    )
    return nodes.filter("is_unsettled").isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "neighbour")
    return salted_lookup_join(edges, min_neighbours, "neighbour", hot=hot_nodes).select(
        "node", F.coalesce("smallest", "neighbour").alias("neighbour")
    )


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    is_smallest = F.col("neighbour") == F.col("smallest")
    return salted_lookup_join(
        edges, _smallest_neighbours(edges), "node", hot=hot_nodes
    ).select(
        F.when(is_smallest, F.col("node")).otherwise(F.col("neighbour")).alias("node"),
        F.col("smallest").alias("neighbour"),
    )
