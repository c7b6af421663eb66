"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is logarithmic in the length of the longest path. Each
step is a pre-aggregated minimum and a join, so no task collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.frames import broadcast_if_small
from kerbside.workspace import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``root``.

    ``pairs`` is an edge list with two columns of node IDs. Nodes that are their own root are omitted.
    """
    src, dst = pairs.columns
    edges = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges = checkpoint(edges.filter("node != root").distinct())
        nodes = checkpoint(_find_min_neighbours(edges))
        if nodes.filter("unsettled").isEmpty():
            return edges
        edges = _small_star(checkpoint(_large_star(edges, nodes)))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find the minimum of each node and its neighbours, and flag nodes that haven't converged.

    A node has converged if it has no smaller neighbour, or exactly one neighbour.
    """
    endpoints = edges.selectExpr("explode(array(node, root)) AS end", "root")
    return endpoints.groupBy("end").agg(
        F.min("root").alias("smallest"),
        F.expr("min(root) < end AND count(*) > 1").alias("unsettled"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    unconverged = nodes.filter("unsettled").selectExpr("end AS root", "smallest")
    joined = edges.join(broadcast_if_small(unconverged), "root", "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    parents = checkpoint(
        edges.groupBy("node").agg(
            F.min("root").alias("smallest"), F.max("root").alias("largest")
        )
    )
    multi_parent_nodes = broadcast_if_small(
        parents.filter("smallest != largest").drop("largest")
    )
    parent_edges = edges.join(multi_parent_nodes, "node").select("root", "smallest")
    return parents.selectExpr("node", "smallest AS root").union(parent_edges)
