"""Connected components of a graph.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It takes about log n iterations even for a long chain, never
increases the edge count, and never collects a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marketmart.operators.joins import lookup_join
from marketmart.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Roots and isolated nodes get no output row.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    current_edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        release(previous_edges)
    return current_edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = lookup_join(edges, _find_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
