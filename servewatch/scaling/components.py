"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice it converges in a
logarithmic number of iterations regardless of graph diameter, and the edge count never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from servewatch.runtime.workspace import materialize
from servewatch.scaling.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the (``node``, ``other``) edge list to its ``root``, the minimum node of its component.

    The roots themselves get no row. Node IDs may be of any orderable Spark type.
    """
    oriented_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edges = edges.selectExpr("other AS node", "node AS greater")
    joined_df = lookup_join(
        reversed_edges, _min_neighbours(edges), ["node"], "left", spread_by=["greater"]
    )
    return joined_df.selectExpr("greater AS node", "coalesce(least, node) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges), ["node"], spread_by=["other"]
    )
    return joined_df.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either points to a single root or is a root with no outgoing edges."""
    edge_endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS points), struct(other AS id, 0 AS points)))"
    )
    degrees = edge_endpoints.groupBy("id").agg(
        F.sum("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points > 0 AND links > 1").isEmpty()
