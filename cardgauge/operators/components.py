"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each iteration shortens
paths by a constant factor and never adds edges, so long paths need only logarithmically many iterations.
A high-degree node's neighbours are never collected: its minimum neighbour is aggregated and joined back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardgauge.operators.joins import lookup
from cardgauge.sources.scratch import restage, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``edges`` (a, b) to its ``root``, the minimum node in its component.

    Roots and nodes with no edge to another node are omitted from the result.
    """
    directed_edges = stage(
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_forest_of_stars(directed_edges):
        directed_edges = restage(
            directed_edges, _small_star(_large_star(directed_edges))
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("onward")
    )
    return lookup(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(onward, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        lookup(edges, min_neighbours, "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge, and no node with one is another node's root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, outgoing)")
    degrees = endpoints.groupBy("member").agg(
        F.expr("sum(outgoing) AS outgoing"), F.expr("count(*) AS degree")
    )
    return degrees.where("outgoing > 0 AND degree > 1").isEmpty()
