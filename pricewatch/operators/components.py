"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Paths shrink geometrically, so the number of iterations is logarithmic in the component size. Each step is a
min aggregation per node plus a join; no task holds a node's adjacency list or a whole component in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from pricewatch.operators.joins import lookup
from pricewatch.sources.workspace import materialize, self_cleaning


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest ``node`` reachable from each row's node via the undirected edges ``(a, b)``."""
    labelled = lookup(nodes, _contract_to_stars(edges), ["node"])
    return labelled.withColumn("component", coalesce("parent", "node")).drop("parent")


@self_cleaning
def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` edges from each non-root node to its root, the smallest node in its component."""
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    parent_edges = materialize(directed_edges.distinct())
    while not _has_converged(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    joined = lookup(edges, _min_parents(edges), ["node"], "inner")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
