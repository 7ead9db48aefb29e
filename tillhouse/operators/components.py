"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows with the logarithm of the path length and the edge list never grows. Each step is a per-node
minimum and a join, so a node with millions of neighbours is never collected into a single task.
"""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, given undirected edges (`a`, `b`).

    That smallest node is the `root`; it has no row of its own.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if the target has one."""
    parents = aggregate_by(edges, ["node AS root"], parent="min(root)")
    return lookup(edges, parents, "root").selectExpr(
        "node", "coalesce(parent, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    parents = aggregate_by(edges, ["node"], parent="min(root)")
    return (
        lookup(edges, parents, "node")
        .selectExpr("IF(root = parent, node, root) AS node", "parent AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge in either direction."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = aggregate_by(
        endpoints, ["node"], points="bool_or(points)", links="count(*)"
    )
    return degrees.filter("points AND links > 1").isEmpty()
