"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from tractwise.llm.scratch import store_with_metrics
from tractwise.operators.relational import aggregate, skew_safe_join, project


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` has columns ``a`` and ``b`` of any orderable type. No step increases the edge count or
    collects a node's neighbours. Iterates until convergence, about log n times for a path graph.
    """
    directed_edges = project(
        pairs.filter("a != b"), node="greatest(a, b)", parent="least(a, b)"
    )
    edges, metrics = store_with_metrics(directed_edges.distinct(), moved="count(*)")
    while metrics["moved"]:
        edges, metrics = store_with_metrics(
            _small_star(_large_star(edges)), moved="count_if(moved)"
        )
    return project(edges, "node", root="parent")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its current parent, if there is one."""
    min_parents = project(
        aggregate(edges, ["node"], lowest="min(parent)"), "lowest", parent="node"
    )
    return project(
        skew_safe_join(edges.select("node", "parent"), min_parents, ["parent"]),
        "node",
        parent="coalesce(lowest, parent)",
        moved="lowest IS NOT NULL",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    reparented_edges = project(
        edges.join(aggregate(edges, ["node"], lowest="min(parent)"), "node"),
        node="IF(parent = lowest, node, parent)",
        parent="lowest",
        moved="moved OR parent != lowest",
    )
    return aggregate(reparented_edges, ["node", "parent"], moved="bool_or(moved)")
