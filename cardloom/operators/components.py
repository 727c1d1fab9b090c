"""Connected components of a graph given as a DataFrame of edges.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Paths shrink geometrically and the edge count never increases. Neighbours are
aggregated rather than collected into lists, so a high-degree node costs no more than its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.sources.scratch import materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges_df`` has two node columns; edge direction is ignored.
    """
    node_cols = ", ".join(edges_df.columns)
    edges = edges_df.selectExpr(
        f"greatest({node_cols}) as node", f"least({node_cols}) as root"
    )
    edges = materialize(edges.filter("node != root").distinct(), "links")
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) as least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    root_minima = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, root_minima, "root").selectExpr(
        "node", "coalesce(least, root) as root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), "node", "inner")
    return joined.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) as (id, has_lesser)"
    )
    node_status = endpoints.groupBy("id").agg(
        F.expr("any(has_lesser) and count(1) > 1 as is_tangled")
    )
    return node_status.filter("is_tangled").isEmpty()
