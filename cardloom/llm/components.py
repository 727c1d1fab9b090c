"""Connected components of a graph of documents or lines.

Edges between duplicates form many small or dense clusters. Each task first contracts a bounded
number of edges into stars, so the distributed algorithm needs only a few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardloom.llm.tasks import ColumnBatch, map_batches
from cardloom.operators.components import find_component_roots


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node of its component.

    ``edges_df`` must be materialized, with two non-null node columns of integers or structs of
    integers.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        if all_batches := list(batches):
            endpoints = pa.concat_arrays(pa.concat_batches(all_batches).columns)
            nodes, node_indices = _number(endpoints)
            roots = find_local_components(len(nodes), *np.split(node_indices, 2))
            is_leaf = roots != np.arange(len(nodes))
            yield {"node": nodes.filter(is_leaf), "root": nodes.take(roots[is_leaf])}

    shuffled_df = edges_df.toDF("node", "root").repartition(
        edges_df.count() // links_per_task + 1
    )
    return find_component_roots(
        map_batches(shuffled_df, contract_edges, shuffled_df.schema)
    )


def _number(nodes: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``nodes``, returning the sorted distinct nodes and each input's index."""
    fields = nodes.flatten() if pa.types.is_struct(nodes.type) else [nodes]
    keys = np.stack([field.to_numpy() for field in fields])
    order = np.lexsort(keys[::-1])
    is_first = np.append(True, (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0))
    node_indices = np.empty(len(order), np.int64)
    node_indices[order] = np.cumsum(is_first) - 1
    return nodes.take(order[is_first]), node_indices


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's component root, using a vectorized union-find.

    Hook each tree onto its smallest neighbour and compress paths until no edge spans two trees.
    """
    roots = np.arange(num_nodes)
    while (spans_trees := left != right).any():
        left = left[spans_trees]
        right = right[spans_trees]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
