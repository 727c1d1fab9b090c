"""Cluster near-duplicate items that share buckets, without enumerating all pairs in a cluster.

Two items have an edge if they share a bucket, pass the sketch filter, and pass text verification.
A million near-duplicates have half a trillion edges, but a million are enough to connect them:

1. Split buckets into small cells and pick the highest-scoring candidate for each item. This
   connects nearly all of each component. Items with no candidate in a small bucket are pruned.
2. Only items outside their bucket's largest component need further checks. Compare them with the
   whole bucket, tile by tile, to find the items that have a candidate in another component.
3. Compare those items again, this time with their texts. Each text is shuffled once per tile,
   however many candidates it has there, and a tile emits only edges.

Every candidate pair is then either connected or rejected by text verification, so the clusters are
exactly the connected components of the full graph. Pairs that pass the sketch filter but fall below
the threshold must all be verified, so runtime is quadratic in the size of such a set of items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import rebatch_arrays, chunk_by_weight, concat_ranges
from cardloom.llm.buckets import find_shared_buckets
from cardloom.llm.components import find_connected_components, find_local_components
from cardloom.llm.tasks import (
    SLICE_BYTES,
    ColumnBatch,
    map_batches,
    map_texts,
    rebatch_by_key,
)
from cardloom.operators.joins import lookup_join, probably_among
from cardloom.session import get_shuffle_partitions
from cardloom.sources.scratch import Store

CELL_ITEMS = 256
TILE_ITEMS = 2048
TILE_BYTES = 8 << 20
FIRST_ALLOWANCE = 16
_PAIRS_PER_BATCH = 1 << 16

# Query row indices, target row indices, and the score of each pair.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CellBatch:
    """A batch of complete cells, sorted by ``cell``.

    ``asking`` holds the query row indices and ``answering`` the target row indices.
    """

    cell: np.ndarray
    sketches: pa.Array
    asking: np.ndarray
    answering: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> CellBatch:
        role_indices = (np.flatnonzero(rows[role]) for role in ("asks", "answers"))
        return cls(rows["cell"].to_numpy(), rows["sketch"], *role_indices)

    def askers(self) -> Iterator[np.ndarray]:
        """Split the query rows into batches with a bounded number of query-target pairs."""
        return chunk_by_weight(
            self.asking, self._answers(self.asking)[1], _PAIRS_PER_BATCH
        )

    def encounters(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches that pair each query row with every target row in its cell."""
        for queries in self.askers():
            starts, counts = self._answers(queries)
            yield np.repeat(queries, counts), self.answering[
                concat_ranges(starts, counts)
            ]

    def _answers(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        target_cells = self.cell[self.answering]
        query_cells = self.cell[queries]
        starts = np.searchsorted(target_cells, query_cells)
        return starts, np.searchsorted(target_cells, query_cells, "right") - starts


@dataclass(frozen=True)
class Linker:
    """Link near-duplicates using pluggable candidate search and verification.

    ``search`` yields the pairs that pass the sketch filter, with all pairs for a query row in the
    same batch. It may receive items that share no bucket, and must be symmetric.
    ``confirm`` verifies text pairs in batches of about ``slice_bytes``. ``texts_of`` returns the
    ``text`` of every requested ``node``, and may include additional nodes.
    """

    search: Callable[[CellBatch], Iterator[Pairs]]
    confirm: Callable[[pa.Array, pa.Array], np.ndarray]
    texts_of: Callable[[DataFrame], DataFrame]
    store: Store
    slice_bytes: int = SLICE_BYTES

    def roots(
        self, items: DataFrame, known_edges: DataFrame | None = None
    ) -> DataFrame:
        """Map each non-root ``node`` to its ``root``, the smallest node in its component.

        ``items`` is a materialised table of ``node``, ``sketch``, ``buckets`` (a numeric array) and
        ``tag`` (a content hash). ``known_edges`` (``node``, ``other``) need no verification.
        """
        return self.connect(self._members(items), known_edges)

    def connect(
        self, members: DataFrame, known_edges: DataFrame | None = None
    ) -> DataFrame:
        """Compute ``roots`` from the output of ``get_bucket_members``, which is read only once."""
        candidates = self.store(
            _find_initial_candidates(_first_cells(members), self.search)
        )
        candidates_by_node = candidates.filter("promise is not null").groupBy("node")
        best_pairs = candidates_by_node.agg(
            F.expr("max(struct(promise, other)).other as other")
        )
        edges = self._confirmed(self.store(best_pairs.select(*_ordered_edge_columns())))
        roots = find_connected_components(
            self.store(edges if known_edges is None else edges.unionByName(known_edges))
        )

        unresolved = self.store(
            _find_unresolved_items(
                _build_comparison_tiles(_labelled(candidates, roots)), self.search
            )
        )
        if unresolved.isEmpty():
            return roots
        texts = self.texts_of(unresolved.select("node")).distinct()
        with_text = self.store(
            lookup_join(unresolved, texts, "node").fillna("", "text")
        )
        weight_expr = (
            f"greatest(1, octet_length(text) div {max(TILE_BYTES // TILE_ITEMS, 1)})"
        )
        process_partition = partial(
            _find_spanning_edges,
            self.search,
            self.confirm,
            self.slice_bytes,
            FIRST_ALLOWANCE,
        )
        spanning_edges = map_batches(
            _repartition_tiles(_build_comparison_tiles(with_text, weight_expr)),
            process_partition,
            roots.schema,
        )
        return find_connected_components(self.store(roots.union(spanning_edges)))

    def links(self, items: DataFrame) -> DataFrame:
        """Return every edge as ``node`` < ``other``, tiling with each item as its own component."""
        members = self.store(self._members(items))
        singletons = _labelled(
            members, items.selectExpr("node", "node as root").filter("false")
        )
        candidates = _find_cross_group_candidates(
            _build_comparison_tiles(singletons), self.search
        )
        return self._confirmed(
            self.store(candidates.select(*_ordered_edge_columns()).distinct())
        )

    def _members(self, items: DataFrame) -> DataFrame:
        buckets = self.store(deduplicate_buckets(find_shared_buckets(items)))
        entries = items.select("node", F.explode("buckets").alias("bucket"))
        filtered_entries = probably_among(entries, buckets, "bucket")
        merged_buckets = self.store(
            rebucket_by_anchor(filtered_entries, buckets, "node")
        )
        return get_bucket_members(
            merged_buckets,
            probably_among(items, merged_buckets, "node"),
            "node",
            self.store,
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        endpoints = pairs.selectExpr("explode(array(node, other)) as node")
        texts = self.texts_of(endpoints).distinct()
        other_texts = texts.selectExpr("node as other", "text as other_text")
        with_node_text = lookup_join(pairs, texts, "node")
        confirm = self.confirm
        checked_pairs = map_texts(
            lookup_join(with_node_text, other_texts, "other"),
            lambda left, right: {"is_link": confirm(left, right)},
            "is_link boolean",
            texts=["text", "other_text"],
            slice_bytes=self.slice_bytes,
        )
        return checked_pairs.filter("is_link").drop("is_link")


def deduplicate_buckets(shared_buckets: DataFrame) -> DataFrame:
    """Keep one ``bucket`` and its ``anchor`` per distinct item set from ``find_shared_buckets``."""
    return (
        shared_buckets.groupBy("anchor", "others")
        .agg(F.expr("min(bucket) as bucket"))
        .drop("others")
    )


def rebucket_by_anchor(entries: DataFrame, buckets: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` of each item in ``buckets`` once per anchor, its new ``bucket``.

    Near-duplicates share hundreds of buckets. To avoid shuffling a sketch to each one, buckets
    with the same ``anchor`` (the item with the smallest hash) are merged.
    """
    with_anchor = lookup_join(entries, buckets, "bucket", "inner")
    return with_anchor.selectExpr("anchor as bucket", key).distinct()


def get_bucket_members(
    merged_buckets: DataFrame, items: DataFrame, key: str, store: Store
) -> DataFrame:
    """Join materialised ``rebucket_by_anchor`` rows to items and per-bucket ``cells`` counts."""
    cell_counts = merged_buckets.groupBy("bucket").agg(
        F.expr(f"ceil(count(1) / {CELL_ITEMS}) as cells")
    )
    with_cell_counts = lookup_join(
        merged_buckets, store(cell_counts.filter("cells > 1")), "bucket"
    ).fillna(1, "cells")
    return with_cell_counts.join(items.select("node", "tag", "sketch"), key)


def _ordered_edge_columns() -> list[Column]:
    return [
        F.expr("least(node, other) as node"),
        F.expr("greatest(node, other) as other"),
    ]


def _first_cells(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into cells, replicating the anchor to all to connect them."""
    parts_expr = "if(tag = bucket, sequence(0, cells - 1), array(pmod(xxhash64(tag, bucket), cells)))"
    return members.selectExpr("*", f"explode({parts_expr}) as part").selectExpr(
        "xxhash64(bucket, part) as cell",
        "bucket",
        "node",
        "tag",
        "sketch",
        "cells > 1 as is_cut",
        "tag = bucket and part > 0 as is_guest",
    )


def _find_initial_candidates(
    cells: DataFrame, search: Callable[[CellBatch], Iterator[Pairs]]
) -> DataFrame:
    """Return members that may have an edge, each with its best lower-tag ``other``, if any.

    Most bucket collisions are false positives. A member is dropped if it was compared with its
    entire bucket and has no candidate.
    """
    passthrough_cols = "bucket", "node", "sketch"

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for rows in rebatch_by_key(batches, "cell"):
            tags = rows["tag"].to_numpy()
            row_idx = np.arange(len(rows))
            keep_mask = np.array(rows["is_cut"])
            best_idx = row_idx.copy()
            best_scores = np.zeros(len(rows))
            cell_batch = CellBatch(
                rows["cell"].to_numpy(), rows["sketch"], row_idx, row_idx
            )
            for left, right, scores in search(cell_batch):
                keep_mask[left[left != right]] = keep_mask[right[left != right]] = True
                pair_idx = np.flatnonzero(tags[left] > tags[right])
                pair_idx = pair_idx[
                    np.lexsort(
                        (tags[right[pair_idx]], -scores[pair_idx], left[pair_idx])
                    )
                ]
                pair_idx = pair_idx[np.diff(left[pair_idx], prepend=-1) != 0]
                best_idx[left[pair_idx]], best_scores[left[pair_idx]] = (
                    right[pair_idx],
                    scores[pair_idx],
                )
            output_idx = np.flatnonzero(keep_mask & ~np.asarray(rows["is_guest"]))
            is_unmatched = best_idx[output_idx] == output_idx
            yield {
                **{name: rows[name].take(output_idx) for name in passthrough_cols},
                "other": rows["node"].take(best_idx[output_idx]),
                "promise": pa.array(best_scores[output_idx], mask=is_unmatched),
            }

    schema = cells.selectExpr(
        *passthrough_cols, "node as other", "0d as promise"
    ).schema
    return map_batches(
        cells.repartition("cell").sortWithinPartitions("cell"),
        process_partition,
        schema,
    )


def _labelled(members: DataFrame, roots: DataFrame) -> DataFrame:
    label = F.xxhash64(F.coalesce("root", "node")).alias("label")
    return lookup_join(members, roots, "node").select("bucket", "node", label, "sketch")


def _build_comparison_tiles(labelled: DataFrame, weight_expr: str = "1") -> DataFrame:
    """Build tiles comparing the items outside a bucket's largest component with the whole bucket.

    A bucket whose weight exceeds ``TILE_ITEMS`` is split into parts of about that weight, with the
    largest component's parts last. A tile pairs one of the other parts with itself or a later part.
    """
    component_weights = labelled.groupBy("bucket", "label").agg(
        F.expr(f"sum({weight_expr}) as weight")
    )
    agg_exprs = (
        "max(struct(weight, label)) as largest",
        "sum(weight) - max(weight) as strays",
    )
    fits_one_tile = f"strays + largest.weight <= {TILE_ITEMS}"
    unresolved_buckets = (
        component_weights.groupBy("bucket")
        .agg(*map(F.expr, agg_exprs))
        .filter("strays > 0")
        .selectExpr(
            "bucket",
            "largest.label as largest",
            f"ceil(strays / {TILE_ITEMS}) as first_parts",
            f"if({fits_one_tile}, 0, ceil(largest.weight / {TILE_ITEMS})) as later_parts",
        )
    )
    first_part_expr = "pmod(hash(node), first_parts)"
    later_part_expr = "first_parts + pmod(hash(node), later_parts)"
    part_expr = f"if(label != largest or later_parts = 0, {first_part_expr}, {later_part_expr}) as own"
    paired_part_expr = "explode(sequence(0, first_parts + if(label = largest, 0, later_parts) - 1)) as met"
    return (
        lookup_join(labelled, unresolved_buckets, "bucket", "inner")
        .selectExpr("*", part_expr, paired_part_expr)
        .selectExpr(
            *labelled.columns,
            "xxhash64(bucket, least(own, met), greatest(own, met)) as cell",
            "label != largest and own <= met as asks",
            "own >= met as answers",
        )
    )


def _repartition_tiles(tiles: DataFrame) -> DataFrame:
    """Repartition tiles with an explicit count so Spark does not coalesce small partitions.

    A tile's size does not reflect its compute cost. The count is kept low because few items reach
    this stage, and pairs are compared more efficiently when a task has more of them.
    """
    shuffle_partitions = get_shuffle_partitions(tiles.sparkSession)
    sc = tiles.sparkSession.sparkContext
    n_partitions = min(
        shuffle_partitions, max(shuffle_partitions // 4, 2 * sc.defaultParallelism)
    )
    return tiles.repartition(n_partitions, "cell").sortWithinPartitions("cell")


def _iter_cross_group_pairs(
    rows: pa.RecordBatch,
    search: Callable[[CellBatch], Iterator[Pairs]],
    groups: np.ndarray,
) -> Iterator[Pairs]:
    """Yield batches of distinct candidate pairs whose rows are in different ``groups``."""
    is_query = np.asarray(rows["asks"])

    def filter_unresolved(
        left: np.ndarray, right: np.ndarray, scores: np.ndarray
    ) -> Pairs:
        is_unresolved = (groups[left] != groups[right]) & (
            (left < right) | ~is_query[right]
        )
        return left[is_unresolved], right[is_unresolved], scores[is_unresolved]

    return rebatch_arrays(
        (filter_unresolved(*pairs) for pairs in search(CellBatch.of(rows))),
        _PAIRS_PER_BATCH,
    )


def _find_unresolved_items(
    tiles: DataFrame, search: Callable[[CellBatch], Iterator[Pairs]]
) -> DataFrame:
    """Return the items that have a candidate in another component of the same bucket."""
    schema = tiles.select("bucket", "node", "label", "sketch").schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for rows in rebatch_by_key(batches, "cell"):
            has_candidate = np.zeros(len(rows), bool)
            for left, right, _ in _iter_cross_group_pairs(
                rows, search, rows["label"].to_numpy()
            ):
                has_candidate[left] = has_candidate[right] = True
            yield {name: rows[name].filter(has_candidate) for name in schema.names}

    return map_batches(_repartition_tiles(tiles), process_partition, schema).distinct()


def _find_spanning_edges(
    search: Callable[[CellBatch], Iterator[Pairs]],
    confirm: Callable[[pa.Array, pa.Array], np.ndarray],
    slice_bytes: int,
    allowance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield edges that give the tiles the same connected components as their full edge set.

    Each item's top ``allowance`` candidates are verified first. Pairs that are already connected
    are skipped.
    """
    for rows in rebatch_by_key(batches, "cell"):
        nodes, texts = rows["node"], rows["text"]
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        _, representatives, groups = np.unique(
            rows["label"], return_index=True, return_inverse=True
        )
        for left, right, scores in _iter_cross_group_pairs(rows, search, groups):
            order = np.lexsort((-scores, left))
            is_top_k = concat_ranges(0, np.bincount(left)) < allowance
            order = np.append(order[is_top_k], order[~is_top_k])
            for pairs in chunk_by_weight(
                order, sizes[left[order]] + sizes[right[order]], slice_bytes
            ):
                pairs = pairs[groups[left[pairs]] != groups[right[pairs]]]
                if len(pairs):
                    pairs = pairs[
                        confirm(texts.take(left[pairs]), texts.take(right[pairs]))
                    ]
                    endpoints = groups[left[pairs]], groups[right[pairs]]
                    groups[:] = find_local_components(len(representatives), *endpoints)[
                        groups
                    ]
        merged_idx = representatives[
            representatives[groups[representatives]] != representatives
        ]
        yield {
            "node": nodes.take(merged_idx),
            "root": nodes.take(representatives[groups[merged_idx]]),
        }


def _find_cross_group_candidates(
    tiles: DataFrame, search: Callable[[CellBatch], Iterator[Pairs]]
) -> DataFrame:
    """Return the candidate pairs (``node``, ``other``) that span different components."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for rows in rebatch_by_key(batches, "cell"):
            for left, right, _ in _iter_cross_group_pairs(
                rows, search, rows["label"].to_numpy()
            ):
                yield {
                    "node": rows["node"].take(left),
                    "other": rows["node"].take(right),
                }

    schema = tiles.selectExpr("node", "node as other").schema
    return map_batches(
        tiles.repartition("cell").sortWithinPartitions("cell"),
        process_partition,
        schema,
    )
