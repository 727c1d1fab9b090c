"""Exact Jaccard self-join on documents' word shingles, using R-trees over count vectors.

A single tree for the corpus would not fit in a task, so documents are first bucketed by prefix
filtering. Under a global shingle order, two similar sets must share a pair of adjacent shingles
in their prefixes, and each such pair is a bucket key. Frequent shingles sort last, so boilerplate
does not skew the buckets. Within a bucket the trees prune nearly all pairs, and the remaining
candidates are verified against their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    from_binary,
    concat_ranges,
    sort_segments,
    to_binary,
)
from cardloom.llm.count_tree import MAX_COUNT, CountTree, Points
from cardloom.llm.linking import CellBatch, Pairs
from cardloom.llm.near_copies import NearDuplicateSearch
from cardloom.llm.tasks import ColumnBatch, map_texts
from cardloom.llm.words import SimilarityConfig

_MIN_GROUPS = 256
# Shingle order only affects performance, so a fixed-size frequency table is sufficient.
_FREQUENT_SHINGLES = 1 << 17
_SLOT_BITS = 22
_COUNT_BATCH_BYTES = 4 << 20


def jaccard_components(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of the Jaccard similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) per row.
    Two documents are linked if they meet the ``likeness`` threshold, with no false negatives.
    Shingles are compared by 64-bit hash, and a text with too few words forms a single shingle.

    Null texts and texts without words are never linked. Rows with a null id are not linked either
    and get a null component. Rows with the same id share a component. Other columns are ignored,
    and empty input returns no rows.
    """
    return _build_jaccard_search(docs, likeness).components(docs)


def find_jaccard_pairs(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the pairs linked by ``jaccard_components``, in ``NearDuplicateSearch.pairs`` format.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer
    ``jaccard_components`` when cluster membership is enough.
    """
    return _build_jaccard_search(docs, likeness).pairs(docs)


def _build_jaccard_search(
    docs: DataFrame, likeness: SimilarityConfig
) -> NearDuplicateSearch:
    if likeness.threshold <= 0.5:
        raise ValueError("the buckets hold all links only for a threshold above a half")
    sketch_fn = partial(
        _compute_sketches, likeness, _estimate_shingle_frequencies(docs, likeness)
    )
    sketch_type = "struct<size: long, counts: binary>"
    return NearDuplicateSearch(
        likeness, sketch_fn, sketch_type, partial(_find_candidate_pairs, likeness)
    )


def _estimate_shingle_frequencies(
    docs: DataFrame, likeness: SimilarityConfig
) -> np.ndarray:
    """Build a table of log document frequencies, indexed by the high bits of the shingle hash.

    Rare shingles map to 0. Each batch reports only shingles found in at least three of its texts.
    """

    def count_frequent_shingles(texts: pa.Array) -> ColumnBatch:
        shingles = np.sort(likeness.sets(texts)[0])
        frequent, counts_minus_two = np.unique_counts(
            shingles[2:][shingles[2:] == shingles[:-2]]
        )
        return {"shingle": frequent.view(np.int64), "texts": counts_minus_two + 2}

    schema = "shingle long, texts long"
    batch_counts = map_texts(
        docs.select("text"),
        count_frequent_shingles,
        schema,
        slice_bytes=_COUNT_BATCH_BYTES,
    )
    total_counts = batch_counts.groupBy("shingle").agg(F.expr("sum(texts) as texts"))
    # Each partition emits its own top-k rows, so the partition count must be fixed as well.
    top_shingles = (
        total_counts.repartition(8)
        .orderBy(F.desc("texts"), "shingle")
        .limit(_FREQUENT_SHINGLES)
    )
    shingles, doc_counts = (
        column.to_numpy() for column in top_shingles.toArrow().columns
    )
    commonness = np.zeros(1 << _SLOT_BITS, np.uint8)
    slots = shingles.view(np.uint64) >> 64 - _SLOT_BITS
    np.maximum.at(commonness, slots, (4 * np.log2(doc_counts)).astype(np.uint8))
    return commonness


def _compute_sketches(
    likeness: SimilarityConfig,
    commonness: np.ndarray,
    shingles: np.ndarray,
    bounds: np.ndarray,
) -> ColumnBatch:
    sizes = np.diff(bounds)
    sketch = pa.record_batch(
        {"size": sizes, "counts": _build_count_vectors(shingles, sizes)}
    )
    buckets = _compute_prefix_buckets(likeness, commonness, shingles, bounds)
    return {"sketch": sketch.to_struct_array(), "buckets": buckets}


def _build_count_vectors(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Count each set's shingles per hash group.

    The number of groups is a power of two that grows with the set, to keep the bound tight.
    """
    num_groups = 1 << np.log2(np.maximum(sizes, _MIN_GROUPS)).astype(np.int64)
    bounds = counts_to_offsets(num_groups)
    group_indices = shingles.view(np.int64) & np.repeat(num_groups - 1, sizes)
    counts = np.bincount(
        np.repeat(bounds[:-1], sizes) + group_indices, minlength=bounds[-1]
    )
    return to_binary(np.minimum(counts, MAX_COUNT).astype(np.uint8), bounds)


def _compute_prefix_buckets(
    likeness: SimilarityConfig,
    commonness: np.ndarray,
    shingles: np.ndarray,
    bounds: np.ndarray,
) -> pa.Array:
    """Compute bucket keys by hashing each shingle in a set's prefix with its predecessor.

    Unrelated texts often share a shingle by chance, but rarely an adjacent pair. A shingle missing
    from the other set breaks two of these pairs, and one found only in the other set breaks one.
    At most ``2 * (1 - threshold) * size`` pairs break, so taking one more guarantees a shared key.
    """
    slots = (shingles >> 64 - _SLOT_BITS).view(np.int64)
    sort_keys = commonness[slots].astype(np.uint64) << 56 | shingles >> 8
    sort_segments(sort_keys, bounds)
    sizes, (numerator, denominator) = np.diff(bounds), likeness.ratio
    prefix_lengths = np.minimum(
        2 * (denominator - numerator) * sizes // denominator + 1, sizes
    )
    prefixes = sort_keys[concat_ranges(bounds[:-1], prefix_lengths)]
    bucket_keys = (
        prefixes
        + np.roll(prefixes, 1)
        * (concat_ranges(0, prefix_lengths) > 0)
        * GOLDEN_RATIO_64
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(prefix_lengths), bucket_keys.view(np.int64)
    )


def _find_candidate_pairs(
    likeness: SimilarityConfig, cells: CellBatch
) -> Iterator[Pairs]:
    """Yield the candidate pairs within each cell.

    Each cell is compared at the smallest group count among its sets, with one tree per group count.
    """
    sizes = cells.sketches.field("size").to_numpy()
    counts, bounds = from_binary(cells.sketches.field("counts"))
    _, cell_starts, cell_indices = np.unique(
        cells.cell, return_index=True, return_inverse=True
    )
    min_groups = np.minimum.reduceat(np.diff(bounds), cell_starts)[cell_indices]

    def build_points(rows: np.ndarray, num_groups: int) -> Points:
        return Points(
            cell_indices[rows],
            sizes[rows],
            _fold_count_vectors(counts, bounds, rows, num_groups),
        )

    for num_groups in np.unique(min_groups[cells.answering]):
        indexed_rows = cells.answering[min_groups[cells.answering] == num_groups]
        tree = CountTree(build_points(indexed_rows, num_groups))
        for query_rows in replace(
            cells, asking=cells.asking[min_groups[cells.asking] == num_groups]
        ).askers():
            query_indices, point_indices, similarity = tree.search(
                build_points(query_rows, num_groups), likeness
            )
            yield query_rows[query_indices], indexed_rows[point_indices], similarity


def _fold_count_vectors(
    counts: np.ndarray, bounds: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Reduce the count vectors of ``rows`` to ``num_groups`` groups by summing their counts."""
    vectors = np.empty((len(rows), num_groups), np.uint8)
    for vector, start, end in zip(
        vectors, bounds[rows].tolist(), bounds[rows + 1].tolist()
    ):
        row_counts = counts[start:end]
        if len(row_counts) > num_groups:
            row_counts = np.minimum(
                row_counts.reshape(-1, num_groups).sum(axis=0), MAX_COUNT
            )
        vector[:] = row_counts
    return vectors
