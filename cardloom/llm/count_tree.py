"""An R-tree over count vectors that generates candidates for set similarity search.

Each set's shingles are hashed into groups, and the per-group counts are its coordinates. The
overlap of two sets is at most the sum of their element-wise minima, so a bounding box's upper
corner gives an upper bound on the overlap with any set in that box.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardloom.llm.arrays import concat_ranges
from cardloom.llm.words import SimilarityConfig

# Counts are stored in one byte each and saturate at this value. Any excess is assumed to overlap.
MAX_COUNT = 255

_FAN_OUT = 8
_COORDINATES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Points:
    """Sets represented as points, each with a blocking key ``cell``, a ``size`` and ``counts``."""

    cell: np.ndarray
    size: np.ndarray
    counts: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Points:
        return Points(self.cell[rows], self.size[rows], self.counts[rows])


@dataclass(frozen=True)
class _BoundingBoxes:
    """One tree level. Only the lower bounds useful for pruning, cell and size, are stored."""

    least_cell: np.ndarray
    least_size: np.ndarray
    upper: Points

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self.least_cell), _FAN_OUT)
        lower_bounds = (
            np.minimum.reduceat(low, starts)
            for low in (self.least_cell, self.least_size)
        )
        child_indices = np.minimum(
            starts[:, None] + np.arange(_FAN_OUT), len(self.least_cell) - 1
        )
        children = self.upper[child_indices]
        upper_bounds = (
            high.max(axis=1) for high in (children.cell, children.size, children.counts)
        )
        return _BoundingBoxes(*lower_bounds, Points(*upper_bounds))


class CountTree:
    """An R-tree bulk-loaded bottom-up from points sorted by cell, size and partial count sums."""

    def __init__(self, points: Points):
        num_groups = points.counts.shape[1]
        partial_sums = (
            points.counts[:, : num_groups // divisor].sum(axis=1) for divisor in (4, 2)
        )
        self._order = np.lexsort((*partial_sums, points.size, points.cell))
        leaves = points[self._order]
        self._levels = [_BoundingBoxes(leaves.cell, leaves.size, leaves)]
        while len(self._levels[0].least_cell) > _FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def search(
        self, queries: Points, config: SimilarityConfig
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the candidate matches for each query within its cell.

        Return parallel arrays of query indices, point indices and Jaccard similarity upper bounds.
        """
        excess_counts = queries.size - queries.counts.sum(axis=1, dtype=np.int64)
        query = np.arange(len(queries.cell))
        box = np.zeros_like(query)
        for level in self._levels:
            child_counts = np.minimum(len(level.least_cell) - _FAN_OUT * box, _FAN_OUT)
            query = np.repeat(query, child_counts)
            box = concat_ranges(_FAN_OUT * box, child_counts)
            cell = queries.cell[query]
            size = queries.size[query]
            is_candidate = (level.least_cell[box] <= cell) & (
                cell <= level.upper.cell[box]
            )
            overlap = np.minimum(size, level.upper.size[box])
            is_candidate &= config.suffices(
                overlap, size + np.maximum(overlap, level.least_size[box])
            )
            query = query[is_candidate]
            box = box[is_candidate]
            overlap = overlap[is_candidate]

            intersection = _histogram_intersection(
                queries.counts, query, level.upper.counts, box
            )
            overlap = np.minimum(overlap, intersection + excess_counts[query])
            total_size = queries.size[query] + np.maximum(
                overlap, level.least_size[box]
            )
            is_candidate = config.suffices(overlap, total_size)
            query = query[is_candidate]
            box = box[is_candidate]
        return query, self._order[box], (overlap / (total_size - overlap))[is_candidate]


def _histogram_intersection(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    totals = np.empty(len(left_rows), np.int64)
    batch_size = max(_COORDINATES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(totals), batch_size):
        batch = slice(start, start + batch_size)
        minima = np.minimum(left[left_rows[batch]], right[right_rows[batch]])
        totals[batch] = minima.sum(axis=1, dtype=np.uint32)
    return totals
