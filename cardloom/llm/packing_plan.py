"""Histogram-based bin packing using linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan describes runs of equal-length pieces and runs of equivalent sequences rather than
individual ones, so its size depends on the sequence capacity and not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from cardloom.llm.configurations import solve_configurations


class Placement(NamedTuple):
    """The placement of a run of equal-length ``pieces``, starting at ``first_rank`` in that length.

    The pieces fill consecutive sequences, ``per_sequence`` in each, laid out contiguously from
    ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 256,
    small_share: float = 1 / 3,
) -> list[Placement]:
    """Assign all pieces in a length-to-count histogram to sequences numbered from 0.

    Large pieces (longer than ``small_share`` of the capacity) are split into ``groups`` groups of
    equal cardinality and rounded up to the maximum length in their group. These few sizes are
    packed optimally, and the actual pieces are then substituted into the slots. Pieces left over
    from rounding, along with the small pieces, are placed using best-fit decreasing.
    """
    plan = _PackingPlan(capacity)
    large_counts = {
        size: n
        for size, n in histogram.items()
        if small_share * capacity < size < capacity
    }
    if large_counts:
        groups_by_size = _linear_groups(large_counts, groups)
        sizes = np.array(list(groups_by_size))
        demand = np.array([group.total() for group in groups_by_size.values()])
        for pattern, usage in zip(*solve_configurations(sizes, demand, capacity)):
            n_sequences = int(
                min(usage + 1e-6, *(demand[pattern > 0] // pattern[pattern > 0]))
            )
            if n_sequences:
                demand -= n_sequences * pattern
                plan.substitute(
                    [groups_by_size[size] for size in np.repeat(sizes, pattern)],
                    n_sequences,
                )
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.placements


def _linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter[int]]:
    """Return each group's histogram keyed by rounded length, merging groups with the same key."""
    cardinality = -(-sum(histogram.values()) // groups)
    groups_by_size: dict[int, Counter[int]] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group = groups_by_size.setdefault(length, Counter())
                free_slots = cardinality
            assigned = min(count, free_slots)
            group[length] += assigned
            count = count - assigned
            free_slots = free_slots - assigned
    return groups_by_size


class _PackingPlan:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self._capacity = capacity
        self._opened = 0
        self._by_room: list[_SequenceRun] = []

    def substitute(self, slots: list[Counter[int]], n_sequences: int) -> None:
        """Open ``n_sequences`` sequences, each with one piece from every group in ``slots``."""
        runs = [self._open(n_sequences)]
        for group in slots:
            pending, runs = runs, []
            while pending:
                run, length = pending.pop(), max(+group)
                count = min(run.sequences, group[length])
                group[length] -= count
                filled, *remainder = self._place(run, count, length, 1)
                runs.append(filled)
                pending += remainder
        for run in runs:
            insort(self._by_room, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces of ``length`` using best fit.

        Pieces are placed in bulk, since a sequence remains the best fit until it runs out of space.
        """
        while count:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                run = self._by_room.pop(best_index)
            else:
                run = self._open(-(-count // (self._capacity // length)))
            per_sequence = min(run.room // length, count)
            n_sequences = min(run.sequences, count // per_sequence)
            for subrun in self._place(run, n_sequences, length, per_sequence):
                insort(self._by_room, subrun)
            count -= n_sequences * per_sequence

    def _open(self, n_sequences: int) -> _SequenceRun:
        self._opened += n_sequences
        return _SequenceRun(self._capacity, self._opened - n_sequences, n_sequences)

    def _place(
        self, run: _SequenceRun, n_sequences: int, length: int, per_sequence: int
    ) -> list[_SequenceRun]:
        """Place pieces in a run's first ``n_sequences``; return that subrun and any remainder."""
        rank = self.placed[length]
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length,
                rank,
                n_sequences * per_sequence,
                run.first,
                per_sequence,
                offset,
            )
        )
        self.placed[length] += n_sequences * per_sequence
        filled = _SequenceRun(run.room - per_sequence * length, run.first, n_sequences)
        remainder = _SequenceRun(
            run.room, run.first + n_sequences, run.sequences - n_sequences
        )
        return [filled, remainder] if remainder.sequences else [filled]
