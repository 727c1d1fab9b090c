"""Configuration linear program (LP) for bin packing with a few distinct item sizes.

A configuration specifies how many items of each size one bin holds. The LP determines how often
to use each so that all items fit in the fewest bins. There are too many to enumerate, so the
simplex method uses column generation with a knapsack pricing problem (Gilmore and Gomory, 1961).
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-7
# Every iteration is feasible, so reaching this limit may use extra bins but never drops an item.
_MAX_KNAPSACKS = 300


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations, one per row, and the fractional bin counts that meet ``demand``."""
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal demands make the simplex method stall, so perturb them slightly to break ties.
    perturbation = 1 + 1e-5 * np.random.default_rng(0).random(len(sizes))
    solution = inverse @ (demand / demand.max() * perturbation)
    for _ in range(_MAX_KNAPSACKS):
        candidates = _solve_pricing_knapsack(sizes, inverse.sum(axis=0), capacity)
        if (candidates @ inverse.sum(axis=0)).max() <= 1 + _TOLERANCE:
            break
        for _ in range(len(candidates)):
            total_prices = candidates @ inverse.sum(axis=0)
            if total_prices.max() <= 1 + _TOLERANCE:
                break
            _pivot(basis, inverse, solution, candidates[total_prices.argmax()])
    return basis, np.maximum(inverse @ demand, 0)


def _pivot(
    basis: np.ndarray, inverse: np.ndarray, solution: np.ndarray, entering: np.ndarray
) -> None:
    """Pivot ``entering`` into the basis in place, using the minimum ratio test."""
    direction = inverse @ entering
    eligible_rows = np.flatnonzero(direction > _TOLERANCE)
    leaving = eligible_rows[
        np.argmin(solution[eligible_rows] / direction[eligible_rows])
    ]
    pivot_row = inverse[leaving] / direction[leaving]
    step = solution[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    solution -= step * direction
    basis[leaving], inverse[leaving], solution[leaving] = entering, pivot_row, step


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration containing it with the highest total dual price."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    # Capacities that differ by less than the smallest size are independent, so solve them together.
    for block_start in range(sizes.min(), capacity - sizes.min() + 1, sizes.min()):
        capacities = np.arange(block_start, block_start + sizes.min())
        residuals = capacities[:, None] - sizes
        totals = np.where(residuals >= 0, best[np.maximum(residuals, 0)] + prices, 0)
        best[capacities] = np.maximum(totals.max(axis=1), 0)
        choice[capacities] = np.where(best[capacities] > 0, totals.argmax(axis=1), -1)
    candidates = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(choice[capacities] >= 0)):
        next_items = choice[capacities[unfilled]]
        candidates[unfilled, next_items] += 1
        capacities[unfilled] -= sizes[next_items]
    return candidates
