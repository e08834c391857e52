"""Column-generation solver for the cutting-stock problem over a histogram of sizes.

Based on Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). A
pattern is a way to fill one bin. The linear program chooses how often to use each pattern so that
all items fit into the fewest bins. Its dual prices assign a value to each size, and a knapsack
pricing subproblem generates new patterns. Runtime depends on the number of sizes, not of items.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Stop generating patterns once the bin count is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4

_EPSILON = 1e-7
_SMOOTHING = 0.95
# Guard against cycling. Every basis is feasible, so stopping early only adds padding.
_MAX_PRICING_ITERATIONS = 2000


class Pattern(NamedTuple):
    """A packing pattern used for `bins` bins, each holding `copies[size]` items of each size."""

    copies: dict[int, int]
    bins: int


def plan_patterns(demand: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly `demand[size]` items of each size from 1 to `capacity`.

    The fractional solution is rounded down. This leaves less than one bin per size, and the
    remaining items are packed using first-fit decreasing.
    """
    remaining = +Counter(demand)
    patterns = []

    def add_pattern(copies: dict[int, int], max_bins: float) -> None:
        bins = int(
            min(max_bins, *(remaining[size] // count for size, count in copies.items()))
        )
        if bins:
            patterns.append(Pattern(copies, bins))
            remaining.subtract({size: bins * count for size, count in copies.items()})

    for copies, bins in solve_lp_relaxation(remaining, capacity):
        add_pattern(copies, bins + 1e-6)
    while remaining.total():
        add_pattern(_fill_bin_greedily(remaining, capacity), np.inf)
    return patterns


def solve_lp_relaxation(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[dict[int, int], float]]:
    """Solve the LP relaxation by the revised simplex method, starting from single-size patterns.

    Dual prices oscillate between bases, so the pricing step smooths them toward `best_prices`,
    which have given the best lower bound so far (Wentges, 1997).
    """
    if not demand:
        return []
    sizes, counts = np.array(sorted(demand.items())).T
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / (capacity // sizes))
    bins = inverse @ counts
    best_prices = sizes / capacity
    for _ in range(_MAX_PRICING_ITERATIONS):
        if bins.sum() <= (1 + OPTIMALITY_GAP) * (best_prices @ counts):
            break
        prices = _SMOOTHING * best_prices + (1 - _SMOOTHING) * inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        # Rescale so that no pattern's value exceeds 1. Dual-feasible prices give a lower bound.
        prices /= (candidates @ prices).max()
        if prices @ counts > best_prices @ counts:
            best_prices = prices
        for _ in sizes:
            pattern_values = candidates @ inverse.sum(axis=0)
            if pattern_values.max() <= 1 + _EPSILON:
                break
            _pivot(basis, inverse, bins, candidates[pattern_values.argmax()])
    return [
        (
            {int(size): int(count) for size, count in zip(sizes, pattern) if count},
            float(bin_count),
        )
        for pattern, bin_count in zip(basis, bins)
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, subcapacity, "right")
        candidate_values = (
            prices[:n_feasible] + best_values[subcapacity - sizes[:n_feasible]]
        )
        best_index = candidate_values.argmax()
        if candidate_values[best_index] > 0:
            best_values[subcapacity] = candidate_values[best_index]
            best_patterns[subcapacity] = best_patterns[subcapacity - sizes[best_index]]
            best_patterns[subcapacity, best_index] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _pivot(
    basis: np.ndarray, inverse: np.ndarray, bins: np.ndarray, entering: np.ndarray
) -> None:
    """Pivot `entering` into the basis in place, choosing the leaving pattern by the ratio test."""
    direction = inverse @ entering
    eligible = np.flatnonzero(direction > _EPSILON)
    leaving = eligible[((bins[eligible] + _EPSILON) / direction[eligible]).argmin()]
    step = bins[leaving] / direction[leaving]
    pivot_row = inverse[leaving] / direction[leaving]
    np.maximum(bins - step * direction, 0, out=bins)
    changed_rows = np.flatnonzero(direction)
    inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
    basis[leaving], inverse[leaving], bins[leaving] = entering, pivot_row, step


def _fill_bin_greedily(demand: Mapping[int, int], capacity: int) -> dict[int, int]:
    copies, remaining_capacity = {}, capacity
    for size in sorted(demand, reverse=True):
        if count := min(demand[size], remaining_capacity // size):
            copies[size] = count
            remaining_capacity -= count * size
    return copies
