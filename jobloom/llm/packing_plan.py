"""Bin packing by linear grouping, computed from a histogram of item lengths.

Follows Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved within 1 + ε in Linear Time" (1981), and
finds configurations by column generation (Gilmore and Gomory, 1961). Identical bins are run-length encoded, so
runtime and plan size depend on the capacity but not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_PRICING_ROUNDS = 500
_GAP_TOLERANCE = 1e-4


class Run(NamedTuple):
    """A run of ``bins`` identical bins, each with ``room`` free capacity and ``contents`` as (length, count) pairs."""

    room: int
    bins: int
    contents: tuple[tuple[int, int], ...] = ()

    def add(self, length: int, items_per_bin: int, num_bins: int) -> "Run":
        """Return a run of ``num_bins`` of these bins, with ``items_per_bin`` items of ``length`` added to each."""
        return Run(
            self.room - length * items_per_bin,
            num_bins,
            (*self.contents, (length, items_per_bin)),
        )


def linear_groups(
    large_items: Mapping[int, int], num_groups: int
) -> dict[int, deque[list[int]]]:
    """Split the items, longest first, into equal-count groups and round each group up to its maximum length.

    Returns a mapping from each rounded size to its original ``[length, count]`` pairs.
    """
    group_size = -(-sum(large_items.values()) // num_groups)
    groups = defaultdict(deque)
    rounded_size = 0
    free_slots = 0
    for length, remaining in sorted(large_items.items(), reverse=True):
        while remaining:
            if not free_slots:
                rounded_size, free_slots = length, group_size
            assigned = min(remaining, free_slots)
            groups[rounded_size].append([length, assigned])
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return groups


def _best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the pricing knapsack: for each size, return the item counts of the best configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    step = min(sizes.min(), 256)
    for low in range(sizes.min(), capacity + 1, step):
        remaining = np.arange(low, min(low + step, capacity + 1))[:, None] - sizes
        values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + prices, 0
        )
        best_value[low : low + step], last_item[low : low + step] = values.max(
            axis=1, initial=0
        ), values.argmax(axis=1)
    configurations = np.eye(len(sizes))
    room = capacity - sizes
    while len(unfilled := np.flatnonzero(best_value[room] > 0)):
        configurations[unfilled, last_item[room[unfilled]]] += 1
        room[unfilled] -= sizes[last_item[room[unfilled]]]
    return configurations


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (one row of item counts each) and the fractional bin counts that meet the demands.

    Uses the revised simplex method and stops once the total bin count is within ``_GAP_TOLERANCE`` (relative) of a
    lower bound. The solution is feasible at every step.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to break ties between pivots, which prevents cycling.
    demands = demands + np.random.default_rng(0).uniform(1e-7, 1e-6, len(sizes))
    lower_bound = sizes @ demands / capacity
    for _ in range(_PRICING_ROUNDS):
        # A Newton step corrects rounding errors from pivoting. Recomputing the inverse would too, but OpenBLAS's
        # threaded factorisation can deadlock after a fork, and starting Spark forks the process.
        inverse += inverse @ (np.eye(len(sizes)) - basis.T @ inverse)
        bin_counts = np.maximum(inverse @ demands, 0)
        prices = inverse.sum(axis=0)
        candidates = _best_configurations(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (candidates @ prices).max())
        if bin_counts.sum() <= lower_bound * (1 + _GAP_TOLERANCE):
            break
        for _ in sizes:
            gains = candidates @ prices - 1
            if gains.max() < 1e-7:
                break
            entering = candidates[gains.argmax()]
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            leaving = np.where(
                direction > 1e-7, bin_counts / np.maximum(direction, 1e-7), np.inf
            ).argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            step = bin_counts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-11)
            inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            prices = prices - gains.max() * pivot_row
            basis[leaving], inverse[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                step,
            )
    return basis.astype(np.int64), bin_counts


def _fill_rounded_slots(runs: list[Run], pending: deque[list[int]]) -> Iterator[Run]:
    """Fill one rounded-size slot in each bin with a pending item, until the group is exhausted."""
    for run in runs:
        remaining_bins = run.bins
        while remaining_bins and pending:
            assigned = min(remaining_bins, pending[0][1])
            yield run.add(pending[0][0], 1, assigned)
            remaining_bins -= assigned
            pending[0][1] -= assigned
            if not pending[0][1]:
                pending.popleft()
        if remaining_bins:
            yield run._replace(bins=remaining_bins)


def _best_fit(runs: list[Run], items: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack the items with best-fit decreasing, opening new bins when no existing bin has room."""
    runs = sorted(runs)
    for length, count in sorted(items.items(), reverse=True):
        while count:
            best_idx = bisect_left(runs, (length,))
            fits_existing = best_idx < len(runs)
            run = runs.pop(best_idx) if fits_existing else Run(capacity, count)
            items_per_bin = min(run.room // length, count)
            num_bins = min(run.bins, count // items_per_bin)
            insort(runs, run.add(length, items_per_bin, num_bins))
            if fits_existing and num_bins < run.bins:
                insort(runs, run._replace(bins=run.bins - num_bins))
            count -= num_bins * items_per_bin
    return runs


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_item_ratio: float,
) -> list[Run]:
    """Build a packing plan from a length histogram. Items longer than ``small_item_ratio * capacity`` are large."""
    large = {
        length: count
        for length, count in histogram.items()
        if small_item_ratio * capacity < length < capacity
    }
    remaining = Counter(
        {length: count for length, count in histogram.items() if length not in large}
    )
    runs = []
    if large:
        groups = linear_groups(large, num_groups)
        sizes = np.array(list(groups))
        demands = np.array(
            [sum(count for _, count in pending) for pending in groups.values()], float
        )
        for configuration, num_bins in zip(
            *optimise_configurations(sizes, demands, capacity)
        ):
            filled = [Run(capacity, int(num_bins + 1e-3))]
            for size in np.repeat(sizes, configuration):
                filled = list(_fill_rounded_slots(filled, groups[size]))
            runs += [run for run in filled if run.contents]
        for pending in groups.values():
            for length, count in pending:
                remaining[length] += count
    return _best_fit(runs, remaining, capacity)
