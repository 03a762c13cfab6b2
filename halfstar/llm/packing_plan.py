"""Bin packing by linear grouping (Fernandez de la Vega and Lueker 1981), on a histogram of lengths.

The cost depends on the capacity, not the number of pieces: identical bins are represented as one layout with a count.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Pieces up to this fraction of the bin capacity count as small.
SMALL_PIECE_FRACTION = 1 / 16
# The LP solver stops once its solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 2e-3
# Every basis is a feasible packing, so reaching this limit may use extra bins but never drops a piece.
MAX_PRICING_ROUNDS = 300
PIVOTS_PER_PRICING = 32
PRICE_DAMPING = 0.97


class Layout(NamedTuple):
    """``count`` identical bins, each holding ``runs`` in order. A run is ``(length, number of pieces)``."""

    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, n_pieces: int, count: int) -> "Layout":
        """Return a layout of ``count`` bins with one more run appended."""
        return Layout((*self.runs, (length, n_pieces)), count)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int
) -> list[Layout]:
    """Compute bin layouts that hold exactly ``histogram[length]`` pieces of each length.

    Large pieces are sorted into ``n_groups`` groups of equal cardinality and rounded up to their group's maximum
    length. A linear programme selects the best configurations of these rounded sizes, which are then filled with the
    actual lengths. Best-fit decreasing places the small pieces and any left over from rounding down the LP solution.
    """
    large_pieces = {
        length: n
        for length, n in histogram.items()
        if SMALL_PIECE_FRACTION * capacity < length < capacity
    }
    groups = _build_linear_groups(large_pieces, n_groups)
    demands = np.array([sum(n for _, n in group) for group in groups.values()])
    bins = _OpenBins(capacity)
    for sizes, count in (
        _solve_configuration_lp(np.array(list(groups)), demands, capacity)
        if groups
        else ()
    ):
        layouts = [Layout((), count)]
        for size in sizes:
            layouts = [
                filled
                for layout in layouts
                for filled in _substitute_pieces(layout, groups[size])
            ]
        bins.add(*layouts)
    remaining = Counter(
        {length: n for length, n in histogram.items() if length not in large_pieces}
    )
    for group in groups.values():
        for length, n in group:
            remaining[length] += n
    for length in sorted(remaining, reverse=True):
        bins.best_fit(length, remaining[length])
    return bins.layouts()


def _build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque]:
    """Map each rounded size to the ``(length, count)`` pairs it represents, longest first."""
    queue = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups = defaultdict(deque)
    while queue:
        groups[queue[0][0]].extend(_pop_pieces(queue, cardinality))
    return groups


def _pop_pieces(queue: deque, limit: int) -> list[tuple[int, int]]:
    """Pop up to ``limit`` pieces from the front of a queue of ``(length, count)`` pairs."""
    popped = []
    while queue and limit:
        length, n = queue.popleft()
        if n > limit:
            queue.appendleft((length, n - limit))
        popped.append((length, min(n, limit)))
        limit -= min(n, limit)
    return popped


def _substitute_pieces(layout: Layout, group: deque) -> list[Layout]:
    """Add one piece from ``group`` to each bin of ``layout``, at its actual length, until the group is exhausted."""
    filled = [
        layout.extended(length, 1, n) for length, n in _pop_pieces(group, layout.count)
    ]
    n_unfilled = layout.count - sum(sublayout.count for sublayout in filled)
    return [*filled, Layout(layout.runs, n_unfilled)] if n_unfilled else filled


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Solve the configuration LP (Gilmore and Gomory 1961), yielding configurations with bin counts rounded down.

    Column generation finds new configurations by solving a knapsack problem over the dual prices. The duals oscillate,
    so they are smoothed towards the prices that gave the best lower bound so far (Wentges 1997).
    """
    simplex = _Simplex(capacity // sizes, demands)
    best_prices = sizes / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        if simplex.amounts.sum() <= (1 + OPTIMALITY_GAP) * (best_prices @ demands):
            break
        prices = PRICE_DAMPING * best_prices + (
            1 - PRICE_DAMPING
        ) * simplex.prices.clip(0)
        candidates = _solve_knapsack(sizes, prices, capacity)
        best_prices = max(
            best_prices, prices / (candidates @ prices).max(), key=demands.dot
        )
        simplex.improve(candidates)
    for configuration, count in zip(
        simplex.basis, np.floor(simplex.inverse @ demands + 1e-6)
    ):
        if count > 0:
            yield np.repeat(sizes, configuration).tolist(), int(count)


class _Simplex:
    """A revised simplex solver that minimises the number of bins of ``basis`` configurations needed to meet the demands."""

    def __init__(self, pieces_per_bin: np.ndarray, demands: np.ndarray) -> None:
        # Avoid np.linalg.inv: multithreaded OpenBLAS can hang in it after the process has forked to start the JVM.
        self.basis = np.diag(pieces_per_bin)
        self.inverse = np.diag(1 / pieces_per_bin)
        self.prices = self.inverse.sum(axis=0)
        # Perturb each demand slightly, since equal demands cause degenerate pivots that stall the solver.
        self.amounts = self.inverse @ (
            demands + np.random.default_rng(0).uniform(1e-4, 1e-3, len(demands))
        )

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot the best candidate configurations into the basis while any has a negative reduced cost."""
        for _ in range(PIVOTS_PER_PRICING):
            entering = candidates[np.argmax(candidates @ self.prices)]
            gain = entering @ self.prices - 1
            if gain < 1e-6:
                return
            direction = self.inverse @ entering
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                np.argmin(self.amounts[eligible_rows] / direction[eligible_rows])
            ]
            self.prices = (
                self.prices - gain / direction[leaving] * self.inverse[leaving]
            )
            step = direction / direction[leaving]
            step[leaving] -= 1 / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(step) > 1e-12)
            self.amounts -= step * self.amounts[leaving]
            self.inverse[nonzero_rows] -= np.outer(
                step[nonzero_rows], self.inverse[leaving]
            )
            self.basis[leaving] = entering


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, return the highest-value configuration that contains it, as a row of piece counts."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            (remaining >= 0) & (prices > 0), best_value[remaining] + prices, 0
        )
        best_value[capacities] = candidate_values.max(axis=1)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_item[capacities] >= 0)):
        items = best_item[capacities[active]]
        configurations[active, items] += 1
        capacities[active] -= sizes[items]
    return configurations


class _OpenBins:
    """Bin layouts sorted by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._by_room: list[tuple[int, Layout]] = []

    def add(self, *layouts: Layout) -> None:
        for layout in layouts:
            if layout.count and layout.runs:
                insort(
                    self._by_room,
                    (
                        self._capacity - sum(length * n for length, n in layout.runs),
                        layout,
                    ),
                )

    def best_fit(self, length: int, n_pieces: int) -> None:
        """Place each piece in the fullest bin it fits in, opening a new bin if there is none."""
        while n_pieces:
            index = bisect_left(self._by_room, (length,))
            needs_new_bin = index == len(self._by_room)
            free_space, layout = (
                (self._capacity, Layout((), n_pieces))
                if needs_new_bin
                else self._by_room.pop(index)
            )
            pieces_per_bin = min(free_space // length, n_pieces)
            n_bins = min(layout.count, n_pieces // pieces_per_bin)
            self.add(
                layout.extended(length, pieces_per_bin, n_bins),
                Layout(layout.runs, layout.count - n_bins),
            )
            n_pieces -= pieces_per_bin * n_bins

    def layouts(self) -> list[Layout]:
        return [layout for _, layout in self._by_room]
