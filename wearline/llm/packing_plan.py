"""Plan a bin packing from a length histogram using linear grouping.

Implements the scheme of Fernandez de la Vega and Lueker (1981). Large lengths are rounded up within groups
of equal cardinality, and the resulting sizes are packed by a configuration LP (Gilmore and Gomory, 1961).
The slots are then filled with the actual lengths, and small items are added by best fit.
Identical sequences are planned together, so time and memory depend on the capacity, not the corpus size.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_MIN_PIVOT = 1e-5
# Column generation stops once the solution is provably within this gap of the optimum.
_OPTIMALITY_GAP = 1e-4
# Upper bound on the random perturbation added to demands to break ties and prevent simplex cycling.
_PERTURBATION = 1e-4


class PackingPattern(NamedTuple):
    """`count` sequences with the same `contents`, given as (length, number of items) pairs."""

    contents: tuple[tuple[int, int], ...]
    count: int

    @property
    def used(self) -> int:
        return sum(length * n for length, n in self.contents)

    def plus(self, length: int, n_items: int, count: int) -> PackingPattern:
        return PackingPattern((*self.contents, (length, n_items)), count)


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    small_share: float = 1 / 3,
    n_groups: int = 256,
) -> list[PackingPattern]:
    """Return packing patterns that contain exactly the items in `histogram`, a map of length to count.

    Items longer than `small_share` of the capacity are considered large and form at most `n_groups` groups.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must hold between 1 and {capacity} tokens")
    remaining = dict(sorted(histogram.items(), reverse=True))
    large_counts = {
        length: n
        for length, n in remaining.items()
        if small_share * capacity < length < capacity
    }
    patterns = []
    if groups := build_linear_groups(large_counts, n_groups):
        sizes = np.array([group[0] for group in groups])
        demands = np.array(
            [sum(large_counts[length] for length in group) for group in groups]
        )
        for configuration, count in zip(
            *_solve_configuration_lp(sizes, demands, capacity), strict=True
        ):
            patterns += _fill_slots(
                np.repeat(np.arange(len(groups)), configuration),
                count,
                groups,
                remaining,
            )
    return pack_best_fit_decreasing(patterns, remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> list[deque[int]]:
    """Split descending lengths into groups with roughly equal item counts, keeping equal lengths together."""
    group_size = math.ceil(sum(histogram.values()) / n_groups)
    groups: dict[int, deque[int]] = {}
    cumulative_count = 0
    for length in sorted(histogram, reverse=True):
        cumulative_count += histogram[length]
        groups.setdefault((cumulative_count - 1) // group_size, deque()).append(length)
    return list(groups.values())


def pack_best_fit_decreasing(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Add each item, longest first, to the fullest sequence it fits in, or to a new sequence if none has room."""
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]

    def add_pattern(pattern: PackingPattern) -> None:
        if pattern.count and pattern.contents:
            by_free_space[capacity - pattern.used].append(pattern)

    for pattern in patterns:
        add_pattern(pattern)
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        free_space = length
        while n_remaining:
            while free_space < capacity and not by_free_space[free_space]:
                free_space += 1
            pattern = (
                by_free_space[free_space].pop()
                if by_free_space[free_space]
                else PackingPattern((), n_remaining)
            )
            items_per_sequence = min(free_space // length, n_remaining)
            count = min(pattern.count, n_remaining // items_per_sequence)
            add_pattern(pattern._replace(count=pattern.count - count))
            add_pattern(pattern.plus(length, items_per_sequence, count))
            n_remaining -= items_per_sequence * count
    return [pattern for bucket in by_free_space for pattern in bucket]


def _fill_slots(
    slots: np.ndarray, count: int, groups: list[deque[int]], remaining: dict[int, int]
) -> list[PackingPattern]:
    """Fill `count` sequences with actual lengths consumed from `remaining`. Each slot is a group index."""

    def fill_slot(
        pattern: PackingPattern, group: deque[int]
    ) -> Iterator[PackingPattern]:
        n_unfilled = pattern.count
        while n_unfilled and group:
            length = group[0]
            n_assigned = min(n_unfilled, remaining[length])
            yield pattern.plus(length, 1, n_assigned)
            n_unfilled, remaining[length] = (
                n_unfilled - n_assigned,
                remaining[length] - n_assigned,
            )
            if not remaining[length]:
                group.popleft()
        if n_unfilled:
            yield pattern._replace(count=n_unfilled)

    patterns = [PackingPattern((), int(count))]
    for slot in slots:
        patterns = [
            extended
            for pattern in patterns
            for extended in fill_slot(pattern, groups[slot])
        ]
    return patterns


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (item counts per size) and their multiplicities, rounded down.

    Uses the revised simplex method with column generation, where the pricing problem is a knapsack.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    perturbed_demands = demands + _PERTURBATION * np.random.default_rng(0).random(
        len(demands)
    )
    solution = perturbed_demands * np.diag(basis_inverse)
    dual_prices = basis_inverse.sum(axis=0)
    while True:
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        values = (candidates * dual_prices).sum(axis=1)
        if values.max() <= 1 + _OPTIMALITY_GAP:
            break
        for entering in candidates[np.argsort(-values)]:
            size_indices = np.repeat(np.arange(len(sizes)), entering)
            if (improvement := dual_prices[size_indices].sum() - 1) <= _TOLERANCE:
                continue
            direction = basis_inverse[:, size_indices].sum(axis=1)
            eligible_rows = np.flatnonzero(direction > _MIN_PIVOT)
            leaving = eligible_rows[
                np.argmin(
                    (solution[eligible_rows] + _TOLERANCE) / direction[eligible_rows]
                )
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            basis_inverse[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
            solution = solution - step * direction
            dual_prices = dual_prices - improvement * pivot_row
            basis[leaving], basis_inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
    return basis, np.floor(np.maximum(basis_inverse @ demands, 0) + _TOLERANCE).astype(
        np.int64
    )


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration containing it with the highest total dual price."""
    best_values = np.zeros(capacity + 1)
    last_group = np.full(capacity + 1, -1)
    for group in np.flatnonzero(dual_prices > _TOLERANCE):
        size = sizes[group]
        for _ in range(capacity // size):
            candidate_values = best_values[:-size] + dual_prices[group]
            improved = np.flatnonzero(candidate_values > best_values[size:])
            best_values[size + improved], last_group[size + improved] = (
                candidate_values[improved],
                group,
            )
    configurations = np.eye(len(sizes), dtype=np.int64)
    for configuration, free_space in zip(configurations, capacity - sizes, strict=True):
        while last_group[free_space] >= 0:
            configuration[last_group[free_space]] += 1
            free_space -= sizes[last_group[free_space]]
    return configurations
