"""Multi-probe LSH tables using p-stable hashes, with automatic parameter tuning (Dong et al., 2008).

The probability that a table retrieves a vector depends only on its distance from the query, measured in slot
widths. Two distance samples, to true neighbours and to random rows, are therefore enough to predict recall and
candidate count for any number of tables, hashes and probes at any width, without building an index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_MAX_SLOT = 2.0**52
# Tuning grid: hashes per table, and slot widths as multiples of the median neighbour distance.
_HASH_COUNTS = (1, 2, 3, 4, 6, 8, 10, 12, 14, 16, 20, 24, 28, 32)
_WIDTH_GRID = np.geomspace(0.5, 64, 57)
# Distances (in slot widths) at which collision probabilities are evaluated, and the number of queries averaged over.
_DISTANCE_GRID = np.geomspace(2.0**-10, 2.0**8, 289)
_NUM_SIMULATED_QUERIES = 8
# Cost of one extra table and one extra probe, measured in candidates per query.
_TABLE_COST, _PROBE_COST = 10, 0.1


@dataclass(frozen=True)
class HashTables:
    """LSH tables: random projections of shape (tables, hashes, dimensions), slot `width` and probes per table."""

    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    width: float = 1.0
    n_probes: int = 1

    @classmethod
    def random(
        cls, n_tables: int, n_hashes: int, n_dimensions: int, seed: int
    ) -> HashTables:
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_hashes)
        weights = rng.integers(-(1 << 63), 1 << 63, (n_tables, n_hashes + 1))
        return cls(rng.normal(size=(*shape, n_dimensions)), rng.random(shape), weights)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket IDs of shape (vectors, tables). Each is a weighted sum of slots, modulo 2 ** 64."""
        slots = np.floor(self._places(vectors)).astype(np.int64)
        return (slots * self.weights[:, :-1]).sum(axis=2) + self.weights[:, -1]

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe, best first, with shape (vectors, tables, probes).

        A perturbation shifts some slots by one. The smaller the sum of squared distances to the boundaries it
        crosses, the more likely its bucket holds a neighbour. The top perturbations are built one hash at a time.
        """
        slot_offsets = self._places(vectors) % 1
        buckets = self.buckets(vectors)[..., None]
        costs = np.zeros(buckets.shape)
        for hash_idx in range(slot_offsets.shape[2]):
            offset = slot_offsets[..., hash_idx, None]
            step = self.weights[:, hash_idx, None]
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            buckets = np.concatenate([buckets, buckets - step, buckets + step], axis=2)
            best = np.argsort(costs, axis=2, kind="stable")[..., : self.n_probes]
            costs = np.take_along_axis(costs, best, 2)
            buckets = np.take_along_axis(buckets, best, 2)
        return buckets

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            projections = (
                np.einsum("vd,thd->vth", vectors, self.directions) / self.width
                + self.shifts
            )
        return np.clip(np.nan_to_num(projections), -_MAX_SLOT, _MAX_SLOT)


def tune_hash_tables(
    knn_dists: np.ndarray,
    random_dists: np.ndarray,
    n_vectors: int,
    n_dimensions: int,
    recall: float,
    max_tables: int,
    max_probes: int,
    seed: int,
) -> HashTables:
    """Return the tables expected to reach `recall` at the lowest cost in candidates, tables and probes.

    `knn_dists` and `random_dists` are positive, finite distances from queries to their neighbours and to random rows.
    """
    widths = np.median(knn_dists) * _WIDTH_GRID
    knn_hist, random_hist = (
        np.stack([_shares(dists / width) for width in widths], axis=1)
        for dists in (knn_dists, random_dists)
    )
    probe_counts = np.unique(np.geomspace(1, max_probes, 24).round().astype(int))
    configs = []
    for n_hashes in _HASH_COUNTS:
        miss_prob = 1 - _collision_probabilities(n_hashes, max_probes).take(
            probe_counts - 1, axis=0, mode="clip"
        )
        for n_tables in range(1, max_tables + 1):
            hit_prob = 1 - miss_prob**n_tables
            costs = n_vectors * hit_prob @ random_hist + n_tables * (
                _TABLE_COST + _PROBE_COST * probe_counts[:, None]
            )
            costs[hit_prob @ knn_hist < recall] = np.inf
            row, column = np.unravel_index(costs.argmin(), costs.shape)
            configs.append(
                (
                    costs[row, column],
                    n_tables,
                    n_hashes,
                    float(widths[column]),
                    int(probe_counts[row]),
                )
            )
    _, n_tables, n_hashes, width, n_probes = min(configs)
    return replace(
        HashTables.random(n_tables, n_hashes, n_dimensions, seed),
        width=width,
        n_probes=n_probes,
    )


def _shares(distances: np.ndarray) -> np.ndarray:
    """Return a normalized histogram of `distances`, rounding each up to the next _DISTANCE_GRID value."""
    bin_indices = np.searchsorted(_DISTANCE_GRID[:-1], distances)
    return np.bincount(bin_indices, minlength=len(_DISTANCE_GRID)) / max(
        len(distances), 1
    )


def _collision_probabilities(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return one table's cumulative collision probabilities over _DISTANCE_GRID, with shape (probes, distances)."""
    powers = 3 ** np.arange(n_hashes)
    slot_offsets = np.random.default_rng(0).random((_NUM_SIMULATED_QUERIES, n_hashes))
    # With these weights, the bucket ID encodes each slot's perturbation as a base-3 digit.
    encoder = HashTables(
        np.eye(n_hashes)[None],
        np.zeros((1, n_hashes)),
        np.append(powers, powers.sum())[None],
    )
    perturbations = (
        replace(encoder, n_probes=n_probes).probes(slot_offsets)[:, 0, :, None]
        // powers
        % 3
    )
    edges = (np.arange(-1, 3) - slot_offsets[..., None])[..., None] / _DISTANCE_GRID
    slot_probs = np.diff(np.vectorize(math.erf)(edges / math.sqrt(2)), axis=2) / 2
    one_hot = (
        (perturbations[..., None] == np.arange(3))
        .reshape(*perturbations.shape[:2], -1)
        .astype(float)
    )
    log_probs = np.log(np.maximum(slot_probs, 1e-30)).reshape(
        _NUM_SIMULATED_QUERIES, -1, len(_DISTANCE_GRID)
    )
    return np.exp(one_hot @ log_probs).mean(axis=0).cumsum(axis=0)
