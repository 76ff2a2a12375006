"""Histogram-based regression tree training for window sets too large for `pyspark.ml`.

`pyspark.ml` stores one vector per window, which duplicates every reading once per time step. This module stores
each reading once, as a one-byte bin index. The algorithm is the same (Panda et al. 2009): a pass over all windows
sums the labels per frontier node, candidate cell and bin, and these histograms determine the splits for one level.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.arrays import split_batches_by_weight, mix64
from wearline.models.window_set import WindowBatch, WindowSet, aggregate_batches

_BINS = 32
# As in `pyspark.ml`, bin edges are computed from a sample. Splits and leaf values use all windows.
_EDGE_SAMPLE = 20_000
_BLOCK_WINDOWS = 1 << 17
_WINDOWS_PER_TASK = 2_000_000
# Caps histogram memory per task, regardless of the number and depth of the trees.
_NODES_PER_PASS = 1024
# Every boosting pass evaluates the trees grown since the residuals were last persisted.
_TREES_PER_RESIDUAL = 24
_DRAW_BITS = 16
_POISSON_STEPS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BLOCKS = "fold int, n_windows bigint, bins binary, starts binary, labels binary, seeds binary"


class Node(NamedTuple):
    """A leaf or split node. A window goes to node `left` if its `cell` is at most `threshold`, else to `left + 1`."""

    output: float
    cell: int = 0
    threshold: float = 0.0
    left: int | None = None


Tree = list[Node]


class _BinnedBlock(NamedTuple):
    """A block of windows within a task. `bins` has shape (feature, row), so one slice covers a cell of all windows."""

    edges: np.ndarray
    bins: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    seeds: np.ndarray | None

    def cell(self, cell: int) -> np.ndarray:
        step, feature_idx = divmod(cell, len(self.bins))
        return self.bins[feature_idx, step:]

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return the leaf index for each window."""
        node_ids = np.zeros(self.starts.max() + 1, np.min_scalar_type(len(tree)))
        for node_id, node in enumerate(tree):
            if node.left is not None:
                split_bin = int(
                    self.edges[node.cell % len(self.edges)].searchsorted(node.threshold)
                )
                goes_right = self.cell(node.cell)[: len(node_ids)] > split_bin
                child_offsets = goes_right.view(np.uint8) + node_ids.dtype.type(
                    node.left - node_id
                )
                node_ids += child_offsets * (node_ids == node_id).view(np.uint8)
        return node_ids.take(self.starts)

    def less(self, tree: Tree) -> _BinnedBlock:
        outputs = np.array([node.output for node in tree])
        return self._replace(labels=self.labels - outputs.take(self.leaves(tree)))


@dataclass(frozen=True)
class BinnedWindows:
    """Windows whose scaled features are binned by `edges`, which has shape (feature, edge)."""

    blocks: DataFrame
    edges: np.ndarray
    n_cells: int

    @classmethod
    def of(
        cls,
        windows: WindowSet,
        n_windows: int,
        scaling: Sequence[np.ndarray],
        edges: np.ndarray,
    ) -> BinnedWindows:
        centers, scales = scaling

        def encode(batch: WindowBatch) -> Iterator[pa.RecordBatch]:
            for fold, fold_batch in batch.split_by("fold"):
                used_rows = np.flatnonzero(
                    np.convolve(
                        np.bincount(fold_batch.starts), np.ones(fold_batch.length)
                    )
                )
                columns = ((fold_batch.rows[used_rows] - centers) / scales).T
                arrays = {
                    "bins": np.array(
                        list(map(np.searchsorted, edges, columns)), np.uint8
                    ),
                    "starts": used_rows.searchsorted(fold_batch.starts).astype(
                        np.int32
                    ),
                    "labels": fold_batch.labels,
                    "seeds": fold_batch.seeds(0),
                }
                header = {"fold": np.int32([fold]), "n_windows": [len(fold_batch)]}
                yield pa.record_batch(
                    header
                    | {name: [values.tobytes()] for name, values in arrays.items()}
                )

        cores = windows.packs.sparkSession.sparkContext.defaultParallelism
        n_tasks = cores * max(1, math.ceil(n_windows / (cores * _WINDOWS_PER_TASK)))
        return cls(
            windows.flat_map(encode, _BLOCKS).repartition(n_tasks),
            edges,
            windows.shape.n_cells,
        )

    @contextmanager
    def held(self) -> Iterator[BinnedWindows]:
        """Persist the windows to executor disk for repeated passes, and unpersist them on exit."""
        self.blocks.persist(StorageLevel.DISK_ONLY)
        try:
            yield self
        finally:
            self.blocks.unpersist()

    def in_fold(self, fold: int) -> BinnedWindows:
        return replace(self, blocks=self.blocks.where(F.col("fold") == fold))

    def forest(self, n_trees: int, depth: int, seed: int) -> list[Tree]:
        """Train a random forest with Poisson bootstrap sampling. The trees share each pass over the data."""
        rng = _make_rng(seed)
        return self._grow(rng.integers(1 << 63, size=n_trees).tolist(), depth, rng)

    def boosted(
        self,
        n_trees: int,
        depth: int,
        learning_rate: float,
        seed: int,
        earlier: Sequence[Tree] = (),
    ) -> list[Tree]:
        """Train gradient-boosted trees, starting from the summed predictions of the `earlier` trees.

        As in `pyspark.ml`, the first tree has weight 1. The rest fit the negative gradient of the squared error,
        which is twice the residual, and must be weighted by `learning_rate`.
        """
        rng = _make_rng(seed)
        trees = []
        weighted_trees = []
        for tree_ids in batched(range(n_trees), _TREES_PER_RESIDUAL):
            with self._less([*earlier, *weighted_trees]).held() as residuals:
                for tree_id in tree_ids:
                    (tree,) = residuals._grow(
                        [None], depth, rng, weighted_trees[tree_ids[0] :]
                    )
                    trees.append(scale_tree(tree, 2) if tree_id else tree)
                    weighted_trees.append(
                        scale_tree(trees[-1], learning_rate) if tree_id else tree
                    )
        return trees

    def losses_by_round(self, trees: Sequence[Tree]) -> dict[int, np.ndarray]:
        """Return each fold's mean squared error after each boosting round, summing the trees cumulatively."""
        edges = self.edges

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                folds = batch["fold"].to_numpy()
                for fold in np.unique(folds).tolist():
                    for block in _unpack_blocks([batch.filter(folds == fold)], edges):
                        sums = [len(block.labels)]
                        for tree in trees:
                            block = block.less(tree)
                            sums.append(np.einsum("i,i", block.labels, block.labels))
                        yield fold, np.array(sums)

        sums_by_fold = aggregate_batches(
            self.blocks.drop("seeds"), compute_partial_sums
        )
        return {fold: sums[1:] / sums[0] for fold, sums in sums_by_fold.items()}

    def _less(self, trees: Sequence[Tree]) -> BinnedWindows:
        """Return a copy whose labels are the residuals after subtracting the predictions of `trees`."""
        edges = self.edges

        def compute_residuals(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _unpack_blocks(batches, edges):
                residuals = reduce(_BinnedBlock.less, trees, block).labels
                arrays = {
                    "bins": block.bins,
                    "starts": block.starts.astype(np.int32),
                    "labels": residuals,
                }
                yield pa.record_batch(
                    {"n_windows": [len(residuals)]}
                    | {k: [v.tobytes()] for k, v in arrays.items()}
                )

        schema = "n_windows bigint, bins binary, starts binary, labels binary"
        return replace(
            self, blocks=self.blocks.drop("seeds").mapInArrow(compute_residuals, schema)
        )

    def _grow(
        self,
        resamples: Sequence[int | None],
        depth: int,
        rng: np.random.Generator,
        earlier: Sequence[Tree] = (),
    ) -> list[Tree]:
        """Grow one tree per bootstrap seed in `resamples`, where None disables bootstrapping.

        Each node considers a random subset of cells as split candidates.
        """
        trees = [[Node(0.0)] for _ in resamples]
        n_candidates = math.ceil(math.sqrt(self.n_cells))
        frontier = [(tree_id, 0) for tree_id in range(len(trees))]
        for _ in range(max(depth, 1)):
            level, frontier = frontier, []
            for nodes in batched(level, _NODES_PER_PASS):
                cells = [
                    rng.choice(self.n_cells, n_candidates, replace=False).tolist()
                    for _ in nodes
                ]
                histogram_fn = partial(
                    _compute_histograms,
                    self.edges,
                    earlier,
                    trees,
                    resamples,
                    nodes,
                    cells,
                )
                histograms = aggregate_batches(self.blocks, histogram_fn)["sums"]
                for (tree_id, node_id), node_cells, node_histograms in zip(
                    nodes, cells, histograms, strict=True
                ):
                    tree = trees[tree_id]
                    n, label_sum = node_histograms[:, 0].sum(axis=1)
                    tree[node_id] = Node(float(label_sum / max(n, 1)))
                    if depth and (split := _find_best_split(node_histograms)):
                        candidate_idx, split_bin, *child_outputs = split
                        cell = node_cells[candidate_idx]
                        threshold = float(self.edges[cell % len(self.edges), split_bin])
                        tree[node_id] = Node(
                            tree[node_id].output, cell, threshold, len(tree)
                        )
                        frontier += [(tree_id, len(tree)), (tree_id, len(tree) + 1)]
                        tree += map(Node, child_outputs)
        return trees


def compute_bin_edges(
    windows: WindowSet, n_windows: int, scaling: Sequence[np.ndarray], seed: int
) -> np.ndarray:
    """Compute approximate quantile bin edges per scaled feature, padding low-cardinality features with infinity."""
    sample_interval, (centers, scales) = math.ceil(n_windows / _EDGE_SAMPLE), scaling

    def sample_rows(batches: Iterator[WindowBatch]) -> Iterator[tuple[str, np.ndarray]]:
        rows = [np.empty((0, len(centers)))]
        for batch in batches:
            step, bucket = np.divmod(
                (mix64(batch.seeds(seed % (1 << 32))) >> 1).astype(np.int64),
                sample_interval,
            )
            rows.append(batch.rows[(batch.starts + step % batch.length)[bucket == 0]])
        yield "rows", np.concatenate(rows)

    rows = windows.aggregate(sample_rows, lambda *parts: np.concatenate(parts))["rows"]
    edges = np.full((len(centers), _BINS - 1), np.inf)
    for feature_edges, column in zip(edges, ((rows - centers) / scales).T, strict=True):
        values, counts = np.unique(column, return_counts=True)
        cut_idx = np.arange(len(values) - 1)
        if len(values) > _BINS:
            cut_idx = np.unique(
                np.cumsum(counts)
                .searchsorted(np.arange(1, _BINS) * len(rows) / _BINS)
                .clip(0, cut_idx[-1])
            )
        feature_edges[: len(cut_idx)] = (values[cut_idx] + values[cut_idx + 1]) / 2
    return edges


def scale_tree(tree: Tree, factor: float) -> Tree:
    return [node._replace(output=node.output * factor) for node in tree]


def _make_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed % (1 << 64))


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], edges: np.ndarray
) -> Iterator[_BinnedBlock]:
    for blocks in split_batches_by_weight(batches, "n_windows", _BLOCK_WINDOWS):
        bins = [
            np.frombuffer(blob, np.uint8).reshape(len(edges), -1)
            for blob in blocks["bins"].to_pylist()
        ]
        row_offsets = np.cumsum([0, *(block_bins.shape[1] for block_bins in bins[:-1])])
        starts = _concat_blobs(blocks["starts"], np.int32) + row_offsets.repeat(
            blocks["n_windows"].to_numpy()
        )
        seeds = (
            _concat_blobs(blocks["seeds"], np.uint64)
            if "seeds" in blocks.schema.names
            else None
        )
        yield _BinnedBlock(
            edges,
            np.hstack(bins),
            starts,
            _concat_blobs(blocks["labels"], np.float64),
            seeds,
        )


def _concat_blobs(blobs: pa.BinaryArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), kind)


def _compute_histograms(
    edges: np.ndarray,
    earlier: Sequence[Tree],
    trees: Sequence[Tree],
    resamples: Sequence[int | None],
    nodes: Sequence[tuple[int, int]],
    cells: Sequence[Sequence[int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield one task's histograms of window counts and residual sums, with shape (node, 2, candidate cell, bin)."""
    histograms = np.zeros((len(nodes), 2, len(cells[0]), _BINS))
    poisson_lookup = _POISSON_STEPS.searchsorted(
        (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
    ).astype(np.uint8)
    for block in _unpack_blocks(batches, edges):
        block = reduce(_BinnedBlock.less, earlier, block)
        for tree_id, positions in groupby(
            range(len(nodes)), key=lambda pos: nodes[pos][0]
        ):
            leaves = block.leaves(trees[tree_id])
            bootstrap_counts = None
            leaf_order = np.argsort(leaves, kind="stable")
            if resamples[tree_id] is not None:
                draws = (
                    mix64(mix64(block.seeds + np.uint64(resamples[tree_id])))
                    >> 64 - _DRAW_BITS
                )
                bootstrap_counts = poisson_lookup.take(draws.view(np.int64))
                leaf_order = leaf_order.take(
                    np.flatnonzero(bootstrap_counts.take(leaf_order) > 0)
                )
            bounds = leaves.take(leaf_order).searchsorted(
                np.arange(len(trees[tree_id]) + 1, dtype=leaves.dtype)
            )
            for pos in positions:
                window_idx = leaf_order[
                    bounds[nodes[pos][1]] : bounds[nodes[pos][1] + 1]
                ]
                starts = block.starts.take(window_idx)
                labels = block.labels.take(window_idx)
                weights = None
                if bootstrap_counts is not None:
                    weights = bootstrap_counts.take(window_idx).astype(np.float64)
                    labels *= weights
                for cell, counts, label_sums in zip(
                    cells[pos], *histograms[pos], strict=True
                ):
                    bins = block.cell(cell).take(starts).astype(np.intp)
                    counts += np.bincount(bins, weights, _BINS)
                    label_sums += np.bincount(bins, labels, _BINS)
    yield "sums", histograms


def _find_best_split(histograms: np.ndarray) -> tuple[int, int, float, float] | None:
    """Find the split that most reduces the squared error.

    Return (candidate index, last left bin, left mean, right mean), or None if no split has a positive gain.
    """
    cumulative = np.cumsum(histograms, axis=2)
    (n_left, left), (n_right, right) = cumulative, cumulative[..., -1:] - cumulative
    left = left / np.maximum(n_left, 1)
    right = right / np.maximum(n_right, 1)
    gains = np.where(
        np.isclose(left, right, 1e-12, 0), 0, n_left * n_right * (left - right) ** 2
    )
    if not gains.max() > 0:
        return None
    # Break near-ties by taking the first split, so the result does not depend on floating-point summation order.
    best = divmod(int(np.argmax(gains >= gains.max() * (1 - 1e-9))), _BINS)
    return *best, float(left[best]), float(right[best])
