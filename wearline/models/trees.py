"""Tree ensembles stored as NumPy arrays so that any Spark task can evaluate them.

Training uses `pyspark.ml` while one feature vector per window is affordable, and `tree_growth` for larger data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.util import MLWritable
from pyspark.sql import Row, SparkSession

from wearline.models.base import (
    ArrayModel,
    FitTask,
    save_model_record,
    shape_from_record,
)
from wearline.models.spark_ml import SparkMlLearner
from wearline.models.tree_growth import BinnedWindows, Tree, compute_bin_edges
from wearline.models.window_set import WindowSet, WindowShape
from wearline.session import new_shared_path
from wearline.sources.files import Folder

_PATHS_PER_BATCH = 1 << 15
# Number of windows perturbed at once; small enough to stay in the CPU cache.
_WINDOWS_PER_BATCH = 512
_SCHEMA = (
    "roots array<bigint>, features array<int>, thresholds array<double>, left array<bigint>, right array<bigint>, "
    "outputs array<double>, weights array<double>, centers array<double>, spreads array<double>"
)


class FlatTrees(NamedTuple):
    """The nodes of several trees in flat arrays. Both child indices of a leaf point to the leaf itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    right: np.ndarray
    outputs: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, ensemble: MLWritable, output_expr: str = "prediction"
    ) -> FlatTrees:
        """Convert a fitted Spark ML tree or ensemble with numeric features.

        `output_expr` is a SQL expression on Spark's node record that gives each node's output.
        """
        temp_path = new_shared_path(spark, "trees")
        try:
            ensemble.write().session(spark).save(temp_path)
            saved_df = spark.read.parquet(f"{temp_path}/data")
            columns = (
                ["treeID", "nodeData.*"]
                if "treeID" in saved_df.columns
                else ["0 AS treeID", "*"]
            )
            nodes_df = saved_df.selectExpr(columns).selectExpr(
                "treeID",
                "id",
                "greatest(split.featureIndex, 0)",
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
                "greatest(leftChild - id, 0)",
                "greatest(rightChild - id, 0)",
                output_expr,
            )
            table = nodes_df.toArrow().sort_by(
                [("treeID", "ascending"), ("id", "ascending")]
            )
        finally:
            Folder(spark, temp_path).remove(".")
        _, ids, features, thresholds, left_delta, right_delta, outputs = (
            column.to_numpy() for column in table.columns
        )
        indices = np.arange(len(table))
        return cls(
            indices[ids == 0],
            features,
            thresholds,
            indices + left_delta,
            indices + right_delta,
            outputs,
        )

    @classmethod
    def from_nodes(cls, trees: Sequence[Tree]) -> FlatTrees:
        def flatten_tree(tree: Tree) -> FlatTrees:
            outputs, features, thresholds, _ = zip(*tree, strict=True)
            left = np.array([node.left or index for index, node in enumerate(tree)])
            right = left + (left != np.arange(len(tree)))
            return cls(
                np.array([0]),
                np.int32(features),
                np.array(thresholds),
                left,
                right,
                np.array(outputs),
            )

        return reduce(cls.followed_by, map(flatten_tree, trees))

    def leaf_outputs(self, rows: np.ndarray) -> np.ndarray:
        """Return each tree's output for each feature row, with shape (row, tree)."""
        return self.descend(
            np.tile(self.roots, (len(rows), 1)),
            partial(np.take_along_axis, rows, axis=1),
        )

    def descend(
        self, nodes: np.ndarray, get_values: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Traverse from `nodes` and return the leaf outputs; `get_values` maps feature indices to their values."""
        while ((left := self.left.take(nodes)) != nodes).any():
            right = self.right.take(nodes)
            nodes = right + (
                get_values(self.features.take(nodes)) <= self.thresholds.take(nodes)
            ) * (left - right)
        return self.outputs.take(nodes)

    def changes(
        self, rows: np.ndarray, weights: np.ndarray, shift: float
    ) -> np.ndarray:
        """Return the change in the weighted tree sum when each feature alone moves by `shift`, shaped like `rows`."""
        return self._exchanged(rows, rows + shift, weights, rows.shape[1])[1]

    def swapped(
        self,
        rows: np.ndarray,
        replacements: np.ndarray,
        weights: np.ndarray,
        n_inputs: int,
    ) -> np.ndarray:
        """Return the weighted tree sum with one input at a time taken from `replacements`, with shape (row, input)."""
        sums, deltas = self._exchanged(rows, replacements, weights, n_inputs)
        return sums[:, None] + deltas

    def _exchanged(
        self,
        rows: np.ndarray,
        replacements: np.ndarray,
        weights: np.ndarray,
        n_groups: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's weighted tree sum, and its change when one feature group at a time is replaced.

        A feature's group is its index modulo `n_groups`. A tree's output can only change if the group flips a split
        on the row's original decision path, so only the subtree below the first flipped split is re-evaluated.
        """
        nodes = np.tile(self.roots, len(rows))
        feature_groups = np.arange(rows.shape[1]) % n_groups
        row_offsets = np.repeat(np.arange(len(rows)) * rows.shape[1], len(self.roots))
        stacked = np.stack([rows, replacements])
        is_flipped = np.zeros(len(nodes) * n_groups, dtype=bool)
        flips = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

        def get_values(
            offsets: np.ndarray, groups: np.ndarray, features: np.ndarray
        ) -> np.ndarray:
            return stacked.take(
                offsets
                + features
                + rows.size * (feature_groups.take(features) == groups)
            )

        while (is_split := (left := self.left.take(nodes)) != nodes).any():
            features, thresholds, right = (
                self.features.take(nodes),
                self.thresholds.take(nodes),
                self.right.take(nodes),
            )
            flat_indices = row_offsets + features
            goes_left = rows.take(flat_indices) <= thresholds
            nodes = right + goes_left * (left - right)
            paths = np.flatnonzero(
                is_split
                & (goes_left != (replacements.take(flat_indices) <= thresholds))
            )
            groups = feature_groups.take(features.take(paths))
            first_flips = np.flatnonzero(
                ~is_flipped.take(flip_indices := paths * n_groups + groups)
            )
            is_flipped[flip_indices] = True
            paths, groups = paths.take(first_flips), groups.take(first_flips)
            siblings = (left + right - nodes).take(paths)
            flips.append(
                (
                    paths,
                    groups,
                    self.descend(
                        siblings, partial(get_values, row_offsets.take(paths), groups)
                    ),
                )
            )

        paths, groups, outputs = map(np.concatenate, zip(*flips, strict=True))
        (row, tree), baseline = np.divmod(paths, len(self.roots)), self.outputs.take(
            nodes
        )
        deltas = np.bincount(
            row * n_groups + groups,
            weights[tree] * (outputs - baseline[paths]),
            len(rows) * n_groups,
        )
        return baseline.reshape(-1, len(weights)) @ weights, deltas.reshape(
            -1, n_groups
        )

    def first(self, n_trees: int) -> FlatTrees:
        n_nodes = (
            self.roots[n_trees] if n_trees < len(self.roots) else len(self.outputs)
        )
        return FlatTrees(
            self.roots[:n_trees], *(node_array[:n_nodes] for node_array in self[1:])
        )

    def followed_by(self, other: FlatTrees) -> FlatTrees:
        offset = len(self.outputs)
        shifted = other._replace(
            roots=other.roots + offset,
            left=other.left + offset,
            right=other.right + offset,
        )
        return FlatTrees(*map(np.concatenate, zip(self, shifted, strict=True)))


@dataclass(frozen=True)
class TreeEnsemble(ArrayModel):
    """A weighted sum of regression trees over the scaled, flattened window."""

    shape: WindowShape
    trees: FlatTrees
    weights: np.ndarray
    centers: np.ndarray
    spreads: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        predictions = self.contributions(values).sum(axis=1)
        return np.where(np.isnan(values).any(axis=(1, 2)), np.nan, predictions)

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return each tree's weighted contribution to each prediction, with shape (window, tree)."""
        return self.trees.leaf_outputs(self.scaled(values)) * self.weights

    def differences(self, values: np.ndarray, nudge: float) -> np.ndarray:
        gradients = np.empty((len(values), self.shape.n_cells))
        for start in range(0, len(values), _WINDOWS_PER_BATCH):
            rows = self.scaled(values[start : start + _WINDOWS_PER_BATCH])
            forward, backward = (
                self.trees.changes(rows, self.weights, shift)
                for shift in (nudge, -nudge)
            )
            np.divide(
                forward - backward,
                2 * nudge,
                out=gradients[start : start + _WINDOWS_PER_BATCH],
            )
        return gradients.reshape(values.shape)

    def predict_mixed(
        self, values: np.ndarray, replacements: np.ndarray, keep_masks: np.ndarray
    ) -> np.ndarray:
        """Predict once per mask, taking the inputs it does not keep from `replacements`.

        Each split reads from the array that the mask selects, so mixed windows are never materialized.
        """
        n_cells = self.shape.n_cells
        roots = self.trees.roots
        original_rows = self.scaled(values)
        replacement_rows = self.scaled(np.broadcast_to(replacements, values.shape))
        if np.array_equal(keep_masks, ~np.eye(keep_masks.shape[1], dtype=bool)):
            return self.trees.swapped(
                original_rows, replacement_rows, self.weights, keep_masks.shape[1]
            )
        stacked = np.hstack([replacement_rows, original_rows])
        source_offsets = n_cells * keep_masks
        input_indices = np.arange(n_cells) % keep_masks.shape[1]
        mask_offsets = np.arange(len(keep_masks))[:, None] * keep_masks.shape[1]

        def predict_batch(rows: np.ndarray) -> np.ndarray:
            row_offsets = np.arange(len(rows))[:, None, None] * rows.shape[1]
            outputs = self.trees.descend(
                np.tile(roots, (len(rows), len(keep_masks), 1)),
                lambda cols: rows.take(
                    row_offsets
                    + source_offsets.take(mask_offsets + input_indices[cols])
                    + cols
                ),
            )
            return outputs @ self.weights

        step = max(1, _PATHS_PER_BATCH // (len(keep_masks) * len(roots)))
        return np.concatenate(
            [
                predict_batch(stacked[start : start + step])
                for start in range(0, len(stacked), step)
            ]
        )

    def first(self, n_trees: int) -> TreeEnsemble:
        return replace(
            self, trees=self.trees.first(n_trees), weights=self.weights[:n_trees]
        )

    def plus(self, other: TreeEnsemble) -> TreeEnsemble:
        """Return the sum of two ensembles, which must use the same scaler."""
        return replace(
            self,
            trees=self.trees.followed_by(other.trees),
            weights=np.append(self.weights, other.weights),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_model_record(
            spark,
            path,
            self,
            _SCHEMA,
            *self.trees,
            self.weights,
            self.centers,
            self.spreads,
        )

    @classmethod
    def from_row(cls, row: Row) -> TreeEnsemble:
        trees = FlatTrees(*(np.array(row[name]) for name in FlatTrees._fields))
        return cls(
            shape_from_record(row),
            trees,
            *(np.array(row[attr.name]) for attr in fields(cls)[2:]),
        )


@dataclass(frozen=True)
class ForestLearner:
    """Random forest learner. All trees are trained together, with one pass over the data per level.

    If the windows would exceed `vector_bytes` as feature vectors, they are binned row by row instead. This fits
    the same kind of trees on the same windows, but with different random sampling.
    """

    trees: int = 12
    depth: int = 7
    seed: int = 42
    vector_bytes: int = field(default=1 << 30, kw_only=True)

    def fit(
        self, windows: WindowSet, tasks: Sequence[FitTask]
    ) -> list[TreeEnsemble | None]:
        return [
            task.settings(self)._fit_one(windows, FitTask(task.folds, task.scaler))
            for task in tasks
        ]

    def needs_bins(self, n_windows: int, shape: WindowShape) -> bool:
        return 8 * n_windows * shape.n_cells > max(self.vector_bytes, 0)

    def _fit_one(self, windows: WindowSet, task: FitTask) -> TreeEnsemble | None:
        train_windows = task.chosen(windows)
        if self.needs_bins(n_windows := train_windows.count(), windows.shape):
            return self._fit_binned(train_windows, n_windows, task.scaler.arrays())
        (model,) = SparkMlLearner(self._estimator()).fit(windows, [task])
        if model is None:
            return None
        (ensemble,) = model.pipeline.stages
        trees = FlatTrees.of(windows.packs.sparkSession, ensemble)
        return TreeEnsemble(
            windows.shape,
            trees,
            self._weights(np.array(ensemble.treeWeights)),
            *task.scaler.arrays(),
        )

    def _fit_binned(
        self, windows: WindowSet, n_windows: int, scaling: Sequence[np.ndarray]
    ) -> TreeEnsemble:
        if self.trees < 1 or self.depth < 0:
            raise ValueError(
                "An ensemble needs at least one tree, and a depth that is not negative"
            )
        edges = compute_bin_edges(windows, n_windows, scaling, self.seed)
        with BinnedWindows.of(windows, n_windows, scaling, edges).held() as binned:
            trees, weights = self.grow(binned)
        return TreeEnsemble(
            windows.shape, FlatTrees.from_nodes(trees), weights, *scaling
        )

    def grow(self, binned: BinnedWindows) -> tuple[list[Tree], np.ndarray]:
        """Train on binned windows and return the trees and their weights."""
        return binned.forest(self.trees, self.depth, self.seed), np.full(
            self.trees, 1 / self.trees
        )

    def _estimator(self) -> Estimator:
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )

    def _weights(self, tree_weights: np.ndarray) -> np.ndarray:
        return tree_weights / len(tree_weights)


@dataclass(frozen=True)
class BoostedTreesLearner(ForestLearner):
    """Gradient-boosted trees learner. Trees are trained sequentially."""

    trees: int = 20
    depth: int = 4
    learning_rate: float = 0.1

    def grow(
        self, binned: BinnedWindows, initial_trees: Sequence[Tree] = ()
    ) -> tuple[list[Tree], np.ndarray]:
        if not 0 < self.learning_rate <= 1:
            raise ValueError("The learning rate must lie above 0 and at most at 1")
        trees = binned.boosted(
            self.trees, self.depth, self.learning_rate, self.seed, initial_trees
        )
        return trees, np.append(1.0, np.full(self.trees - 1, self.learning_rate))

    def _estimator(self) -> Estimator:
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )

    def _weights(self, tree_weights: np.ndarray) -> np.ndarray:
        return tree_weights
