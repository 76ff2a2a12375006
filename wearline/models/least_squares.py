"""Least-squares models fitted in closed form from window means and covariances.

A single pass over the data computes mergeable moments for every fold. Five cross-validation fits
or fifty tuning trials therefore cost the same scan as one fit, and only fixed-size matrices
are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wearline.columns import SETTING_COLUMNS
from wearline.models.base import FitTask, get_task_folds
from wearline.models.dense import DenseModel
from wearline.models.window_set import (
    WindowBatch,
    WindowSet,
    WindowShape,
    aggregate_batches,
    unpack_windows,
)
from wearline.operators.scaling import Scaler

# Relative threshold below which a standard deviation or eigenvalue is treated as rounding error.
_NUMERICAL_TOLERANCE = 1e-12
_PACKS_PER_BATCH = 16
# Columns excluded by each `inputs` option of the linear model.
INPUT_CHOICES = {
    "all": [],
    "channels": ["cycle_no"],
    "sensors": ["cycle_no", *SETTING_COLUMNS],
}


class LinearFunction(NamedTuple):
    """A linear function of a feature vector."""

    slopes: np.ndarray
    intercept: float


class Moments(NamedTuple):
    """Row count, means and covariance matrix of the features and the label, with the label last."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    def select(self, features: Sequence[int]) -> Moments:
        indices = [*features, -1]
        return Moments(
            self.n, self.mean[indices], self.covariance[np.ix_(indices, indices)]
        )

    def standardized(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's inverse standard deviation (0 if constant) and the standardized normal equations."""
        stddevs = np.sqrt(np.diagonal(self.covariance))[:-1]
        has_variance = stddevs > _NUMERICAL_TOLERANCE * np.abs(self.mean[:-1])
        scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=has_variance)
        correlations = self.covariance[:-1, :-1] * np.outer(scales, scales)
        if not np.isfinite(correlations).all():
            raise ArithmeticError(
                "Some readings are too large to square; clean the fleet first"
            )
        return scales, correlations, self.covariance[:-1, -1] * scales

    def through_mean(self, slopes: np.ndarray) -> LinearFunction:
        return LinearFunction(slopes, float(self.mean[-1] - self.mean[:-1] @ slopes))

    def best_line(self, l2: float | np.ndarray = 0.0) -> LinearFunction:
        """Solve least squares with a scalar or per-feature ridge penalty `l2` on the standardized coefficients.

        Directions with zero variance get zero weight.
        """
        scales, correlations, targets = self.standardized()
        eigvals, eigvecs = np.linalg.eigh(correlations + l2 * np.eye(len(scales)))
        eigvecs = eigvecs[:, eigvals > _NUMERICAL_TOLERANCE]
        eigvals = eigvals[eigvals > _NUMERICAL_TOLERANCE]
        return self.through_mean(scales * (eigvecs @ (targets @ eigvecs / eigvals)))

    def best_line_of(
        self, feature_mask: np.ndarray, l2: float | np.ndarray
    ) -> LinearFunction:
        """Run `best_line` on the features selected by `feature_mask`, leaving all other coefficients at zero."""
        slopes = np.zeros(len(feature_mask))
        penalties = np.broadcast_to(l2, len(feature_mask))[feature_mask]
        slopes[feature_mask] = (
            self.select(np.flatnonzero(feature_mask)).best_line(penalties).slopes
        )
        return self.through_mean(slopes)

    def squared_error(self, linear_fn: LinearFunction) -> float:
        """Compute the exact mean squared error of `linear_fn` from the moments, without scoring the rows."""
        residual_weights = np.append(-linear_fn.slopes, 1)
        bias = self.mean @ residual_weights - linear_fn.intercept
        return float(
            max(residual_weights @ self.covariance @ residual_weights, 0) + bias**2
        )


# Computes per-fold moments in one pass, over the windows or over features derived by an optional function.
MomentSource = Callable[..., dict[int, Moments]]


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
    (n_left, mean_left, cov_left), (n_right, mean_right, cov_right) = left, right
    weight = n_right / (n_left + n_right)
    delta = mean_right - mean_left
    covariance = (
        (1 - weight) * cov_left
        + weight * cov_right
        + np.outer(delta * weight * (1 - weight), delta)
    )
    return n_left + n_right, mean_left + weight * delta, covariance


def fold_moments(
    windows: WindowSet,
    folds: Collection[int],
    features: Callable[[np.ndarray], np.ndarray] | None = None,
) -> dict[int, Moments]:
    """Compute the moments of the flattened windows in each of `folds`, applying the `features` transform if given."""

    def summarize(batches: Iterator[WindowBatch]) -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            for fold, group in batch.split_by("fold"):
                flat = group.values.reshape(len(group), -1)
                rows = np.column_stack(
                    [features(flat) if features else flat, group.labels]
                )
                mean = rows.mean(axis=0)
                rows -= mean
                yield fold, (len(rows), mean, rows.T @ rows / len(rows))

    by_fold = windows.in_folds(folds).aggregate(
        summarize, _merge_moments, n_keys=len(folds)
    )
    return {fold: Moments(*moments) for fold, moments in by_fold.items()}


def resample_moments(
    windows: WindowSet,
    copies: str,
    n_resamples: int,
    features: Callable[[np.ndarray], np.ndarray] | None = None,
) -> dict[int, Moments]:
    """Compute moments for overlapping resamples. `copies` is a SQL array of a pack's count in each resample.

    Each pack's moments are computed once, regardless of how many resamples include it.
    """
    shape = windows.shape

    def summarize_packs(packs: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        batch = WindowBatch.concat(list(unpack_windows([packs], shape)))
        sizes = packs["n_windows"].to_numpy()
        flat = batch.values.reshape(len(batch), -1)
        rows = np.column_stack([features(flat) if features else flat, batch.labels])
        n_cols = rows.shape[1]
        means = np.empty((len(sizes), n_cols))
        scatters = np.empty((len(sizes), n_cols, n_cols))
        for pack_rows, mean, scatter in zip(
            np.split(rows, np.cumsum(sizes)[:-1]), means, scatters, strict=True
        ):
            pack_rows -= pack_rows.mean(axis=0, out=mean)
            np.matmul(pack_rows.T, pack_rows, out=scatter)
        sample_counts = packs["copies"].flatten().to_numpy().reshape(-1, n_resamples).T
        for resample_id, within_scatter in enumerate(
            np.tensordot(sample_counts.astype(float), scatters, axes=1)
        ):
            weights = sample_counts[resample_id] * sizes
            if n := int(weights.sum()):
                mean = weights @ means / n
                yield resample_id, (
                    n,
                    mean,
                    (within_scatter + (means - mean).T * weights @ (means - mean)) / n,
                )

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for packs in batches:
            for start in range(0, len(packs), _PACKS_PER_BATCH):
                yield from summarize_packs(packs.slice(start, _PACKS_PER_BATCH))

    packs_df = windows.packs.where("n_windows > 0").selectExpr(
        "*", f"{copies} AS copies"
    )
    return {
        resample_id: Moments(*moments)
        for resample_id, moments in aggregate_batches(
            packs_df, summarize, _merge_moments, n_resamples
        ).items()
    }


def pool_moments(
    by_fold: Mapping[int, Moments], folds: Iterable[int]
) -> Moments | None:
    """Merge the moments of `folds`, counting a repeated fold once per occurrence. Return None if there is no data."""
    moments = [by_fold[fold] for fold in folds if fold in by_fold]
    return Moments(*reduce(_merge_moments, moments)) if moments else None


def to_linear_model(
    linear_fn: LinearFunction, scaler: Scaler, shape: WindowShape
) -> DenseModel:
    """Convert a linear function of unscaled windows to an equivalent model on scaled windows."""
    return _build_dense_model(
        "linear", "identity", linear_fn, scaler, shape, np.zeros(1), np.ones(1), 0.0
    )


def _build_dense_model(
    name: str,
    activation: str,
    linear_fn: LinearFunction,
    scaler: Scaler,
    shape: WindowShape,
    thresholds: np.ndarray,
    out_weights: np.ndarray,
    out_bias: float,
) -> DenseModel:
    """Build a dense model in which each hidden unit's pre-activation is `linear_fn` minus that unit's threshold."""
    centers, scales = scaler.arrays()
    slopes = linear_fn.slopes.reshape(-1, len(centers))
    weights = np.tile((slopes * scales).ravel(), len(thresholds))
    biases = linear_fn.intercept + (slopes * centers).sum() - thresholds
    return DenseModel(
        name, activation, centers, scales, weights, biases, out_weights, out_bias, shape
    )


@dataclass(frozen=True)
class LinearLearner:
    """Fits remaining useful life as a linear function of the window, in one pass over the data.

    Uses the selected `inputs` from the last `lookback` time steps. The ridge penalty `l2` is multiplied by
    each step's age raised to the power `age_penalty`.
    """

    l2: float = 0.0
    age_penalty: float = 0.0
    lookback: int | None = None
    inputs: str = "all"

    def __post_init__(self) -> None:
        if self.l2 < 0 or (self.lookback is not None and self.lookback < 1):
            raise ValueError("l2 must not be negative and lookback must be at least 1")
        if self.inputs not in INPUT_CHOICES:
            raise ValueError(f"inputs must be one of {', '.join(INPUT_CHOICES)}")

    def cells(self, shape: WindowShape) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature mask and per-feature ridge penalties for a flattened window."""
        ages = np.repeat(np.arange(shape.length, 0, -1), len(shape.inputs))
        input_mask = np.tile(
            [name not in INPUT_CHOICES[self.inputs] for name in shape.inputs],
            shape.length,
        )
        return input_mask & (
            ages <= (self.lookback or np.inf)
        ), self.l2 * ages ** float(self.age_penalty)

    def line(self, moments: Moments, shape: WindowShape) -> LinearFunction:
        return moments.best_line_of(*self.cells(shape))

    def fit(
        self, windows: WindowSet, tasks: Sequence[FitTask]
    ) -> list[DenseModel | None]:
        return self.fit_moments(
            partial(fold_moments, windows, get_task_folds(tasks)), windows.shape, tasks
        )

    def fit_moments(
        self, source: MomentSource, shape: WindowShape, tasks: Sequence[FitTask]
    ) -> list[DenseModel | None]:
        by_fold = source()
        pooled = (pool_moments(by_fold, task.folds) for task in tasks)
        return [
            moments
            and to_linear_model(
                task.settings(self).line(moments, shape), task.scaler, shape
            )
            for moments, task in zip(pooled, tasks, strict=True)
        ]


@dataclass(frozen=True)
class WearCurveLearner:
    """Fits remaining useful life as a piecewise linear function of a linear wear index, in two passes.

    Sensor readings are nearly flat for most of an engine's life and then drift quickly, which a linear model
    cannot capture. The first pass fits the index by ridge regression and the second fits the curve. The curve
    is constant beyond its outer knots, which bounds predictions for outlier engines. The index excludes
    the cycle counter because it keeps increasing across overhauls while wear resets.
    """

    l2: float = 0.01
    knots: int = 16

    def __post_init__(self) -> None:
        if self.l2 < 0 or self.knots < 2:
            raise ValueError(
                "l2 must not be negative, and a curve needs at least two knots"
            )

    def fit(
        self, windows: WindowSet, tasks: Sequence[FitTask]
    ) -> list[DenseModel | None]:
        return self.fit_moments(
            partial(fold_moments, windows, get_task_folds(tasks)), windows.shape, tasks
        )

    def fit_moments(
        self, source: MomentSource, shape: WindowShape, tasks: Sequence[FitTask]
    ) -> list[DenseModel | None]:
        by_fold = source()
        pooled = {task: pool_moments(by_fold, task.folds) for task in tasks}
        wear_indexes = {
            task: task.settings(self)._index(moments, shape)
            for task, moments in pooled.items()
            if moments
        }
        if not wear_indexes:
            return [None] * len(tasks)
        slopes = np.column_stack(
            [linear_fn.slopes for linear_fn, _ in wear_indexes.values()]
        )
        task_edges = [
            knots - linear_fn.intercept for linear_fn, knots in wear_indexes.values()
        ]
        lower = np.concatenate([edges[:-1] for edges in task_edges])
        upper = np.concatenate([edges[1:] for edges in task_edges])
        task_indices = np.repeat(
            np.arange(len(task_edges)), [len(edges) - 1 for edges in task_edges]
        )

        def compute_ramp_features(flat: np.ndarray) -> np.ndarray:
            """Clip each task's wear index to each knot interval and subtract the interval's lower bound."""
            return np.clip((flat @ slopes)[:, task_indices], lower, upper) - lower

        ramp_moments_by_fold = source(compute_ramp_features)
        models = {}
        for task_index, (task, (linear_fn, knots)) in enumerate(wear_indexes.items()):
            ramp_moments = pool_moments(ramp_moments_by_fold, task.folds).select(
                np.flatnonzero(task_indices == task_index)
            )
            curve = ramp_moments.best_line(task.settings(self).l2 / 10)
            slope_changes = np.diff(curve.slopes, prepend=0, append=0)
            models[task] = _build_dense_model(
                "wear_curve",
                "relu",
                linear_fn,
                task.scaler,
                shape,
                knots,
                slope_changes,
                curve.intercept,
            )
        return [models.get(task) for task in tasks]

    def _index(
        self, moments: Moments, shape: WindowShape
    ) -> tuple[LinearFunction, np.ndarray]:
        """Fit the wear index and return it with knots evenly spaced within three standard deviations of its mean."""
        linear_fn = LinearLearner(self.l2, inputs="channels").line(moments, shape)
        variance = linear_fn.slopes @ moments.covariance[:-1, :-1] @ linear_fn.slopes
        return linear_fn, moments.mean[-1] + np.sqrt(max(variance, 0)) * np.linspace(
            -3, 3, self.knots
        )
