"""Common interfaces and base classes for models and learners."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from wearline.functions.scalar import array
from wearline.models.window_set import WindowSet, WindowShape
from wearline.operators.scaling import Scaler
from wearline.session import create_small_df
from wearline.sources.store import Table

# Step size for central differences, in scaled units.
PERTURBATION_STEP = 0.05

_COALITIONS_PER_BATCH = 4096
_PERTURBATIONS_PER_BATCH = 1024


class Model(Protocol):
    """A fitted model with its scaler and input window shape."""

    shape: WindowShape
    scaler: Scaler

    def score(self, windows: WindowSet) -> DataFrame:
        """Return one row per window with its key, `y_true` and `y_pred`."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that `families.load_model` restores it with identical predictions."""


def save_model_record(
    spark: SparkSession, path: str, model: Model, schema: str, *fields: Any
) -> None:
    """Save a model as a single-row table with its `kind`, its window shape, and the `fields` described by `schema`."""
    record = (type(model).__name__, *astuple(model.shape), *fields)
    base_schema = "kind string, length int, inputs array<string>, label string"
    Table(spark, path).replace(
        create_small_df(spark, [record], f"{base_schema}, {schema}")
    )


def shape_from_record(record: Row) -> WindowShape:
    return WindowShape(record.length, tuple(record.inputs), record.label)


@dataclass(frozen=True)
class FitTask:
    """Specifies one model to fit: its training folds, its fitted scaler, and the hyperparameters
    that override the learner's settings."""

    folds: tuple[int, ...]
    scaler: Scaler
    params: tuple[tuple[str, Any], ...] = ()

    def settings[L](self, learner: L) -> L:
        params = dict(self.params)
        return (
            learner.with_settings(**params)
            if hasattr(learner, "with_settings")
            else replace(learner, **params)
        )

    def chosen(self, windows: WindowSet) -> WindowSet:
        """Select this task's training windows, emitting each once per occurrence of its fold in `folds`."""
        explode_expr = f"explode(filter({array(map(str, self.folds))}, chosen -> chosen = fold)) AS copy"
        return replace(
            windows, packs=windows.packs.selectExpr("*", explode_expr).drop("copy")
        )


def get_task_folds(tasks: Sequence[FitTask]) -> set[int]:
    return {fold for task in tasks for fold in task.folds}


class Learner(Protocol):
    """An estimator for a model family. It must be a dataclass of its hyperparameters or implement `with_settings`."""

    def fit(self, windows: WindowSet, tasks: Sequence[FitTask]) -> list[Model | None]:
        """Fit one model per task, returning None for tasks with no windows. Tasks share data passes where possible."""


class ArrayModel:
    """Base class for models evaluated with NumPy in Spark tasks, which enables explanations and streaming inference.

    `values` are unscaled windows of shape (window, step, input). The model applies the scaling itself.
    """

    shape: WindowShape
    centers: np.ndarray
    spreads: np.ndarray

    @property
    def scaler(self) -> Scaler:
        return Scaler.given(self.shape.inputs, self.centers, self.spreads)

    def scaled(self, values: np.ndarray) -> np.ndarray:
        """Scale and flatten each window, oldest time step first."""
        centers, scales = np.tile(
            [self.centers, self.spreads], self.shape.length
        ).astype(float)
        centered = values.reshape(len(values), self.shape.n_cells) - centers
        return np.divide(centered, scales, out=centered)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return one prediction per window, or NaN for a window with any NaN input."""
        raise NotImplementedError

    def gradient(self, values: np.ndarray) -> np.ndarray:
        """Return the gradient of each prediction with respect to its scaled inputs, in the same shape as `values`.

        Models without an analytic gradient fall back to central `differences`.
        """
        return self.differences(values, PERTURBATION_STEP)

    def differences(self, values: np.ndarray, nudge: float) -> np.ndarray:
        """Compute central differences by perturbing one scaled value at a time by +/- `nudge`.

        This scores two copies of a window per value. Subclasses can exploit their model structure to do less work.
        """
        flat = values.reshape(len(values), self.shape.n_cells)
        steps = np.tile(nudge * self.spreads, self.shape.length)
        deltas = np.zeros(flat.shape)
        for start in range(0, flat.size, _PERTURBATIONS_PER_BATCH):
            rows, cols = np.divmod(
                np.arange(start, min(start + _PERTURBATIONS_PER_BATCH, flat.size)),
                len(steps),
            )
            perturbed = flat[rows]
            for sign in (1, -1):
                perturbed[np.arange(len(perturbed)), cols] = (
                    flat[rows, cols] + sign * steps[cols]
                )
                deltas[rows, cols] += sign * self.predict(
                    perturbed.reshape(-1, *values.shape[1:])
                )
        return deltas.reshape(values.shape) / (2 * nudge)

    def sensitivity(self, values: np.ndarray, nudge: float | None = None) -> np.ndarray:
        """Return the absolute `gradient`, or the model-agnostic absolute `differences` if `nudge` is given."""
        return np.abs(
            self.gradient(values) if nudge is None else self.differences(values, nudge)
        )

    def draw(self, values: np.ndarray, n_draws: int, seeds: np.ndarray) -> np.ndarray:
        """Sample stochastic predictions of shape (window, draw). All draws are equal for a deterministic model.

        Each window's draws depend only on its own seed.
        """
        return np.repeat(self.predict(values)[:, None], n_draws, axis=1)

    def predict_mixed(
        self, values: np.ndarray, background: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Predict with some features replaced by `background` values. The result has shape (window, coalition).

        Each row of `masks` defines a coalition: a feature comes from `values` if true and from `background` if false.
        """
        background, step = np.broadcast_to(background, values.shape), max(
            1, _COALITIONS_PER_BATCH // len(masks)
        )
        masked_batches = (
            np.where(
                masks[:, None, :],
                values[start : start + step, None],
                background[start : start + step, None],
            )
            for start in range(0, len(values), step)
        )
        predictions = [
            self.predict(batch.reshape(-1, *values.shape[1:]))
            for batch in masked_batches
        ]
        return np.concatenate(predictions).reshape(len(values), len(masks))

    def score(self, windows: WindowSet) -> DataFrame:
        return windows.map(
            lambda batch: {"y_pred": self.predict(batch.values)}, "y_pred double"
        )
