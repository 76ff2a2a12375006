"""Dense networks with one hidden layer over the whole window, as stored in the `saved_models` table."""

from __future__ import annotations

from dataclasses import astuple, dataclass, fields

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from wearline.models.base import ArrayModel, save_model_record, shape_from_record
from wearline.models.window_set import WindowShape
from wearline.sources.tables import SCHEMAS, read_raw


@dataclass(frozen=True)
class DenseModel(ArrayModel):
    """prediction = out_bias + out_weights . f(biases + weights . scaled window).

    `f` is `relu` or `identity`. `weights` holds one weight per time step and feature, grouped by hidden unit.
    """

    model_name: str
    activation: str
    centers: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    out_weights: np.ndarray
    out_bias: float
    shape: WindowShape = WindowShape()

    def __post_init__(self) -> None:
        if self.activation not in ("relu", "identity"):
            raise ValueError(
                f"Model {self.model_name!r} has unknown activation {self.activation!r}"
            )

    def predict(self, values: np.ndarray) -> np.ndarray:
        return self._output(self._unit_inputs(values))

    def gradient(self, values: np.ndarray) -> np.ndarray:
        is_active = (self._unit_inputs(values) > 0) | (self.activation == "identity")
        return np.tensordot(is_active * self.out_weights, self._kernels(), axes=1)

    def differences(self, values: np.ndarray, nudge: float) -> np.ndarray:
        """Compute central differences in closed form.

        A perturbation shifts each pre-activation by a fixed amount, and ReLU passes only the part above zero.
        If no perturbation moves a unit across zero, its central difference equals its derivative.
        """
        if self.activation == "identity":
            return self.gradient(values)
        preacts = self._unit_inputs(values)
        kernels = self._kernels()
        shifts = nudge * np.abs(kernels)
        is_linear = np.abs(preacts) > shifts.max(axis=(1, 2))
        deltas = np.tensordot(
            (is_linear & (preacts > 0)) * (2 * nudge * self.out_weights),
            kernels,
            axes=1,
        )
        for unit, (kernel, shift, weight) in enumerate(
            zip(kernels, shifts, self.out_weights, strict=True)
        ):
            near_zero = np.flatnonzero(~is_linear[:, unit])
            deltas[near_zero] += (
                weight
                * np.sign(kernel)
                * np.clip(preacts[near_zero, unit, None, None] + shift, 0, 2 * shift)
            )
        deltas /= 2 * nudge
        return deltas

    def predict_mixed(
        self, values: np.ndarray, background: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Predict all coalitions. Pre-activations are additive, so each feature's contribution is computed only once."""
        contribs = self._shares(values)
        background_contribs = self._shares(np.broadcast_to(background, values.shape))
        sums = np.tensordot(
            masks.astype(float), contribs - background_contribs, axes=1
        ) + background_contribs.sum(axis=0)
        return self._output(sums + self.biases).T

    def save(self, spark: SparkSession, path: str) -> None:
        save_model_record(
            spark, path, self, SCHEMAS["saved_models"], *astuple(self)[:-1]
        )

    @classmethod
    def from_row(cls, row: Row) -> DenseModel:
        """Build a model from a saved model record, or from a `saved_models` row using the default window shape."""
        values = (row[field.name] for field in fields(cls)[:-1])
        shape = shape_from_record(row) if "inputs" in row else WindowShape()
        return cls(*(np.array(x) if isinstance(x, list) else x for x in values), shape)

    def _kernels(self) -> np.ndarray:
        return self.weights.reshape(len(self.biases), self.shape.length, -1)

    def _centered(self, values: np.ndarray) -> np.ndarray:
        """Center and flatten each window. The much smaller kernels are divided by `spreads` instead of the data."""
        centers = np.tile(self.centers, values.shape[1])
        return values.reshape(len(values), len(centers)) - centers

    def _unit_inputs(self, values: np.ndarray) -> np.ndarray:
        kernels = (self._kernels() / self.spreads).reshape(len(self.biases), -1)
        return self._centered(values) @ kernels.T + self.biases

    def _shares(self, values: np.ndarray) -> np.ndarray:
        """Return each input feature's contribution to each hidden unit, with shape (input, window, unit)."""
        by_feature = self._centered(values).reshape(values.shape).transpose(2, 0, 1)
        kernels = (self._kernels() / self.spreads).T
        return np.ascontiguousarray(by_feature) @ np.ascontiguousarray(kernels)

    def _output(self, preacts: np.ndarray) -> np.ndarray:
        activations = np.maximum(preacts, 0) if self.activation == "relu" else preacts
        return activations @ self.out_weights + self.out_bias


def read_saved_models(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DenseModel]:
    """Load the named models (all by default) from the `saved_models` input table, sorted by name."""
    models_df = read_raw(spark, data_dir, "saved_models")
    rows = (
        models_df.where(F.col("model_name").isin(*names)) if names else models_df
    ).collect()
    models = [
        DenseModel.from_row(row) for row in sorted(rows, key=lambda row: row.model_name)
    ]
    missing = set(names) - {model.model_name for model in models}
    if missing:
        raise LookupError(
            f"No saved model is named {', '.join(map(repr, sorted(missing)))}"
        )
    return models
