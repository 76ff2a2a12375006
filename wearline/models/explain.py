"""Feature and time step importance for model predictions.

All methods work on any stored model. Sensitivity is the absolute derivative of the prediction with respect to
the scaled inputs, which makes features with different units comparable. Central differences are used when a
model has no gradients or when a step size (`nudge`) is given; see `ArrayModel.sensitivity`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS
from wearline.functions.arrays import append_columns
from wearline.functions.scalar import column_names_literal
from wearline.models import shapley
from wearline.models.base import PERTURBATION_STEP, ArrayModel, Model
from wearline.models.window_set import KEY_FIELDS, WindowBatch, WindowSet
from wearline.operators.groups import top_per_group
from wearline.operators.uncertainty import with_confidence

# Up to this many inputs, evaluating every coalition costs no more than sampling permutations.
MAX_ENUMERATED_INPUTS = 14


def input_order_sql(inputs: Sequence[str]) -> str:
    """Build a SQL sort key that orders the `feature` column by position in the model's `inputs`."""
    return f"array_position({column_names_literal(inputs)}, feature)"


def rank_inputs(
    scores: DataFrame, inputs: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a `place` column ranking each group's inputs by descending `importance`, breaking ties by input order."""
    return top_per_group(
        scores, keys, ["importance DESC", input_order_sql(inputs)], len(inputs)
    )


def _feature_name_sql(windows: WindowSet) -> str:
    return f"{column_names_literal(windows.shape.inputs)}[slot] AS feature"


def explain_predictions(
    windows: WindowSet, model: Model, nudge: float | None = None
) -> DataFrame:
    """Return each prediction with its error and its mean sensitivity per input and per time step."""
    n_steps = windows.shape.length
    n_inputs = len(windows.shape.inputs)

    def explain_batch(batch: WindowBatch) -> dict[str, np.ndarray]:
        sensitivity = model.sensitivity(batch.values, nudge)
        return {
            "y_pred": model.predict(batch.values),
            "feature_contributions": sensitivity.mean(axis=1),
            "step_importance": sensitivity.mean(axis=2),
        }

    def average_slopes(
        group_axis: str, group_size: int, reduce_axis: str, reduce_size: int
    ) -> Column:
        merge_sql = (
            f"(total, {reduce_axis}) -> total + abs(slopes[step * {n_inputs} + slot])"
        )
        mean_sql = f"aggregate(sequence(0, {reduce_size - 1}), 0D, {merge_sql}) / {reduce_size}"
        return F.expr(
            f"transform(sequence(0, {group_size - 1}), {group_axis} -> {mean_sql})"
        )

    if isinstance(model, ArrayModel):
        fields = "y_pred double, feature_contributions array<double>, step_importance array<double>"
        explained = windows.map(explain_batch, fields)
    else:
        by_input = average_slopes("slot", n_inputs, "step", n_steps)
        by_step = average_slopes("step", n_steps, "slot", n_inputs)
        scored = model.score_with_differences(windows, nudge or PERTURBATION_STEP)
        explained = scored.withColumns(
            {"feature_contributions": by_input, "step_importance": by_step}
        )
    return explained.selectExpr(
        *CYCLE_KEYS,
        "y_true",
        "y_pred",
        "y_true - y_pred AS residual",
        "abs(y_true - y_pred) AS absolute_error",
        "feature_contributions",
        "step_importance",
    )


def prediction_confidence(
    windows: WindowSet, model: Model, n_draws: int = 10, seed: int = 42
) -> DataFrame:
    """Return each prediction with `n_draws` Monte Carlo dropout samples and the resulting confidence score."""
    if not isinstance(model, ArrayModel):
        return with_confidence(
            model.score(windows)
            .withColumn("draws", F.array_repeat("y_pred", n_draws))
            .drop("fold")
        )

    def predict_batch(batch: WindowBatch) -> dict[str, np.ndarray]:
        draws = model.draw(batch.values, n_draws, batch.seeds(seed))
        return {"y_pred": model.predict(batch.values), "draws": draws}

    return with_confidence(
        windows.map(predict_batch, "y_pred double, draws array<double>").drop("fold")
    )


def analyze_predictions(
    windows: WindowSet, model: Model, keys: DataFrame, nudge: float | None = None
) -> DataFrame:
    """Run `explain_predictions` on the windows matching `keys` and add a `confidence` column."""
    selected = windows.at(keys).materialized()
    confidence = prediction_confidence(selected, model).select(
        *CYCLE_KEYS, "confidence"
    )
    return explain_predictions(selected, model, nudge).join(confidence, CYCLE_KEYS)


def _sensitivity_sums(
    windows: WindowSet, models: Mapping[str, Model], nudge: float | None = None
) -> DataFrame:
    """Return partial sensitivity sums by input and by step. Each row covers `n` windows for one model and dataset."""
    array_models = {
        name: model for name, model in models.items() if isinstance(model, ArrayModel)
    }

    def sum_batch(batch: WindowBatch) -> Iterator[pa.RecordBatch]:
        for dataset_id, group in batch.split_by("dataset_id"):
            for name, model in array_models.items():
                total = model.sensitivity(group.values, nudge).sum(
                    axis=0, keepdims=True
                )
                metadata = pa.record_batch(
                    {
                        "model_name": [name],
                        "dataset_id": [dataset_id],
                        "n": [len(group)],
                    }
                )
                yield append_columns(
                    metadata,
                    {"by_input": total.mean(axis=1), "by_step": total.mean(axis=2)},
                )

    def explain_per_window(name: str) -> DataFrame:
        explained = explain_predictions(windows, models[name], nudge).withColumn(
            "model_name", F.lit(name)
        )
        sensitivity_exprs = (
            "feature_contributions AS by_input",
            "step_importance AS by_step",
        )
        return explained.selectExpr(
            "model_name", "dataset_id", "1L AS n", *sensitivity_exprs
        )

    dfs = [explain_per_window(name) for name in models if name not in array_models]
    if array_models or not dfs:
        schema = "model_name string, dataset_id bigint, n bigint, by_input array<double>, by_step array<double>"
        dfs.append(windows.flat_map(sum_batch, schema))
    return reduce(DataFrame.unionByName, dfs)


def input_sensitivity(
    windows: WindowSet, models: Mapping[str, Model], nudge: float | None = None
) -> DataFrame:
    """Return the sensitivity per model and input, averaged over all time steps and windows."""
    return (
        _sensitivity_sums(windows, models, nudge)
        .selectExpr("model_name", "n", "posexplode(by_input) AS (slot, total)")
        .groupBy("model_name", F.expr(_feature_name_sql(windows)))
        .agg(F.expr("sum(total) / sum(n) AS importance"))
    )


def step_sensitivity(windows: WindowSet, model: Model) -> DataFrame:
    """Return the sensitivity per dataset and time step, averaged over all inputs and windows."""
    return (
        _sensitivity_sums(windows, {"": model})
        .selectExpr("dataset_id", "n", "posexplode(by_step) AS (step_no, total)")
        .groupBy("dataset_id", "step_no")
        .agg(F.sum("n").alias("n"), F.expr("sum(total) / sum(n) AS importance"))
    )


def compute_mean_window(windows: WindowSet) -> np.ndarray:
    """Return the element-wise mean of all windows with shape (1, step, input), or zeros if there are none."""

    def sum_batches(
        batches: Iterator[WindowBatch],
    ) -> Iterator[tuple[str, np.ndarray | int]]:
        for batch in batches:
            yield "total", batch.values.sum(axis=0, keepdims=True)
            yield "n", len(batch)

    sums = windows.aggregate(sum_batches)
    return (
        sums["total"] / sums["n"]
        if sums
        else np.zeros((1, windows.shape.length, len(windows.shape.inputs)))
    )


def linear_shapley_importance(windows: WindowSet, model: ArrayModel) -> DataFrame:
    """Return the mean absolute Shapley value of each input of a linear model, across time steps and windows.

    For a linear model, the exact Shapley value of an element is its coefficient times its deviation from the mean.
    """
    background = compute_mean_window(windows)
    slopes = np.abs(model.gradient(background)) / model.spreads

    def sum_batch(batch: WindowBatch) -> list[pa.RecordBatch]:
        total = (slopes * np.abs(batch.values - background).sum(axis=0)).mean(axis=1)
        return [append_columns(pa.record_batch({"n": [len(batch)]}), {"totals": total})]

    return (
        windows.flat_map(sum_batch, "n bigint, totals array<double>")
        .selectExpr("n", "posexplode(totals) AS (slot, total)")
        .groupBy(F.expr(_feature_name_sql(windows)))
        .agg(F.expr("sum(total) / sum(n) AS importance"))
    )


def shapley_values(
    windows: WindowSet, model: Model, n_windows: int, seed: int = 42
) -> DataFrame:
    """Compute the Shapley value of each input for a uniform random sample of `n_windows` windows.

    A masked input is replaced by its per-step mean over all windows; `base_value` is the prediction with all inputs
    masked. Values are exact for an `ArrayModel` with few inputs and estimated by permutation sampling otherwise.
    """
    n_inputs = len(windows.shape.inputs)
    background = compute_mean_window(windows)
    keys = shapley.sample_window_keys([windows], n_windows, seed)
    if not isinstance(model, ArrayModel):
        selected = windows.at(keys).materialized().spread()
        return shapley.compute_attributions(selected, model, background, seed).drop(
            "standard_error"
        )
    sample_keys = keys.toArrow()

    def compute_shapley(values: np.ndarray) -> np.ndarray:
        if n_inputs > MAX_ENUMERATED_INPUTS:
            return shapley.estimate_shapley_values(model, values, background, seed)[0]
        coalitions, weights = _shapley_weights(n_inputs)
        return (
            np.vstack(
                [model.predict_mixed(x[None], background, coalitions) for x in values]
            )
            @ weights
        )

    def explain_batch(batch: WindowBatch) -> Iterator[pa.RecordBatch]:
        indexed_keys = pa.table(
            append_columns(batch.keys, {"index": np.arange(len(batch))})
        )
        sampled = batch.take(
            indexed_keys.join(sample_keys, CYCLE_KEYS, join_type="left semi")[
                "index"
            ].to_numpy()
        )
        if len(sampled):
            baseline = model.predict(background).repeat(len(sampled))
            columns = {
                "y_pred": model.predict(sampled.values),
                "base_value": baseline,
                "shares": compute_shapley(sampled.values),
            }
            yield append_columns(sampled.keys, columns)

    return (
        windows.flat_map(
            explain_batch,
            f"{KEY_FIELDS}, y_pred double, base_value double, shares array<double>",
        )
        .selectExpr("*", "posexplode(shares) AS (slot, shapley_value)")
        .selectExpr(
            *CYCLE_KEYS,
            _feature_name_sql(windows),
            "y_pred",
            "base_value",
            "shapley_value",
        )
    )


def _shapley_weights(n_inputs: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all coalition masks (empty coalition first) and each coalition's signed Shapley weight per input."""
    coalitions = (np.arange(2**n_inputs)[:, None] >> np.arange(n_inputs)) & 1 == 1
    n_other_members = coalitions.sum(axis=1, keepdims=True) - coalitions
    weights_by_size = np.array(
        [1 / (n_inputs * math.comb(n_inputs - 1, k)) for k in range(n_inputs)]
    )
    return coalitions, np.where(coalitions, 1, -1) * weights_by_size[n_other_members]
