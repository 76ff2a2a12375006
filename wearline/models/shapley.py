"""Shapley values for any number of features, estimated by permutation sampling (Štrumbelj and Kononenko 2014).

The value of a coalition is the mean prediction when the remaining features are taken from each background window.
For each permutation, the features of the explained window replace those of one background window one at a time,
and each change in prediction is that feature's marginal contribution. A permutation's contributions sum to the
difference between the two predictions, and every background window gets the same number of permutations, so the
estimates are exactly additive at any sample size.

A `pyspark.ml` model uses the same permutations and therefore gets the same estimates. Spark scores each coalition
as a row and aggregates the rows into contributions. Each round is a job over the windows that have not converged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS
from wearline.functions.arrays import append_columns
from wearline.functions.scalar import column_names_literal, seeded_hash
from wearline.models.base import ArrayModel, Model
from wearline.models.spark_ml import SparkMlModel
from wearline.models.window_set import (
    KEY_FIELDS,
    WindowBatch,
    WindowSet,
    unpack_windows,
)
from wearline.operators.groups import materialize_with_stats
from wearline.session import materialize, create_small_df

# Sampling stops at this standard error, relative to the window's largest absolute Shapley value.
TOLERANCE = 0.02

_PERMUTATIONS_PER_ROUND = 128
_WINDOWS_PER_BATCH = 32
_COALITIONS_PER_BATCH = 1024
_WINDOW_PAIR_SCHEMA = "window_values array<double>, other_values array<double>"


def sample_window_keys(
    window_sets: Iterable[WindowSet], n_windows: int, seed: int
) -> DataFrame:
    """Return a uniform sample of the window keys common to all sets, independent of partitioning."""
    common_keys = reduce(
        lambda a, b: a.join(b, CYCLE_KEYS, "left_semi"),
        (ws.keys().select(CYCLE_KEYS) for ws in window_sets),
    )
    return common_keys.orderBy(
        F.expr(seeded_hash(seed, CYCLE_KEYS)), *CYCLE_KEYS
    ).limit(n_windows)


def background_of(sample: WindowSet) -> np.ndarray:
    """Collect the values of the sampled windows to the driver, sorted by key."""
    batches = list(unpack_windows(sample.packs.toArrow().to_batches(), sample.shape))
    if not batches:
        return np.empty((0, sample.shape.length, len(sample.shape.inputs)))
    windows = WindowBatch.concat(batches)
    return windows.values[
        pc.sort_indices(
            windows.keys, [(key, "ascending") for key in CYCLE_KEYS]
        ).to_numpy()
    ]


def compute_attributions(
    windows: WindowSet,
    model: Model,
    background: np.ndarray,
    seed: int = 42,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one row per window and `feature` with `y_pred`, `base_value`, `shapley_value` and `standard_error`.

    The computation runs on the executors, so `windows` can be a sample or an entire fleet.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    background_bc = windows.packs.sparkSession.sparkContext.broadcast(background)
    estimate_fn = (
        _estimate_in_tasks
        if isinstance(model, ArrayModel)
        else _estimate_with_dataframes
    )
    feature_expr = f"{column_names_literal(model.shape.inputs)}[slot] AS feature"
    estimates_df = estimate_fn(windows, model, background_bc, seed, tolerance)
    return estimates_df.selectExpr(
        *CYCLE_KEYS,
        feature_expr,
        "y_pred",
        "base_value",
        "shapley_value",
        "standard_error",
    )


def estimate_shapley_values(
    model: ArrayModel,
    values: np.ndarray,
    background: np.ndarray,
    seed: int = 42,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' Shapley values and standard errors, both with shape (window, feature).

    Each window is sampled in rounds until its standard errors are at most `tolerance` times its largest absolute
    value or, if all values are near zero, times half the largest standard deviation of its marginal contributions.
    The permutations depend only on the seed, so a window's estimates are independent of the rest of the batch.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    n_inputs = values.shape[2]
    sums, sums_sq = np.zeros((2, len(values), len(background), n_inputs))
    shapley_values, std_errors = np.zeros((2, len(values), n_inputs))
    pending = np.arange(len(values))
    rounds = _iter_permutation_rounds(n_inputs, len(background), seed)
    n = 0
    while len(pending):
        ranks = next(rounds)
        for bg_idx, bg_window in enumerate(background):
            contributions = _marginal_contributions(
                model, values[pending], bg_window, ranks[bg_idx]
            )
            sums[pending, bg_idx] += contributions.sum(axis=1)
            sums_sq[pending, bg_idx] += np.square(contributions).sum(axis=1)
        n += ranks.shape[1]
        stddev = np.sqrt(
            np.maximum(sums_sq[pending] - sums[pending] ** 2 / n, 0).mean(axis=1)
            / (n - 1)
        )
        shapley_values[pending] = sums[pending].mean(axis=1) / n
        std_errors[pending] = stddev / math.sqrt(n * len(background))
        scales = np.maximum(np.abs(shapley_values[pending]), stddev / 2).max(axis=1)
        pending = pending[std_errors[pending].max(axis=1) > tolerance * scales]
    return shapley_values, std_errors


def _iter_permutation_rounds(
    n_inputs: int, n_background: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield each round's permutations as feature ranks, with shape (background window, permutation, feature)."""
    rng = np.random.default_rng(seed)
    n_permutations = max(2, math.ceil(_PERMUTATIONS_PER_ROUND / max(n_background, 1)))
    while True:
        yield rng.permuted(
            np.tile(np.arange(n_inputs), (n_background, n_permutations, 1)), axis=2
        )


def _estimate_in_tasks(
    windows: WindowSet,
    model: ArrayModel,
    background: Broadcast[np.ndarray],
    seed: int,
    tolerance: float,
) -> DataFrame:
    def explain_batch(batch: WindowBatch) -> dict[str, np.ndarray]:
        chunks = np.array_split(
            batch.values, math.ceil(len(batch) / _WINDOWS_PER_BATCH)
        )
        shapley_values, std_errors = np.concatenate(
            [
                estimate_shapley_values(model, chunk, background.value, seed, tolerance)
                for chunk in chunks
            ],
            1,
        )
        base_values = np.full(len(batch), model.predict(background.value).mean())
        return {
            "y_pred": model.predict(batch.values),
            "base_value": base_values,
            "shares": shapley_values,
            "errors": std_errors,
        }

    return (
        windows.map(
            explain_batch,
            "y_pred double, base_value double, shares array<double>, errors array<double>",
        )
        .selectExpr("*", "posexplode(shares) AS (slot, shapley_value)")
        .selectExpr("*", "errors[slot] AS standard_error")
    )


def _estimate_with_dataframes(
    windows: WindowSet,
    model: SparkMlModel,
    background: Broadcast[np.ndarray],
    seed: int,
    tolerance: float,
) -> DataFrame:
    """DataFrame implementation of `estimate_shapley_values`.

    Contribution sums per window, feature and background window accumulate across rounds.
    """
    bg_windows, n = background.value, 0
    pending = windows
    previous_sums = []
    converged_dfs = []
    for ranks in _iter_permutation_rounds(
        len(model.shape.inputs), len(bg_windows), seed
    ):
        n += ranks.shape[1]
        contributions_df = reduce(
            DataFrame.unionByName,
            previous_sums,
            _marginal_contribution_rows(pending, model, background, ranks),
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("total", "squares"))
        sums_df = materialize(
            contributions_df.groupBy(*CYCLE_KEYS, "slot", "other").agg(*sum_exprs)
        )
        estimates = materialize_with_stats(
            _summarize_estimates(sums_df, n, tolerance), n_open="count_if(is_open)"
        )
        converged_dfs.append(estimates.rows.where("NOT is_open"))
        if not estimates["n_open"]:
            break
        pending_keys = estimates.rows.where("is_open AND slot = 0").select(CYCLE_KEYS)
        pending = windows.at(pending_keys).spread()
        previous_sums = [sums_df.join(pending_keys, CYCLE_KEYS, "left_semi")]

    bg_pairs_df = create_small_df(
        windows.packs.sparkSession,
        ([bg_window.ravel()] * 2 for bg_window in bg_windows),
        _WINDOW_PAIR_SCHEMA,
    )
    (base_value,) = (
        model.score_mixtures(bg_pairs_df, keeps="true").select(F.avg("y_pred")).first()
    )
    predictions_df = model.score(windows).withColumn(
        "base_value", F.lit(base_value).cast("double")
    )
    return reduce(DataFrame.unionByName, converged_dfs).join(predictions_df, CYCLE_KEYS)


def _marginal_contribution_rows(
    windows: WindowSet,
    model: SparkMlModel,
    background: Broadcast[np.ndarray],
    ranks: np.ndarray,
) -> DataFrame:
    """DataFrame implementation of `_marginal_contributions`.

    A coalition's prediction is added for the last feature included and subtracted for the next one.
    """
    n_inputs = ranks.shape[2]
    antithetic_ranks = np.concatenate([ranks, ranks.shape[2] - 1 - ranks], axis=1)
    bg_idx, perm_idx = np.indices(antithetic_ranks.shape[:2]).reshape(2, -1)

    def pair_with_background(batch: WindowBatch) -> Iterator[pa.RecordBatch]:
        perm_columns = {
            "other": bg_idx,
            "ordering": perm_idx % ranks.shape[1],
            "turns": antithetic_ranks[bg_idx, perm_idx],
        }
        for window_idx in range(len(batch)):
            copies = batch.take(np.full(len(bg_idx), window_idx))
            value_columns = {
                "window_values": copies.values,
                "other_values": background.value[bg_idx],
            }
            yield append_columns(copies.keys, perm_columns | value_columns)

    pairs_df = windows.flat_map(
        pair_with_background,
        f"{KEY_FIELDS}, other bigint, ordering bigint, turns array<bigint>, {_WINDOW_PAIR_SCHEMA}",
    )
    coalitions_df = pairs_df.selectExpr(
        "*", f"explode(sequence(0, {n_inputs})) AS n_joined"
    )
    return (
        model.score_mixtures(coalitions_df, keeps="turns[input] < n_joined")
        .selectExpr(
            "*", "stack(2, n_joined - 1, y_pred, n_joined, -y_pred) AS (turn, part)"
        )
        .where(F.col("turn").between(0, n_inputs - 1))
        .groupBy(
            *CYCLE_KEYS,
            F.expr("int(array_position(turns, turn) - 1) AS slot"),
            "other",
            "ordering",
        )
        .agg(F.expr("sum(part) / 2 AS total"))
        .selectExpr(*CYCLE_KEYS, "slot", "other", "total", "total * total AS squares")
    )


def _summarize_estimates(sums_df: DataFrame, n: int, tolerance: float) -> DataFrame:
    """Compute Shapley values and standard errors after `n` permutations per background window.

    `is_open` flags windows that have not converged.
    """
    stddev_expr = (
        f"sqrt(avg(greatest(squares - total * total / {n}, 0)) / {n - 1}) AS scatter"
    )
    max_error, scale = (
        F.max(F.expr(expr)).over(Window.partitionBy(CYCLE_KEYS))
        for expr in ("standard_error", "greatest(abs(shapley_value), scatter / 2)")
    )
    return (
        sums_df.groupBy(*CYCLE_KEYS, "slot")
        .agg(
            F.expr(f"avg(total) / {n} AS shapley_value"),
            F.expr(stddev_expr),
            F.count("*").alias("n_others"),
        )
        .selectExpr("*", f"scatter / sqrt({n} * n_others) AS standard_error")
        .withColumn("is_open", max_error > tolerance * scale)
    )


def _marginal_contributions(
    model: ArrayModel, values: np.ndarray, bg_window: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each feature's marginal contribution, with shape (window, permutation, feature).

    `ranks` gives each feature's position in each permutation. Averaging a permutation with its reverse
    (antithetic sampling) makes the result exact for pairwise interactions.
    """
    n_inputs = ranks.shape[1]
    ranks = np.concatenate([ranks, n_inputs - 1 - ranks])
    coalition_masks = (ranks[:, None, :] < np.arange(n_inputs + 1)[:, None]).reshape(
        -1, n_inputs
    )
    chunks = np.array_split(
        coalition_masks, math.ceil(len(coalition_masks) / _COALITIONS_PER_BATCH)
    )
    predictions = np.hstack(
        [model.predict_mixed(values, bg_window, chunk) for chunk in chunks]
    )
    contributions = np.take_along_axis(
        np.diff(predictions.reshape(len(values), len(ranks), -1)), ranks[None], axis=2
    )
    return np.add(*np.split(contributions, 2, axis=1)) / 2
