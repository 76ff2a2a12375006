"""Split the training fleet's windows into folds and cross-validate a learner on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS, ENGINE_KEYS
from wearline.functions.scalar import listed
from wearline.models.base import ArrayModel, FitTask, Learner, Model
from wearline.models.training import FIT, HELD_OUT
from wearline.models.window_set import KEY_FIELDS, WindowBatch, WindowSet, WindowShape
from wearline.operators import splits
from wearline.operators.engines import distinct_engines
from wearline.operators.scaling import Scaler
from wearline.operators.series import Series
from wearline.operators.splits import FOLDS, HOLDOUT_SHARE, SEED
from wearline.session import run_concurrently, materialize, create_small_df


@dataclass(frozen=True)
class Holdout:
    """Training windows split into the `FIT` and `HELD_OUT` folds, with a scaler fitted on all training rows."""

    windows: WindowSet
    scaler: Scaler

    def has_both_sides(self) -> bool:
        return self.windows.fold_sizes().keys() == {FIT, HELD_OUT}


def prepare_training_data(
    train: Series, scaler_kind: str = "minmax", shape: WindowShape = WindowShape()
) -> tuple[WindowSet, Scaler]:
    """Return the materialized windows of `train` and a scaler fitted on its rows."""
    windows = WindowSet.cut(train, shape).materialized()
    return windows, windows.fit_scaler(scaler_kind)


def with_engines_held_out(
    windows: WindowSet, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> WindowSet:
    """Hold out a fraction `share` of all engines, and the same fraction of those with a usable window."""
    engines_df = windows.packs.groupBy(ENGINE_KEYS).agg(
        F.sum("n_windows").alias("n_windows")
    )
    split_df = splits.hold_out(engines_df, share, seed, also_among="n_windows > 0")
    return windows.with_engine_folds(
        split_df.selectExpr(*ENGINE_KEYS, f"if(is_held_out, {HELD_OUT}, {FIT}) AS fold")
    )


def with_usable_engines_held_out(
    windows: WindowSet, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> WindowSet:
    """Hold out exactly `share` of the engines that have a window, rounded up; engines without one are dropped."""
    split_df = splits.hold_out(windows.engines(), share, seed)
    return windows.with_engine_folds(
        split_df.selectExpr(*ENGINE_KEYS, f"if(is_held_out, {HELD_OUT}, {FIT}) AS fold")
    )


def hold_out_engines(
    train: Series | WindowSet,
    scaler_kind: str = "minmax",
    shape: WindowShape = WindowShape(),
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> Holdout:
    """Split with `with_engines_held_out` and fit a scaler; `train` is a fleet or its already materialized windows."""
    windows = (
        train
        if isinstance(train, WindowSet)
        else WindowSet.cut(train, shape).materialized()
    )
    jobs = lambda: with_engines_held_out(
        windows, share, seed
    ), lambda: windows.fit_scaler(scaler_kind)
    return Holdout(*run_concurrently(windows.packs.sparkSession, *jobs))


def hold_out_windows(
    train: Series,
    scaler_kind: str = "minmax",
    shape: WindowShape = WindowShape(),
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> Holdout:
    """Hold out each window with probability `share`. Leakage between overlapping windows makes the loss optimistic."""
    fold_expr = f"if({splits.is_drawn(CYCLE_KEYS, share, seed)}, {HELD_OUT}, {FIT})"
    windows = WindowSet.cut(train, shape, fold=fold_expr).materialized()
    return Holdout(windows, windows.fit_scaler(scaler_kind))


HOLDOUTS: dict[str, Callable[..., Holdout]] = {
    "engine": hold_out_engines,
    "window": hold_out_windows,
}


@dataclass(frozen=True)
class Folds:
    """Training `windows` with their fold assignments.

    `fitted_on` maps each validation fold to the folds its model is trained on.
    `reports` holds DataFrames that summarize the split.
    """

    windows: WindowSet
    fitted_on: Mapping[int, tuple[int, ...]]
    reports: Mapping[str, DataFrame]


def _build_leave_one_out_folds(
    train: Series, assign: Callable[[], DataFrame], n_folds: int, shape: WindowShape
) -> Folds:
    windows, engines_df = run_concurrently(
        train.spark, lambda: WindowSet.cut(train, shape), lambda: materialize(assign())
    )
    fold_ids = range(1, n_folds + 1)
    all_folds_df = create_small_df(
        train.spark, ((fold, 0) for fold in fold_ids), "fold int, engines bigint"
    )
    by_fold = (
        engines_df.selectExpr("fold", "1L AS engines")
        .unionByName(all_folds_df)
        .groupBy("fold")
    )
    return Folds(
        windows.with_engine_folds(engines_df).materialized(),
        {
            fold: tuple(other for other in fold_ids if other != fold)
            for fold in fold_ids
        },
        {
            "engine_folds": engines_df,
            "fold_sizes": by_fold.agg(F.sum("engines").alias("engines")),
        },
    )


def random_engine_folds(
    train: Series,
    n_folds: int = FOLDS,
    shape: WindowShape = WindowShape(),
    seed: int = SEED,
) -> Folds:
    """Randomly assign whole engines to balanced folds; each fold validates a model trained on the others."""
    return _build_leave_one_out_folds(
        train,
        lambda: splits.deal_folds(distinct_engines(train.rows), n_folds, seed),
        n_folds,
        shape,
    )


def engine_length_folds(
    train: Series, n_folds: int = FOLDS, shape: WindowShape = WindowShape()
) -> Folds:
    """Bin engines into folds by series length; each fold validates a model trained on the others.

    The `fold_edges` report flags duplicate bin edges, which leave their fold empty.
    """
    lengths_df = materialize(train.lengths())
    edges = splits.quantile_edges(lengths_df, "length", n_folds)
    engines_df = lengths_df.selectExpr(
        "*", f"1 + {splits.stratum('length', edges)} AS fold"
    )
    folds = _build_leave_one_out_folds(train, lambda: engines_df, n_folds, shape)
    edges_df = create_small_df(
        train.spark,
        ((index + 1, edge, edge in edges[:index]) for index, edge in enumerate(edges)),
        "fold int, upper_edge double, repeats_previous boolean",
    )
    return replace(folds, reports={**folds.reports, "fold_edges": edges_df})


def expanding_time_folds(
    train: Series, n_folds: int = FOLDS, shape: WindowShape = WindowShape()
) -> Folds:
    """Split rows into blocks in cycle order; each block validates a model trained on all earlier rows.

    Rows are assigned to folds by comparing their key with each block's first key, which avoids a join.
    """
    sort_key = "struct(cycle_no, dataset_id, engine_id)"
    blocks = sorted(
        splits.temporal_folds(train.rows, n_folds)
        .groupBy("test_fold")
        .agg(
            F.min("row_no").alias("n_before"),
            F.count("*").alias("n"),
            F.expr(f"min({sort_key})"),
        )
        .where("test_fold > 0")
        .collect()
    )
    boundary_checks = (
        f"int((cycle_no, dataset_id, engine_id) >= ({listed(f'{key}L' for key in first_row)}))"
        for *_, first_row in blocks
    )
    fold_expr = " + ".join(["0", *boundary_checks])
    sizes_df = create_small_df(
        train.spark,
        (block[:3] for block in blocks),
        "fold int, fitting_rows bigint, test_rows bigint",
    )
    return Folds(
        WindowSet.cut(train, shape, fold=fold_expr).materialized(),
        {fold: tuple(range(fold)) for fold in range(1, n_folds + 1)},
        {"fold_sizes": sizes_df},
    )


STRATEGIES: dict[str, Callable[..., Folds]] = {
    "engine_wise": random_engine_folds,
    "length_strata": engine_length_folds,
    "temporal": expanding_time_folds,
}


@dataclass(frozen=True)
class CrossValidation:
    """The scaler and model for each validation fold; the model is None if there were no training windows."""

    folds: Folds
    scalers: Mapping[int, Scaler]
    models: Mapping[int, Model | None]

    @classmethod
    def run(
        cls, folds: Folds, learner: Learner, scaler_kind: str = "minmax"
    ) -> CrossValidation:
        """Fit a scaler and a model for each validation fold, using only its training folds."""
        train_folds = list(folds.fitted_on.values())
        scalers = folds.windows.fit_scalers(scaler_kind, train_folds)
        models = learner.fit(folds.windows, list(map(FitTask, train_folds, scalers)))
        return cls(
            folds,
            *(
                dict(zip(folds.fitted_on, fitted, strict=True))
                for fitted in (scalers, models)
            ),
        )

    def validation_scores(self) -> DataFrame:
        """Score each window that lies entirely within a validation fold with that fold's model."""
        return self._scores(
            {fold: f"fold = {fold} AND opening_fold = {fold}" for fold in self.models}
        )

    def fitting_scores(self) -> DataFrame:
        """Score each model's training windows; the `fold` column identifies the model."""
        fold_splits = self.folds.fitted_on.items()
        return self._scores(
            {
                fold: f"fold IN ({listed(map(str, train_folds))})"
                for fold, train_folds in fold_splits
            }
        )

    def _scores(self, conditions: Mapping[int, str]) -> DataFrame:
        """Score the packs matching each fold's condition with its model, in one pass if all models can run in tasks."""
        model_folds = F.array_compact(
            F.array(*(F.when(F.expr(cond), fold) for fold, cond in conditions.items()))
        )
        windows, models = self.folds.windows, self.models
        windows = replace(
            windows, packs=windows.packs.withColumn("fold", F.explode(model_folds))
        )
        if not all(isinstance(model, ArrayModel | None) for model in models.values()):
            score_dfs = (
                score_or_null(model, windows.in_folds([fold]))
                for fold, model in models.items()
            )
            return reduce(DataFrame.unionByName, score_dfs)

        def predict(batch: WindowBatch) -> dict[str, np.ndarray]:
            predictions = np.full(len(batch), np.nan)
            for fold, fold_batch in batch.split_by("fold"):
                if models[fold]:
                    predictions[batch.keys["fold"].to_numpy() == fold] = models[
                        fold
                    ].predict(fold_batch.values)
            return {"y_pred": predictions}

        return windows.map(predict, "y_pred double")


def score_or_null(model: Model | None, windows: WindowSet) -> DataFrame:
    """Return `Model.score`, or null predictions if there was no data to fit the model on."""
    if model is not None:
        return model.score(windows)
    return windows.map(
        lambda batch: {"y_pred": np.full(len(batch), np.nan)}, "y_pred double"
    )


def empty_scores(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the `Model.score` schema, for when there was no training data."""
    return create_small_df(spark, [], f"{KEY_FIELDS}, y_true double, y_pred double")
