"""Jobs that run end-to-end experiments, from sensor readings to saved models and reports.

Test engines never affect a model. A job returns an empty DataFrame if there is no training data.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import INPUT_COLUMNS, MODEL_KEYS, WINDOW_LENGTH
from wearline.models import hyperband, tuning
from wearline.models.base import FitTask
from wearline.models.families import DEFAULT_FAMILY, load_model, make_learner
from wearline.models.spark_ml import save_pipeline
from wearline.models.training import FIT, HELD_OUT, Objective, best_trial
from wearline.models.trees import ForestLearner
from wearline.models.validation import (
    HOLDOUTS,
    hold_out_engines,
    empty_scores,
    score_or_null,
    with_usable_engines_held_out,
)
from wearline.models.window_set import WindowSet, WindowShape
from wearline.operators.engines import first_engines
from wearline.operators.feature_selection import (
    selected_features,
    select_top_correlated,
)
from wearline.operators.features import FeatureConfig
from wearline.operators.metrics import evaluate
from wearline.operators.series import Series
from wearline.operators.splits import HOLDOUT_SHARE, SEED
from wearline.plans.fleet import fleet_quality_report
from wearline.plans.history import append_metrics, tracked_run
from wearline.session import run_concurrently, materialize
from wearline.sources.store import JobOutput
from wearline.sources.tables import (
    get_measurement_columns,
    read_engine_table,
    read_fleet,
)

_TEST_PREDICTION = ["dataset_id", "engine_id", "cycle_no", "y_true", "y_pred"]


@dataclass(frozen=True)
class ExperimentSettings:
    """Settings for `rul_experiment`.

    `holdout_by` is "engine" or "window". `engine_quotas`, such as {"train": 100, "test": 50}, limits
    each dataset to its first N engines per split.
    """

    family: str = DEFAULT_FAMILY
    params: Mapping[str, Any] = field(default_factory=dict)
    scaler_kind: str = "minmax"
    window_length: int = WINDOW_LENGTH
    holdout_by: str = "engine"
    holdout_share: float = HOLDOUT_SHARE
    seed: int = SEED
    engine_quotas: Mapping[str, int] | None = None
    inputs: Sequence[str] = tuple(INPUT_COLUMNS)


def rul_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ExperimentSettings = ExperimentSettings(),
) -> DataFrame:
    """Run a training experiment: scale, build windows, hold out engines, fit, and score the test engines.

    The run is tracked in `runs` and its 22 test metrics are appended to `metrics_history`. Writes
    `model`, `scaler`, `losses` and `test_predictions` (returned) under `artifacts/RUN_ID`.
    The model is saved and reloaded before it generates the test predictions.
    """
    output = JobOutput(spark, output_dir, "rul_experiment")
    with tracked_run(output, asdict(settings)) as run_id:
        artifacts = output.within(f"artifacts/{run_id}")
        learner = make_learner(settings.family, settings.params)
        shape = WindowShape(settings.window_length, tuple(settings.inputs))
        fleet = read_fleet(spark, data_dir)
        if settings.engine_quotas:
            fleet = first_engines(fleet, settings.engine_quotas)
        holdout, test_windows = run_concurrently(
            spark,
            lambda: HOLDOUTS[settings.holdout_by](
                fleet.where("split = 'train'"),
                settings.scaler_kind,
                shape,
                settings.holdout_share,
                settings.seed,
            ),
            lambda: WindowSet.cut(fleet.where("split = 'test'"), shape).materialized(),
        )
        (model,) = learner.fit(holdout.windows, [FitTask((FIT,), holdout.scaler)])
        if model is None:
            return empty_scores(spark).select(_TEST_PREDICTION)

        def score_test_engines() -> DataFrame:
            model.save(spark, artifacts.path_of("model"))
            scored_df = load_model(spark, artifacts.path_of("model")).score(
                test_windows
            )
            saved_df = artifacts.save("test_predictions", scored_df.drop("fold"))
            with_model_name_df = saved_df.withColumn(
                "model_name", F.lit(settings.family)
            )
            append_metrics(output, evaluate(with_model_name_df, MODEL_KEYS), run_id)
            return saved_df

        losses_df = model.score(holdout.windows).selectExpr(
            f"avg(pow(y_true - y_pred, 2)) FILTER (WHERE fold = {FIT}) AS loss",
            f"avg(pow(y_true - y_pred, 2)) FILTER (WHERE fold = {HELD_OUT}) AS val_loss",
        )
        predictions_df, _ = run_concurrently(
            spark,
            score_test_engines,
            lambda: artifacts.save_all(
                scaler=holdout.scaler.to_table(spark), losses=losses_df
            ),
        )
        return predictions_df.select(_TEST_PREDICTION)


def custom_target_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "telemetry",
    version: str | None = "message_id",
    label: str = "sensor11",
    inputs: Sequence[str] | None = None,
    window_length: int = 30,
    family: str = "random_forest",
    params: Mapping[str, Any] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train a model on any table of engine cycles, with configurable inputs, label and window length.

    `version` names the column used to deduplicate cycles, keeping the highest value. The inputs default to the
    cycle number and every numeric measurement except the label. Of the engines that have windows, 20% are held
    out, and the scaler and model are fitted on the rest. Writes `model`, which records its inputs and label,
    `predictions` (returned) for both the training and holdout sets, and `holdout_metrics`.
    """
    output = JobOutput(spark, output_dir, "custom_target_experiment")
    fleet = read_engine_table(spark, data_dir, table, version)
    inputs = inputs or [
        "cycle_no",
        *(name for name in get_measurement_columns(fleet) if name != label),
    ]
    windows = WindowSet.cut(
        fleet, WindowShape(window_length, tuple(inputs), label)
    ).materialized()
    windows = with_usable_engines_held_out(windows, seed=seed)
    (model,) = make_learner(family, params).fit(
        windows, [FitTask((FIT,), windows.in_folds([FIT]).fit_scaler())]
    )
    if model is not None:
        model.save(spark, output.path_of("model"))
        model = load_model(spark, output.path_of("model"))
    scored_df = score_or_null(model, windows).selectExpr(
        "*", f"if(fold = {FIT}, 'fit', 'holdout') AS side"
    )
    predictions_df = output.save("predictions", scored_df.drop("fold"))
    output.save_all(
        holdout_metrics=evaluate(
            predictions_df.where("side = 'holdout' AND y_pred IS NOT NULL"), ["side"]
        )
    )
    return predictions_df.select(
        "dataset_id", "engine_id", "cycle_no", "side", "y_true", "y_pred"
    )


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "linear",
    params: Mapping[str, Any] | None = None,
    space: Sequence[Sequence[Any]] | None = None,
    n_trials: int = 50,
    timeout: float = 3600,
    objective: Objective = Objective(),
    seed: int = SEED,
) -> DataFrame:
    """Tune a model by random search on held-out engines, pruning weak trials early.

    `space` lists the learner's hyperparameters as (param, kind, low, high, log_scale, choices), where kind is
    float, int or categorical. Each family has a default search space. `params` fixes the other hyperparameters.
    Writes `trials` (returned), `trial_epochs`, `tuning_report` and `best_model`.
    """
    output = JobOutput(spark, output_dir, "hyperparameter_search")
    learner = make_learner(family, params)
    space = tuning.space_table(spark, space or tuning.SEARCH_SPACES[family])
    holdout, candidates = run_concurrently(
        spark,
        lambda: hold_out_engines(read_fleet(spark, data_dir, "train"), seed=seed),
        lambda: tuning.draw_candidates(space, n_trials, seed),
    )
    trials = tuning.tune(
        learner, holdout, candidates, timeout=timeout, objective=objective
    )
    output.save_all(**tuning.trial_tables(spark, trials, objective))
    if best := best_trial(trials):
        best.best_model.save(spark, output.path_of("best_model"))
    return output.table("trials").read().drop("error")


def hyperband_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "linear",
    params: Mapping[str, Any] | None = None,
    space: Sequence[Sequence[Any]] | None = None,
    schedule: hyperband.Schedule = hyperband.Schedule(),
    timeout: float = 3600,
    seed: int = SEED,
) -> DataFrame:
    """Tune a model with Hyperband, training brackets of trials on increasing fractions of the engines.

    `family`, `params` and `space` are as in `hyperparameter_search`. The validation set is a fixed 20% of the
    training engines that have windows. No trial starts more than `timeout` seconds into the job, and a failed trial
    does not abort the search. Writes `rung_results` (returned; one row per trial and rung reached), `trials` with
    their states, `validation_engines`, `rung_engines`, `best_settings`, `tuning_report` and `best_model`.
    """
    deadline = time.monotonic() + timeout
    output = JobOutput(spark, output_dir, "hyperband_search")
    learner = make_learner(family, params)
    if isinstance(learner, ForestLearner):
        # Tree ensembles don't share data passes, so run one trial at a time and check the deadline before each.
        schedule = replace(schedule, trials_at_once=1)
    space = tuning.space_table(spark, space or tuning.SEARCH_SPACES[family])
    rungs, candidates = run_concurrently(
        spark,
        lambda: hyperband.Rungs.of(
            WindowSet.cut(read_fleet(spark, data_dir, "train")), schedule, seed
        ),
        lambda: tuning.draw_candidates(space, schedule.n_trials, seed),
    )
    trials = hyperband.search(
        candidates,
        partial(rungs.validate, learner),
        schedule,
        lambda: all(rungs.sizes) and time.monotonic() < deadline,
    )
    output.save_all(
        **hyperband.trial_tables(spark, trials, rungs.sizes), **rungs.reports()
    )
    if best := hyperband.best_trial(trials):
        best.model.save(spark, output.path_of("best_model"))
    return output.table("rung_results").read()


def engineered_feature_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int = 50,
) -> DataFrame:
    """Validate the fleet, engineer features, select the best, fit on them and score the test engines.

    To avoid leakage, features use neither the label nor future cycles. Missing values are imputed with
    the training mean. Writes the quality report, `selected_features`, `model`, `test_predictions`
    (returned) and `test_metrics`.
    """
    output = JobOutput(spark, output_dir, "engineered_feature_experiment")
    fleet_quality_report(spark, data_dir, output.path)

    config = FeatureConfig(causal=True)
    train, test = (read_fleet(spark, data_dir, split) for split in ("train", "test"))
    top_features_df = output.save(
        "selected_features", select_top_correlated(train, config, n_features)
    )
    feature_means = {
        row.feature: row.mean
        for row in sorted(top_features_df.collect(), key=lambda row: row.place)
    }
    if not feature_means:
        return empty_scores(spark).select(_TEST_PREDICTION)

    def build_examples(fleet: Series) -> DataFrame:
        labeled_df = selected_features(fleet, config, feature_means).dropna(
            subset="rul"
        )
        return labeled_df.withColumnRenamed("rul", "y_true").withColumn(
            "features", array_to_vector("features")
        )

    regression = LinearRegression(
        labelCol="y_true", predictionCol="y_pred", regParam=0.01, solver="normal"
    )
    model = Pipeline(stages=[regression]).fit(materialize(build_examples(train)))

    def score_test_engines() -> DataFrame:
        scored_df = model.transform(build_examples(test)).drop("features")
        saved_df = output.save("test_predictions", scored_df)
        output.save_all(test_metrics=evaluate(saved_df, ["split"]))
        return saved_df

    predictions_df, _ = run_concurrently(
        spark,
        score_test_engines,
        lambda: save_pipeline(spark, model, output.path_of("model")),
    )
    return predictions_df.select(_TEST_PREDICTION)
