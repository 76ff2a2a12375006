"""Jobs that evaluate logged predictions. A rescored prediction supersedes the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import (
    CYCLE_KEYS,
    ENGINE_KEYS,
    MODEL_KEYS,
    PREDICTION_KEYS,
    SENSOR_COLUMNS,
    SUBFLEET_KEYS,
)
from wearline.functions.scalar import to_utc_date
from wearline.operators import errors
from wearline.operators.alerts import ALERT_THRESHOLD, find_first_crossings
from wearline.operators.groups import join_groups, latest_per_key
from wearline.operators.metrics import (
    HEADLINE_METRICS,
    evaluate,
    metric_aggregates,
    summarize_folds,
    with_error,
)
from wearline.operators.ranking import with_row_number
from wearline.operators.uncertainty import bootstrap_intervals, with_confidence
from wearline.plans.history import append_metrics, new_run_id
from wearline.session import materialize
from wearline.sources.store import JobOutput
from wearline.sources.tables import (
    IS_SCORED,
    read_fleet,
    read_predictions,
    read_scored,
    read_table,
)


def _materialize_scored_predictions(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> DataFrame:
    """Materialize the valid predictions for jobs that scan them more than once."""
    return materialize(read_scored(spark, data_dir).select(*keys, "y_true", "y_pred"))


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models on all 22 metrics, and append the result to `metrics_history`."""
    output = JobOutput(spark, output_dir, "model_comparison")
    return append_metrics(output, evaluate(read_scored(spark, data_dir), MODEL_KEYS))


def metrics_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the metrics history, with one row per model and UTC scoring day.

    Each row in `daily_metrics` stores a checksum of its source predictions. A rerun evaluates only
    the days that are new or whose predictions have changed, and leaves the rest untouched.
    """
    history_keys = [*MODEL_KEYS, "scored_on"]
    history = JobOutput(spark, output_dir, "metrics_history").keyed_table(
        "daily_metrics", history_keys
    )
    predictions_df = read_table(spark, data_dir, "predictions").withColumn(
        "scored_on", F.expr(to_utc_date("scored_at"))
    )
    pending_df = predictions_df.groupBy(history_keys).agg(
        F.expr("sum(cast(xxhash64(prediction_id) AS decimal(28))) AS checksum")
    )
    if history.exists():
        pending_df = materialize(
            pending_df.join(history.read(), [*history_keys, "checksum"], "left_anti")
        )
        predictions_df = join_groups(
            predictions_df, pending_df.select(history_keys), history_keys, "left_semi"
        )
    scored_df = latest_per_key(
        predictions_df, [*history_keys, *CYCLE_KEYS], "prediction_id"
    ).where(IS_SCORED)
    history.append(
        pending_df.join(
            evaluate(scored_df, history_keys, HEADLINE_METRICS), history_keys, "left"
        ),
        new_run_id(),
    )
    return history.read().where("n > 0").drop("checksum")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged cross-validation predictions by fold, with the mean and spread across folds."""
    cv_predictions_df = read_scored(spark, data_dir).where("fold IS NOT NULL")
    fold_metrics_df = evaluate(
        cv_predictions_df, [*MODEL_KEYS, "fold"], HEADLINE_METRICS
    )
    return summarize_folds(fold_metrics_df, MODEL_KEYS, HEADLINE_METRICS)


def model_ranking_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by RMSE within each dataset and split, and include the secondary metrics."""
    metrics_df = (
        with_error(read_scored(spark, data_dir))
        .groupBy(*SUBFLEET_KEYS, *MODEL_KEYS)
        .agg(
            F.count_distinct("engine_id").alias("engines"),
            *metric_aggregates(HEADLINE_METRICS),
        )
    )
    return with_row_number(metrics_df, SUBFLEET_KEYS, ["rmse", *MODEL_KEYS])


def engine_prognostic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five prognostic metrics for each model and engine."""
    metrics = (
        "early_prediction_score",
        "conservative_score",
        "degradation_tracking_score",
        "prognostic_horizon",
        "alpha_lambda",
    )
    return evaluate(read_scored(spark, data_dir), [*MODEL_KEYS, *ENGINE_KEYS], metrics)


def engine_residual_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the residuals of each model and engine for normality, correlation and autocorrelation."""
    metrics = (
        "normality_pvalue",
        "pearson_correlation",
        "spearman_correlation",
        "error_autocorrelation",
    )
    return evaluate(read_scored(spark, data_dir), [*MODEL_KEYS, *ENGINE_KEYS], metrics)


def model_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's bias and error distribution, and flag whether it is well calibrated."""
    scored_df = _materialize_scored_predictions(spark, data_dir, MODEL_KEYS)
    return errors.summarize_error_behavior(
        scored_df, MODEL_KEYS, errors.compute_calibration(scored_df, MODEL_KEYS)
    )


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute each model's error in equal-width bins of its predictions."""
    return errors.compute_calibration(
        _materialize_scored_predictions(spark, data_dir, MODEL_KEYS), MODEL_KEYS, bins
    )


def failure_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the largest 10% of each model's errors: count, magnitude and overestimation rate."""
    return errors.find_large_errors(read_scored(spark, data_dir), MODEL_KEYS)


def residual_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for the actual vs. predicted and residual plots, without sampling."""
    return errors.add_residuals(
        _materialize_scored_predictions(spark, data_dir, PREDICTION_KEYS), MODEL_KEYS
    )


def error_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Count each model's errors in equal-width bins."""
    return errors.compute_error_histogram(
        _materialize_scored_predictions(spark, data_dir, MODEL_KEYS), MODEL_KEYS, bins
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error quartiles and tail quantiles for each model and dataset using sketches."""
    return errors.sketched_quantiles(
        read_scored(spark, data_dir), [*MODEL_KEYS, "dataset_id"]
    )


def metric_confidence_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 400
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's RMSE and MAE."""
    return bootstrap_intervals(
        _materialize_scored_predictions(spark, data_dir, PREDICTION_KEYS),
        MODEL_KEYS,
        resamples=resamples,
    )


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence score from the stochastic draws logged with each prediction."""
    draws_df = read_predictions(spark, data_dir).where("draws IS NOT NULL")
    return with_confidence(draws_df.select(*PREDICTION_KEYS, "draws")).drop("draws")


def alert_first_crossing(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Emit one alert per model and engine, at the first prediction below the threshold."""
    return find_first_crossings(
        read_predictions(spark, data_dir), [*MODEL_KEYS, *ENGINE_KEYS], threshold
    )


def degradation_series(
    spark: SparkSession, data_dir: str, model_name: str = "conv_a"
) -> DataFrame:
    """Join one model's predictions to each engine's true remaining useful life and first three sensors."""
    predictions_df = read_predictions(spark, data_dir).where(
        F.col("model_name") == model_name
    )
    return (
        read_fleet(spark, data_dir)
        .current()
        .join(predictions_df, CYCLE_KEYS, "left")
        .selectExpr(*CYCLE_KEYS, "rul", "y_pred AS predicted_rul", *SENSOR_COLUMNS[:3])
    )
