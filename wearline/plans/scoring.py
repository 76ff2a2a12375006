"""Jobs that apply saved models. `model_name` is a saved or registered model's name, or a trained model's path."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS, MODEL_KEYS, SUBFLEET_KEYS
from wearline.models.dense import read_saved_models
from wearline.models.external import register_model, get_registered_model
from wearline.models.families import find_model
from wearline.models.window_set import WindowSet
from wearline.operators import errors
from wearline.operators.metrics import evaluate
from wearline.operators.ranking import with_row_number
from wearline.plans.history import append_metrics
from wearline.session import run_concurrently, create_small_df
from wearline.sources.store import JobOutput
from wearline.sources.tables import IS_SCORED, read_fleet


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "net",
) -> DataFrame:
    """Score every window in the fleet. Windows with a missing feature get a null prediction.

    Writes `predictions` (returned), partitioned by dataset and split.
    """
    model = find_model(spark, data_dir, model_name)
    windows = WindowSet.cut(
        read_fleet(spark, data_dir), model.shape, need_inputs=False, need_label=False
    )
    output = JobOutput(spark, output_dir, "batch_scoring")
    return output.save("predictions", model.score(windows).drop("fold"), SUBFLEET_KEYS)


def external_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "external",
    model_file: str | None = None,
    loader: str | None = None,
    scaled_like: str = "net",
) -> DataFrame:
    """Score and evaluate the whole fleet with a model trained outside this library.

    `model_name` must be registered with `external.register_model`, otherwise an error is raised. If `model_file`
    and `loader` (as `module:function`) are given, the job registers it first, using the scaler and window shape of
    the saved model `scaled_like`. Writes `predictions` (returned), null for windows with a missing feature, and
    appends the metrics for the labeled test windows to `metrics_history`.
    """
    if model_file and loader:
        reference_model = find_model(spark, data_dir, scaled_like)
        register_model(
            spark,
            model_name,
            model_file,
            resolve_name(loader),
            reference_model.scaler,
            reference_model.shape,
        )
    model = get_registered_model(model_name)
    output = JobOutput(spark, output_dir, "external_model_scoring")
    windows = WindowSet.cut(
        read_fleet(spark, data_dir), model.shape, need_inputs=False, need_label=False
    )
    scored_df = model.score(windows).select(
        F.lit(model_name).alias("model_name"), *CYCLE_KEYS, "y_true", "y_pred"
    )
    predictions_df = output.save("predictions", scored_df, SUBFLEET_KEYS)
    append_metrics(
        output,
        evaluate(predictions_df.where(f"split = 'test' AND {IS_SCORED}"), MODEL_KEYS),
    )
    return predictions_df


def current_rul_ranking(
    spark: SparkSession, data_dir: str, model_name: str = "net"
) -> DataFrame:
    """Rank each dataset's in-service engines by their latest predicted remaining useful life (RUL).

    Each engine is scored on its latest window with no missing features; `place` 1 is the most urgent.
    """
    model = find_model(spark, data_dir, model_name)
    in_service_windows = WindowSet.cut(
        read_fleet(spark, data_dir, "test"),
        model.shape,
        label_offset=0,
        need_label=False,
    )
    return rank_engines(model.score(in_service_windows.newest()))


def rank_engines(predictions_df: DataFrame) -> DataFrame:
    """Return each engine's prediction at its `last_cycle` and its rank (`place`) in its dataset, lowest first."""
    latest_df = predictions_df.groupBy("dataset_id", "engine_id").agg(
        F.max("cycle_no").alias("last_cycle"),
        F.max_by("y_pred", "cycle_no").alias("y_pred"),
    )
    return with_row_number(latest_df, ["dataset_id"], ["y_pred", "engine_id"])


def saved_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_names: Sequence[str] = (),
) -> DataFrame:
    """Score the test engines with each saved model and record its evaluation metrics.

    `model_names` selects models by name or path and defaults to all models in `saved_models`.
    Writes `predictions`, `residuals` and `error_histogram`, and appends all 22 metrics to
    `metrics_history`. Returns the main metrics.
    """
    output = JobOutput(spark, output_dir, "saved_model_evaluation")
    models = {name: find_model(spark, data_dir, name) for name in model_names}
    models = models or {
        model.model_name: model for model in read_saved_models(spark, data_dir)
    }
    test_fleet = read_fleet(spark, data_dir, "test")
    windows_by_shape = {
        shape: WindowSet.cut(test_fleet, shape).materialized()
        for shape in {m.shape for m in models.values()}
    }
    scored_dfs = (
        model.score(windows_by_shape[model.shape]).select(
            *CYCLE_KEYS, "y_true", F.lit(name).alias("model_name"), "y_pred"
        )
        for name, model in models.items()
    )
    predictions_df = output.save(
        "predictions", reduce(DataFrame.unionByName, scored_dfs)
    )
    metrics_df, *_ = run_concurrently(
        spark,
        lambda: append_metrics(output, evaluate(predictions_df, MODEL_KEYS)),
        lambda: output.save_all(
            residuals=errors.add_residuals(predictions_df, MODEL_KEYS)
        ),
        lambda: output.save_all(
            error_histogram=errors.compute_error_histogram(predictions_df, MODEL_KEYS)
        ),
    )
    model_names_df = create_small_df(spark, zip(models), "model_name string")
    return model_names_df.join(metrics_df, MODEL_KEYS, "left").selectExpr(
        *MODEL_KEYS,
        "coalesce(n, 0) AS n",
        "rmse",
        "mae",
        "mape",
        "r2",
        "max_error",
        "mean_error",
    )
