"""Jobs that reuse saved models and scalers for new deliveries, requests and downstream steps."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS, ENGINE_KEYS, MODEL_KEYS, SUBFLEET_KEYS
from wearline.functions.scalar import array
from wearline.models import explain
from wearline.models.base import FitTask
from wearline.models.families import find_model, make_learner
from wearline.models.permutation import compute_permutation_importance
from wearline.models.validation import empty_scores, prepare_training_data
from wearline.models.window_set import WindowSet
from wearline.operators.engines import match_requests, only_engines
from wearline.operators.groups import join_groups, latest_per_key
from wearline.operators.metrics import evaluate
from wearline.operators.scaling import Scaler
from wearline.operators.series import Series
from wearline.plans.history import append_metrics
from wearline.plans.scoring import rank_engines
from wearline.session import run_concurrently, materialize
from wearline.sources import deliveries
from wearline.sources.store import JobOutput
from wearline.sources.tables import IS_SCORED, read_fleet, read_table

_REUSE_COLUMNS = [
    "model_name",
    "dataset_id",
    "engine_id",
    "last_cycle",
    "y_true",
    "y_pred",
    "place",
]


def _ingest_deliveries(
    output: JobOutput, data_dir: str, landing_dir: str | None
) -> DataFrame:
    """Return the latest valid delivered line for each cycle, and write rejected lines to `quarantine`."""
    parsed_df = materialize(
        deliveries.parse_lines(
            deliveries.read_lines(output.spark, data_dir, landing_dir)
        )
    )
    latest_df = latest_per_key(
        deliveries.select_valid_lines(parsed_df), CYCLE_KEYS, "file_path", "line_no"
    )
    readings_df, _ = run_concurrently(
        output.spark,
        partial(materialize, latest_df),
        partial(
            output.save_all, quarantine=deliveries.select_rejected_lines(parsed_df)
        ),
    )
    return readings_df


def _save_scaled(output: JobOutput, rows: DataFrame, scaler: Scaler) -> DataFrame:
    scaled_df = rows.selectExpr(
        *CYCLE_KEYS,
        f"{array(map(scaler.scaled, scaler.features))} AS scaled_inputs",
        "rul",
    )
    return output.save("scaled_rows", scaled_df, SUBFLEET_KEYS, dictionary=False)


def delivery_scaling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    scaler_path: str | None = None,
    model_name: str = "net",
) -> DataFrame:
    """Scale newly delivered files with a saved scaler, without refitting.

    Uses the scaler that `scaler_fit` wrote to `scaler_path` if given, otherwise the model's scaler. Raises an
    error if the scaler is missing or unfitted. Writes `scaled_rows` (returned) and `quarantine`.
    """
    scaler = (
        Scaler.load(spark, scaler_path)
        if scaler_path
        else find_model(spark, data_dir, model_name).scaler
    )
    output = JobOutput(spark, output_dir, "delivery_scaling")
    return _save_scaled(
        output, _ingest_deliveries(output, data_dir, landing_dir), scaler
    )


def delivery_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    model_name: str = "net",
) -> DataFrame:
    """Scale and score newly delivered files with a saved model and its scaler, without refitting.

    Returns each cycle's scaled features and the prediction for the window ending at that cycle. The prediction
    is null if there are too few rows or any row in the window has a missing feature. Writes `scaled_rows`,
    `predictions` and `quarantine`. Reads the files under `landing_dir` if given, otherwise `csv_lines`.
    """
    model = find_model(spark, data_dir, model_name)
    scaler = model.scaler
    output = JobOutput(spark, output_dir, "delivery_scoring")
    readings_df = _ingest_deliveries(output, data_dir, landing_dir)

    def save_predictions() -> DataFrame:
        windows = WindowSet.cut(
            Series(readings_df, ENGINE_KEYS, "cycle_no"),
            model.shape,
            label_offset=0,
            need_label=False,
        )
        return output.save(
            "predictions",
            model.score(windows).select(*CYCLE_KEYS, "y_pred"),
            SUBFLEET_KEYS,
        )

    scaled_df, predictions_df = run_concurrently(
        spark, partial(_save_scaled, output, readings_df, scaler), save_predictions
    )
    return scaled_df.join(predictions_df, CYCLE_KEYS, "left")


def requested_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "net",
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Return a saved model's prediction and explanation for each requested engine.

    `requests` is a DataFrame or Parquet path with the schema of `engine_requests` (the default). Each entry uses
    the window ending at its `last_cycle` if set, otherwise its engine's latest complete window. Writes `analyses`,
    which also has the label and error where the next row is labeled, and `skipped_entries` with skip reasons.
    """
    output = JobOutput(spark, output_dir, "requested_explanations")
    model = find_model(spark, data_dir, model_name)
    fleet = read_fleet(spark, data_dir)
    if not isinstance(requests, DataFrame):
        requests = (
            spark.read.parquet(requests)
            if requests
            else read_table(spark, data_dir, "engine_requests")
        )
    last_cycle_expr = "last_cycle" if "last_cycle" in requests.columns else "NULL"
    entries_df = materialize(
        match_requests(requests, fleet, f"bigint({last_cycle_expr}) AS last_cycle")
    )
    matched_df = entries_df.where("skip_reason IS NULL")

    windows = WindowSet.ending_at_each_row(
        only_engines(fleet, matched_df), model.shape
    ).materialized()
    latest_cycles_df = (
        windows.keys().groupBy(ENGINE_KEYS).agg(F.max("cycle_no").alias("newest"))
    )
    entries_df = join_groups(
        entries_df, latest_cycles_df, ENGINE_KEYS, "left"
    ).withColumn("cycle_no", F.coalesce("last_cycle", "newest"))
    explanations_df = explain.explain_predictions(windows.at(entries_df), model)
    entries_df = materialize(
        join_groups(entries_df, explanations_df, CYCLE_KEYS, "left")
    )

    skipped_df = entries_df.where("y_pred IS NULL").selectExpr(
        "request_id",
        "dataset_id",
        "typed_split AS split",
        "engine_id",
        "last_cycle",
        "coalesce(skip_reason, 'no_window') AS skip_reason",
    )
    analyses_df = latest_per_key(
        entries_df.where("y_pred IS NOT NULL"),
        ["request_id", *CYCLE_KEYS],
        "typed_split",
    )
    analyses_df = analyses_df.selectExpr(
        "request_id",
        *ENGINE_KEYS,
        "cycle_no AS last_cycle",
        *explanations_df.drop(*CYCLE_KEYS).columns,
    )
    output.save_all(analyses=analyses_df, skipped_entries=skipped_df)
    return output.table("analyses").read().drop("y_true", "residual", "absolute_error")


def _apply_saved_model(
    output: JobOutput, data_dir: str, name: str, path: str
) -> DataFrame:
    """Load a saved model, write its predictions, ranking and feature importance, and return the ranked predictions."""
    model = find_model(output.spark, data_dir, path)
    test_fleet = read_fleet(output.spark, data_dir, "test")

    def score_and_rank() -> DataFrame:
        scored_df = model.score(
            WindowSet.ending_at_each_row(test_fleet, model.shape)
        ).drop("fold")
        predictions_df = output.save(
            "predictions", scored_df.withColumn("model_name", F.lit(name))
        )
        ranking_df = output.save("ranking", rank_engines(predictions_df)).drop("y_pred")
        join_keys = ["dataset_id", "engine_id", "last_cycle"]
        return predictions_df.withColumn("last_cycle", F.col("cycle_no")).join(
            ranking_df, join_keys, "left"
        )

    def rank_features() -> DataFrame:
        return explain.rank_inputs(
            compute_permutation_importance(
                WindowSet.cut(test_fleet, model.shape), model
            ),
            model.shape.inputs,
        )

    return run_concurrently(
        output.spark,
        score_and_rank,
        partial(output.save_all, input_importance=rank_features),
    )[0]


def trained_model_reuse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train and save models of different families, then reload and apply each one.

    `families` maps model names to families. Writes one directory per model with `model`, `predictions` for all
    test windows, a `ranking` of the engines by their latest window, and `input_importance`. The test
    metrics are appended to `metrics_history`.
    """
    output = JobOutput(spark, output_dir, "trained_model_reuse")
    train_windows, scaler = prepare_training_data(read_fleet(spark, data_dir, "train"))
    if not train_windows.count():
        empty_df = empty_scores(spark).selectExpr(
            "*", "'' AS model_name", "cycle_no AS last_cycle", "0L AS place"
        )
        return empty_df.select(_REUSE_COLUMNS)

    def train_and_apply(name: str, family: str) -> DataFrame:
        model_output = output.within(name)
        make_learner(family).fit(train_windows, [FitTask((0,), scaler)])[0].save(
            spark, model_output.path_of("model")
        )
        return _apply_saved_model(
            model_output, data_dir, name, model_output.path_of("model")
        )

    families = families or {"linear": "linear", "tree_ensemble": "random_forest"}
    result_dfs = run_concurrently(
        spark,
        *(partial(train_and_apply, *model_spec) for model_spec in families.items()),
    )
    ranked_df = reduce(DataFrame.unionByName, result_dfs)
    append_metrics(
        output,
        evaluate(
            ranked_df.where(IS_SCORED).select(
                *MODEL_KEYS, *CYCLE_KEYS, "y_true", "y_pred"
            ),
            MODEL_KEYS,
        ),
    )
    return ranked_df.select(_REUSE_COLUMNS)
