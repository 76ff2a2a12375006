"""Schemas and readers for the input tables.

The tables are append-only logs. Rows may be duplicated, and a correction is a new row with a higher
id. Jobs see one row per key, with NaN and infinite values read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType, NumericType

from wearline.columns import CHANNEL_COLUMNS, CYCLE_KEYS, ENGINE_KEYS, PREDICTION_KEYS
from wearline.functions.scalar import all_not_null, finite_or_null, listed, quoted
from wearline.operators.groups import latest_per_key
from wearline.operators.series import Series

_CHANNEL_FIELDS = listed(f"{channel} double" for channel in CHANNEL_COLUMNS)

SCHEMAS = {
    "readings": (
        "reading_id bigint, dataset_id bigint, split string, engine_id bigint, cycle_no bigint, "
        f"{_CHANNEL_FIELDS}, rul double"
    ),
    "csv_lines": "file_path string, line_no bigint, line_text string",
    "telemetry": (
        "message_id bigint, dataset_id bigint, engine_id bigint, cycle_no bigint, "
        f"event_time timestamp, arrival_time timestamp, {_CHANNEL_FIELDS}"
    ),
    "engine_requests": "request_id bigint, dataset_id bigint, split string, engine_id bigint",
    "predictions": (
        "prediction_id bigint, model_name string, fold int, dataset_id bigint, split string, "
        "engine_id bigint, cycle_no bigint, y_true double, y_pred double, draws array<double>, "
        "scored_at timestamp"
    ),
    "epoch_logs": (
        "log_id bigint, run_id bigint, epoch_no int, metric string, metric_value double, "
        "logged_at timestamp"
    ),
    "tuning_trials": (
        "run_id bigint, study_id bigint, trial_no int, space_name string, trial_state string, "
        "objective double, params struct<learning_rate: double, batch_size: int, "
        "hidden_units: int, dropout_rate: double>"
    ),
    "importance_scores": (
        "score_id bigint, run_id bigint, method_name string, feature string, score double"
    ),
    "search_spaces": (
        "space_name string, param string, kind string, low double, high double, "
        "log_scale boolean, choices array<string>"
    ),
    "saved_models": (
        "model_name string, activation string, centers array<double>, spreads array<double>, "
        "weights array<double>, biases array<double>, out_weights array<double>, out_bias double"
    ),
}

HAS_CYCLE_KEY = all_not_null(["engine_id", "cycle_no"])
IS_SCORED = all_not_null(["y_true", "y_pred"])


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def get_measurement_columns(fleet: Series) -> list[str]:
    """Return all numeric columns, including integers, except the key, order and version columns."""
    id_columns = {*fleet.keys, fleet.order, fleet.version}
    numeric_columns = (
        field.name
        for field in fleet.rows.schema
        if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_columns if name not in id_columns]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every fractional column."""
    fractional = {
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, FractionalType)
    }
    return df.selectExpr(
        *(
            f"{finite_or_null(c)} AS {c}" if c in fractional else c
            for c in map(quoted, df.columns)
        )
    )


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table exactly as stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table, replacing non-finite values with null."""
    return nullify_non_finite(read_raw(spark, data_dir, name))


def read_fleet(spark: SparkSession, data_dir: str, split: str | None = None) -> Series:
    """Load each engine's readings as a series ordered by cycle, where corrections replace originals."""
    readings = read_table(spark, data_dir, "readings").where(all_not_null(CYCLE_KEYS))
    if split is not None:
        readings = readings.where(readings["split"] == split)
    return Series(readings, ENGINE_KEYS, "cycle_no", version="reading_id")


def with_test_split(messages: DataFrame) -> DataFrame:
    """Assign telemetry to the test split, since in-service engines have not failed yet."""
    return messages.selectExpr("*", "'test' AS split")


def read_engine_table(
    spark: SparkSession, data_dir: str, name: str, version: str | None
) -> Series:
    """Read any engine cycle table with an inferred schema. A missing `split` column defaults to test (in service)."""
    df = nullify_non_finite(spark.read.parquet(table_path(data_dir, name)))
    df = df if "split" in df.columns else with_test_split(df)
    df = df.withColumns(
        {key: df[key].cast("bigint") for key in CYCLE_KEYS if key != "split"}
    )
    return Series(df.where(all_not_null(CYCLE_KEYS)), ENGINE_KEYS, "cycle_no", version)


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest prediction per model and cycle, even if its label or predicted value is null."""
    return latest_per_key(
        read_table(spark, data_dir, "predictions"), PREDICTION_KEYS, "prediction_id"
    )


def read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest predictions, keeping those with both a label and a predicted value."""
    return read_predictions(spark, data_dir).where(IS_SCORED).drop("draws", "scored_at")


def read_epoch_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest logged value per run, metric and epoch."""
    logs = read_table(spark, data_dir, "epoch_logs")
    return latest_per_key(logs, ["run_id", "metric", "epoch_no"], "log_id")


def read_importance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest score per run, method and feature, keeping it only if it is finite."""
    scores = read_table(spark, data_dir, "importance_scores")
    return latest_per_key(
        scores, ["run_id", "method_name", "feature"], "score_id"
    ).dropna(subset="score")
