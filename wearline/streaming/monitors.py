"""Streaming jobs that monitor telemetry data quality and model accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import CHANNEL_COLUMNS, SENSOR_COLUMNS
from wearline.functions.scalar import null_count, to_utc_date
from wearline.session import run_concurrently, materialize
from wearline.sources.store import MAX_PARTS, KeyedTable, MergeRule, JobOutput
from wearline.streaming import error_sums
from wearline.streaming.cycle_windows import LIVE_ENGINE_KEY
from wearline.streaming.runner import TriggerConfig, read_table_stream, run_stream

_ENGINE_DAY = [*LIVE_ENGINE_KEY, "event_day"]


def _get_daily_quality_table(output: JobOutput) -> KeyedTable:
    min_max_aggs = {
        f"{sensor}_{agg}": agg for sensor in SENSOR_COLUMNS for agg in ("min", "max")
    }
    rule = MergeRule(
        totals={"messages": "sum", "missing_values": "sum", **min_max_aggs}
    )
    return output.keyed_table("daily_quality", _ENGINE_DAY, rule)


def read_daily_quality(output: JobOutput) -> DataFrame:
    """Read the current results of `stream_quality_monitor`. Safe to call while the stream is running."""
    constant_count_expr = " + ".join(
        f"int({sensor}_min <=> {sensor}_max)" for sensor in SENSOR_COLUMNS
    )
    daily_stats = _get_daily_quality_table(output).read()
    return daily_stats.selectExpr(
        *_ENGINE_DAY,
        "messages",
        "missing_values",
        f"{constant_count_expr} AS constant_sensors",
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_delay_hours: int = 24,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count messages, missing values and stuck sensors per engine and UTC event date.

    Upserts into `daily_quality` and returns its summary; late and invalid messages go to `set_aside`.
    Lateness is evaluated per message, using its own arrival time. A watermark would not work: one engine
    with a fast clock would advance it past the valid messages of all other engines.
    """
    output = JobOutput(spark, output_dir, "stream_quality_monitor")
    quality_table = _get_daily_quality_table(output)
    processed_table = output.table("counted_messages", max_parts=MAX_PARTS)
    rejected_table = output.table("set_aside", max_parts=MAX_PARTS)
    reason_expr = f"""
        CASE WHEN engine_id IS NULL OR event_time IS NULL THEN 'unusable'
             WHEN arrived - unix_micros(event_time) > {max_delay_hours * 3600 * 10**6} THEN 'late' END"""

    def process_batch(batch: DataFrame, part: str) -> None:
        messages = batch.selectExpr(
            "*", "unix_micros(arrival_time) AS arrived"
        ).distinct()
        if processed_table.exists(without=part):
            # Duplicates have the same arrival time, so older files of processed messages can be skipped.
            min_arrival = messages.agg(F.min("arrived")).first()[0]
            recently_processed = processed_table.read(without=part).where(
                F.col("arrived") >= F.lit(min_arrival)
            )
            messages = messages.join(recently_processed, "message_id", "left_anti")
        messages = materialize(messages.selectExpr("*", f"{reason_expr} AS reason"))
        message_stats = messages.where("reason IS NULL").selectExpr(
            *LIVE_ENGINE_KEY,
            f"{to_utc_date('event_time')} AS event_day",
            "1L AS messages",
            f"{null_count(CHANNEL_COLUMNS)} AS missing_values",
            *(
                f"{sensor} AS {sensor}_{agg}"
                for sensor in SENSOR_COLUMNS
                for agg in ("min", "max")
            ),
        )
        run_concurrently(
            spark,
            lambda: quality_table.append(message_stats, part),
            lambda: processed_table.append(
                messages.select("message_id", "arrived"), part
            ),
            lambda: rejected_table.append(
                messages.where("reason IS NOT NULL").drop("arrived"), part
            ),
        )

    run_stream(
        read_table_stream(spark, data_dir, "telemetry", pace),
        output,
        process_batch,
        pace,
    )
    return read_daily_quality(output)


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update accuracy per model and dataset as new and rescored predictions arrive.

    Rescoring retracts the previous prediction with no rounding error. The latest predictions are held in the
    state store, so a batch never rereads earlier input. Each batch adds its deltas to `exact_sums` (a few rows
    per model and dataset), from which `model_accuracy` is rebuilt. Returns `model_accuracy`.
    """
    output = JobOutput(spark, output_dir, "stream_error_monitor")
    sums_table = output.keyed_table(
        "exact_sums", error_sums.ERROR_SUM_KEY, MergeRule(totals={"digits": "sum"})
    )
    accuracy_table = output.table("model_accuracy")

    def process_batch(deltas: DataFrame, part: str) -> None:
        sums_table.append(deltas, part)
        accuracy_table.replace(error_sums.accuracy(sums_table.read()))

    run_stream(
        error_sums.compute_error_sum_deltas(
            read_table_stream(spark, data_dir, "predictions", pace)
        ),
        output,
        process_batch,
        pace,
    )
    return accuracy_table.read()
