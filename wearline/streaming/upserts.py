"""Streaming upserts into a fleet table. Results are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.columns import CHANNEL_COLUMNS, CYCLE_KEYS, SUBFLEET_KEYS
from wearline.session import run_concurrently, materialize
from wearline.sources import deliveries
from wearline.sources.store import KeyedTable, MergeRule, JobOutput
from wearline.sources.tables import HAS_CYCLE_KEY, with_test_split, read_fleet
from wearline.streaming.runner import TriggerConfig, read_table_stream, run_stream

_LINE = ["file_path", "line_no"]


def get_delivered_fleet_table(output: JobOutput) -> KeyedTable:
    """Return the table maintained by `stream_csv_ingest`. Safe to read while the stream is running."""
    return output.keyed_table(
        "fleet", CYCLE_KEYS, MergeRule(_LINE), partition_by=SUBFLEET_KEYS
    )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest CSV files into a fleet table, keeping each cycle's last record by file path and line number.

    Reads complete files from the `csv_lines` table, or plain files under `landing_dir` if it is
    given. Upserts into `fleet` and `quarantine`, and returns `fleet`.
    """
    output = JobOutput(spark, output_dir, "stream_csv_ingest")
    fleet = get_delivered_fleet_table(output)
    quarantine = output.keyed_table("quarantine", _LINE)

    def process_batch(batch: DataFrame, part: str) -> None:
        lines = batch if landing_dir is None else deliveries.with_line_numbers(batch)
        parsed = materialize(deliveries.parse_lines(lines))
        run_concurrently(
            spark,
            lambda: fleet.append(deliveries.select_valid_lines(parsed), part),
            lambda: quarantine.append(deliveries.select_rejected_lines(parsed), part),
        )

    if landing_dir is None:
        stream = read_table_stream(spark, data_dir, "csv_lines", pace)
    else:
        raw_lines = pace.reader(spark).text(
            landing_dir, lineSep="\n", recursiveFileLookup=True
        )
        stream = deliveries.with_file_position(raw_lines)
    run_stream(stream, output, process_batch, pace)
    return fleet.read().selectExpr(*CYCLE_KEYS, "file_path", *CHANNEL_COLUMNS, "rul")


def get_live_fleet_table(output: JobOutput) -> KeyedTable:
    """Return the table maintained by `stream_telemetry_upsert`. Safe to read while the stream is running.

    Each cycle takes its channels from the highest `message_id`. Its `rul` label comes only from the readings.
    """
    return output.keyed_table(
        "fleet",
        CYCLE_KEYS,
        MergeRule(["message_id"], {"rul": "max"}),
        partition_by=SUBFLEET_KEYS,
    )


def stream_telemetry_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert live messages into the fleet table, keeping the highest `message_id` for each cycle.

    Returns `fleet`, which is initialized from the readings. A message overwrites all channels of its cycle
    but preserves the label. Messages missing an engine or cycle go to `quarantine`.
    """
    output = JobOutput(spark, output_dir, "stream_telemetry_upsert")
    fleet = get_live_fleet_table(output)
    quarantine = output.keyed_table("quarantine", ["message_id"])
    if not fleet.exists():
        readings = read_fleet(spark, data_dir).current()
        fleet.replace(
            readings.selectExpr(
                *CYCLE_KEYS, "bigint(NULL) AS message_id", *CHANNEL_COLUMNS, "rul"
            )
        )

    def process_batch(batch: DataFrame, part: str) -> None:
        valid_messages = with_test_split(batch).where(HAS_CYCLE_KEY)
        updates = valid_messages.selectExpr(
            *CYCLE_KEYS, "message_id", *CHANNEL_COLUMNS, "double(NULL) AS rul"
        )
        run_concurrently(
            spark,
            lambda: fleet.append(updates, part),
            lambda: quarantine.append(
                batch.where(f"NOT ({HAS_CYCLE_KEY})").distinct(), part
            ),
        )

    run_stream(
        read_table_stream(spark, data_dir, "telemetry", pace),
        output,
        process_batch,
        pace,
    )
    return fleet.read()
