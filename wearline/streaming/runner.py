"""Read input tables as streams and write streams to tables with exactly-once semantics.

Spark may replay a batch after a restart, so handlers are idempotent: they always write a batch under the
same part name and exclude that part when reading stored state. A replay then overwrites the first attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wearline.sources.store import JobOutput
from wearline.sources.tables import SCHEMAS, nullify_non_finite, table_path

# Spark skips files this much older than the newest it has seen. Set very high, since backfills can be of any age.
_MAX_FILE_AGE = "3650000d"

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    By default the stream processes all available files and stops; rerunning the job with the same output
    directory resumes from the checkpoint. With an `interval` such as "1 minute" it keeps running.
    """

    max_files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.max_files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.max_files_per_batch)


def read_raw_stream(
    spark: SparkSession, data_dir: str, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    # Using a glob lets the path match either a directory or a single file.
    return (
        pace.reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(table_path(data_dir, f"{{{table_name}}}"))
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Read an input table with `read_raw_stream`, replacing non-finite values with null."""
    return nullify_non_finite(read_raw_stream(spark, data_dir, table_name, pace))


def start_stream(
    stream: DataFrame, progress_dir: str, handle: BatchHandler, pace: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query that calls `handle` with each micro-batch and its part name."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: handle(batch, f"batch-{batch_id}")
        )
        .option("checkpointLocation", progress_dir)
        .trigger(**trigger)
        .start()
    )


def run_stream(
    stream: DataFrame, output: JobOutput, handle: BatchHandler, pace: TriggerConfig
) -> None:
    """Run a stream until it terminates, checkpointing to the output directory."""
    await_any_termination(
        start_stream(stream, output.path_of("stream_progress"), handle, pace)
    )


def await_any_termination(*queries: StreamingQuery) -> None:
    try:
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()
