"""Stream telemetry in arrival order, regardless of how it is split across files.

Spark reads files in modification-time order, which is unrelated to the order of their messages. All
pending files are therefore first range-partitioned by arrival into staged files. These are published
one batch at a time, and the stream finishes each batch before the next becomes visible.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.operators.groups import materialize_with_stats
from wearline.session import run_concurrently
from wearline.sources.files import Folder
from wearline.sources.store import MAX_PARTS, JobOutput, Table
from wearline.sources.tables import SCHEMAS, nullify_non_finite
from wearline.streaming.runner import (
    BatchHandler,
    TriggerConfig,
    read_raw_stream,
    await_any_termination,
    start_stream,
)

_STAGING_TABLE = "staged_telemetry"
_STAGED_SCHEMA = f"{SCHEMAS['telemetry']}, taken_at timestamp"
_STAGED_FILE_BYTES = 128 << 20
_SORTED_MARKER = "_SORTED"
_SORT_COLUMNS = ["arrival_time", "message_id"]
# How often a long-running stream polls for a published batch.
_POLL_TRIGGER = TriggerConfig(interval="1 second")


def get_arrival_log(output: JobOutput) -> Table:
    """Return the table that records each ingested file with its `first` and `last` arrival.

    A file `is_backdated` if it starts before an already processed message. Its messages are still
    processed, but are treated as arriving with the file, since emitted results are never retracted.
    """
    return output.table("arrival_log", max_parts=MAX_PARTS)


def run_in_arrival_order(
    data_dir: str,
    output: JobOutput,
    transform: Callable[[DataFrame], DataFrame],
    handle: BatchHandler,
    pace: TriggerConfig,
    on_staged: BatchHandler | None = None,
    max_per_engine: int | None = None,
) -> None:
    """Apply `transform` to the ordered telemetry and run it like `run_stream`. Also appends to `arrival_log`.

    Adds a non-decreasing `taken_at` column: the later of the message's arrival time and the latest arrival processed
    before its file landed. `on_staged` receives the messages exactly once, before the stream does. If `max_per_engine`
    is set, a backlog is split into batches with at most that many messages per engine, unless a single staged file
    already exceeds the limit.
    """
    spark = output.spark
    stager = _TelemetryStager(output, get_arrival_log(output), on_staged)
    raw_stream = read_raw_stream(
        spark, data_dir, "telemetry", replace(pace, max_files_per_batch=None)
    )
    raw_stream = raw_stream.select("*", "_metadata.file_path", "_metadata.file_size")
    staged = (
        TriggerConfig()
        .reader(spark)
        .schema(_STAGED_SCHEMA)
        .parquet(output.path_of(f"{_STAGING_TABLE}/batch-*"))
    )
    start_query = partial(
        start_stream,
        transform(nullify_non_finite(staged)),
        output.path_of("stream_progress"),
        handle,
    )
    queries = [start_query(_POLL_TRIGGER)] if pace.interval else []
    process_available = (
        queries[0].processAllAvailable
        if queries
        else lambda: await_any_termination(start_query(TriggerConfig()))
    )

    def stage_batch(batch: DataFrame, part: str) -> None:
        draft_dir = stager.sorted_draft(batch, part)
        peak_counts = (
            stager.busiest_engines(draft_dir)
            if max_per_engine
            else dict.fromkeys(stager.waiting(draft_dir), 0)
        )
        for file_names in _batch_files(
            peak_counts,
            pace.max_files_per_batch or math.inf,
            max_per_engine or math.inf,
        ):
            for name in file_names:
                stager.folder.publish(f"{draft_dir}/{name}", f"{part}-{name}")
            process_available()

    await_any_termination(
        start_stream(raw_stream, output.path_of("staging_progress"), stage_batch, pace),
        *queries,
    )


def _batch_files(
    peak_counts: Mapping[str, int], max_files: float, max_per_engine: float
) -> Iterator[list[str]]:
    """Group the files into batches, preserving their order.

    Always yields at least one batch, since published files may still be unprocessed after a restart.
    """
    file_names, total = [], 0
    for name, count in peak_counts.items():
        if file_names and (
            len(file_names) >= max_files or total + count > max_per_engine
        ):
            yield file_names
            file_names, total = [], 0
        file_names.append(name)
        total += count
    yield file_names


@dataclass(frozen=True)
class _TelemetryStager:
    output: JobOutput
    log: Table
    inspect: BatchHandler | None

    @property
    def folder(self) -> Folder:
        return Folder(self.output.spark, self.output.path_of(_STAGING_TABLE))

    def sorted_draft(self, batch: DataFrame, part: str) -> str:
        """The folder in which a batch's sorted files wait; a replay finds that of the first attempt."""
        for draft_dir in (
            f"drafts/{part}/{name}" for name in self.folder.children(f"drafts/{part}")
        ):
            if self.folder.exists(f"{draft_dir}/{_SORTED_MARKER}"):
                return draft_dir
        draft_dir = f"drafts/{part}/{uuid.uuid4().hex}"
        arrival = F.struct(*_SORT_COLUMNS)
        last_processed = self._last_handled(part)
        ranges = batch.groupBy("file_path", "file_size").agg(
            F.min(arrival).alias("first"), F.max(arrival).alias("last")
        )
        files = materialize_with_stats(ranges, size="sum(file_size)")
        n_partitions = max(
            1, files["n_rows"], math.ceil(files["size"] / _STAGED_FILE_BYTES)
        )
        messages = (
            batch.drop("file_path", "file_size")
            .distinct()
            .repartitionByRange(n_partitions, *_SORT_COLUMNS)
        )
        staged = messages.withColumn(
            "taken_at", F.greatest("arrival_time", last_processed["arrival_time"])
        )
        log_entries = files.rows.drop("file_size").withColumn(
            "is_backdated", (F.col("first") < last_processed).eqNullSafe(True)
        )
        write_draft = partial(
            staged.write.parquet, self.output.path_of(f"{_STAGING_TABLE}/{draft_dir}")
        )
        run_concurrently(
            batch.sparkSession, write_draft, partial(self.log.append, log_entries, part)
        )
        if self.inspect:
            self.inspect(self._messages(draft_dir), part)
        self.folder.create(f"{draft_dir}/{_SORTED_MARKER}")
        return draft_dir

    def waiting(self, draft_dir: str) -> list[str]:
        """List the unpublished files in `draft_dir` in partition order."""
        file_names = (
            name
            for name in self.folder.children(draft_dir)
            if name.endswith(".parquet")
        )
        return sorted(file_names, key=lambda name: int(name.split("-")[1]))

    def busiest_engines(self, draft_dir: str) -> dict[str, int]:
        """Map each unpublished file to its highest per-engine message count. Skips counting if there is only one."""
        peak_counts = dict.fromkeys(self.waiting(draft_dir), 0)
        if len(peak_counts) < 2:
            return peak_counts
        engine_counts = (
            self._messages(draft_dir)
            .groupBy("_metadata.file_name", "dataset_id", "engine_id")
            .count()
        )
        return peak_counts | dict(
            engine_counts.groupBy("file_name").max("count").collect()
        )

    def _messages(self, draft_dir: str) -> DataFrame:
        return self.output.spark.read.schema(_STAGED_SCHEMA).parquet(
            self.output.path_of(f"{_STAGING_TABLE}/{draft_dir}")
        )

    def _last_handled(self, part: str) -> Column:
        """Return the latest arrival across previous batches as a struct, with null fields for the first batch."""
        latest = None
        if self.log.exists(without=part):
            latest_expr = "max(struct(unix_micros(last.arrival_time), last.message_id))"
            latest = self.log.read(without=part).selectExpr(latest_expr).first()[0]
        arrival_micros, message_id = (
            F.lit(value).cast("long") for value in latest or (None, None)
        )
        return F.struct(
            F.timestamp_micros(arrival_micros).alias("arrival_time"),
            message_id.alias("message_id"),
        )
