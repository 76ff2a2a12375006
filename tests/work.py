"""Measure Spark input, shuffle and memory metrics for a block of code using a dedicated event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from tests.conftest import configured


@dataclass
class WorkloadMetrics:
    records_read: int = 0
    bytes_read: int = 0
    bytes_shuffled: int = 0
    bytes_held: int = 0


@contextmanager
def recorded_work(spark: SparkSession, folder: Path) -> Iterator[WorkloadMetrics]:
    """Record task metrics for the `with` block. The yielded totals are populated only after the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_name = f"events-{uuid.uuid4().hex}"
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metrics = WorkloadMetrics()
    try:
        # Disable vectored reads, which are not counted in the bytes-read metric.
        with configured(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / log_name).read_text().splitlines())
    for task_metrics in (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ):
        metrics.records_read += task_metrics["Input Metrics"]["Records Read"]
        metrics.bytes_read += task_metrics["Input Metrics"]["Bytes Read"]
        metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        metrics.bytes_held += task_metrics["Peak Execution Memory"]
