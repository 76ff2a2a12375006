"""Session configuration, the cluster's shared directory, and Spark execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class IntConfig:
    """An integer tuning option read from the Spark configuration. These options never affect exact results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Series are split into segments of 2 ** SEGMENT_BITS positions; a task needs at most one segment at a time.
SEGMENT_BITS = IntConfig("spark.wearline.segmentBits", 12)
# Broadcast threshold for a table's measured size; larger tables use a shuffle join.
BROADCAST_BYTES = IntConfig("spark.wearline.broadcastBytes", 32 << 20)
# Maximum rows per key in one task; keys above this are treated as skewed and spread across tasks.
HOT_KEY_ROWS = IntConfig("spark.wearline.hotKeyRows", 200_000)
# Approximate maximum Arrow batch size sent to Python by jobs with many readings per row.
ARROW_BATCH_BYTES = IntConfig("spark.wearline.arrowBatchBytes", 4 << 20)

# Defaults applied by `build_session`. They improve performance and do not affect results.
SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their plans, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Outputs have only a few partition directories, so the sort before writing can be skipped.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wearline").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `ARROW_BATCH_BYTES`.

    Wide rows fill Spark's default of 64 MB, and each Python worker holds a few such batches. Spark reads the limit
    only at execution time, so the previous value is not restored.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
    if current > (limit := ARROW_BATCH_BYTES.of(spark)):
        spark.conf.set(key, str(limit))


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers for partitioned writes, unless already enabled.

    Otherwise Spark first sorts by the partition columns, which spills wide rows to disk. Spark reads the setting
    at both planning and execution time, so the previous value is not restored.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(key)) <= 0:
        spark.conf.set(key, SESSION_DEFAULTS[key])


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by the whole cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="wearline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side records, such as fitted parameters."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    arrow_table = pa.Table.from_pylist(row_dicts, schema=to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [pool.submit(inheritable(task)) for task in tasks]
        return [future.result() for future in futures]
