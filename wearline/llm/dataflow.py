"""Helpers that corpus operators use to run Arrow batch kernels on Spark and persist intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wearline.session import new_shared_path
from wearline.sources.files import Folder

# Target bytes of text per kernel call. A longer document is never split.
SLICE_BYTES = 2 << 20
# The columns that identify a row's document; see `document_key`.
DOC_KEY_COLUMNS = ["doc_key", "version"]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_DOC_ID = (1 << 63) - 1

Kernel = Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray | list]]


def document_key() -> list[Column]:
    """Return non-null key columns that sort documents by `doc_id`, with null IDs last.

    Duplicate rows share a key. A text hash distinguishes different texts with the same ID.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc_key"),
        F.hash("text").alias("version"),
    ]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def make_temp_name() -> str:
    return f"_{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions, as when it is read from few files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str | int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about SLICE_BYTES bytes or list elements in `column`."""
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
        n_slices = max(1, round(sizes.sum() / SLICE_BYTES))
        slice_ids = (np.cumsum(sizes) - sizes) * n_slices // (sizes.sum() + 1)
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)
    # Spark keeps idle Python workers alive, so release the memory that Arrow's allocator has retained.
    pa.default_memory_pool().release_unused()


def to_batch(
    columns: Sequence[pa.Array | np.ndarray | list], schema: pa.Schema
) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return pa.schema(to_arrow_type(StructType.fromDDL(schema)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes to handle long texts, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(2 * SLICE_BYTES))


def map_slices(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply `kernel` to each slice of `df` and return the output rows. The first column must be the text."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_batch(kernel(batch), arrow_schema) for batch in slices(batches))

    return df.mapInArrow(run, schema)


def add_columns(
    df: DataFrame, inputs: Mapping[str, Column], kernel: Kernel, schema: str
) -> DataFrame:
    """Add the columns in `schema` to `df`, replacing existing columns with the same name.

    `kernel` computes them from each slice of `inputs`. The first input must be the text.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(map(pa.RecordBatch.from_struct_array, structs)):
            yield to_batch(kernel(batch), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    kernel_udf = F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()
    temp_col = make_temp_name()
    result_df = df.withColumn(
        temp_col,
        kernel_udf(F.struct(*(col.alias(name) for name, col in inputs.items()))),
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


class ScratchDir:
    """A temporary directory on the cluster's shared storage for an operator's large intermediate tables.

    Stored tables survive executor loss. The directory is deleted when the `with` block exits, so any
    DataFrame used after the block must be materialized first.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.path = new_shared_path(spark, label)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        Folder(self._spark, self.path).remove(".")

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet, clean up its shuffle files, and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        conf = self._spark.conf
        previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.option("parquet.enable.dictionary", False).parquet(
                path, compression="zstd"
            )
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return self._spark.read.schema(df.schema).parquet(path)
