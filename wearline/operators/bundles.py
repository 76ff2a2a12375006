"""Shuffle sensor readings as compressed columnar bundles.

Spark's shuffle is row-based, so doubles compress poorly. This module hashes keys into buckets of bounded size, and
each task encodes its rows for a bucket together in columnar form. The input does not need to be sorted.
Readings with few decimal places are encoded as scaled integers (Afroozeh et al. 2023) and all others as raw bits,
so the encoding is lossless.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wearline.functions.arrays import (
    lists_to_matrix,
    find_group_starts,
    rebatch_by_group,
    append_columns,
)
from wearline.operators.segments import VALUES
from wearline.session import limit_arrow_batches

_BUCKET = "_bucket"
_SIZE = "_size"
_BUNDLE = "_bundle"
# Approximate number of rows sorted at once after the shuffle, and number of rows buffered before encoding.
_BUCKET_ROWS, _GATHERED_ROWS = 1 << 17, 1 << 18
_LEAST_TASK_ROWS = 1 << 14
_MOST_TASK_ROWS = 1 << 19
# Above this row count there are so many buckets that a bundle may hold under 32 rows, too few to justify the overhead.
MAX_BUNDLED_ROWS = _BUCKET_ROWS * _GATHERED_ROWS // 32
_SCALES = 10.0 ** np.arange(10)
# Number of rows sampled to choose the scale factors. A poor choice affects compression, not precision.
_SCALE_SAMPLE_ROWS = 1000

_Batches = Iterable[pa.RecordBatch]


def map_buckets(
    df: DataFrame,
    side_inputs: Sequence[DataFrame],
    keys: Sequence[str],
    shape: tuple[int, int],
    func: Callable[[pa.RecordBatch], _Batches],
    schema: str,
) -> DataFrame:
    """Hash-partition `df` and `side_inputs` into buckets by `keys` and apply `func` to each unsorted bucket.

    `shape` is the approximate row count of `df` and the exact length of its `VALUES` array. Hot keys are unsupported.
    `side_inputs` are narrow tables that are shuffled as plain rows; columns missing from a table are null.
    """
    spark, (n_rows, width) = df.sparkSession, shape
    limit_arrow_batches(spark)
    cores = spark.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        min(
            n_rows // _LEAST_TASK_ROWS,
            cores * math.ceil(n_rows / (cores * _MOST_TASK_ROWS)),
        ),
    )
    n_buckets = n_tasks * max(1, math.ceil(n_rows / (n_tasks * _BUCKET_ROWS)))
    bucket_id = F.pmod(F.hash(*keys), F.lit(n_buckets))
    bundler = _Bundler(to_arrow_schema(df.drop(VALUES).schema), width)

    encoded = df.withColumn(_BUCKET, bucket_id).mapInArrow(
        bundler.send, f"{_BUCKET} int, {_SIZE} bigint, {_BUNDLE} binary"
    )
    for side_df in side_inputs:
        encoded = encoded.unionByName(
            side_df.withColumn(_BUCKET, bucket_id), allowMissingColumns=True
        )
    shuffled = encoded.repartitionById(
        n_tasks, F.col(_BUCKET) % n_tasks
    ).sortWithinPartitions(_BUCKET)
    return shuffled.mapInArrow(
        lambda batches: (
            result for bucket in bundler.receive(batches) for result in func(bucket)
        ),
        schema,
    )


@dataclass(frozen=True)
class _Bundler:
    """Encodes and decodes bundles of rows with the columns in `fields` and a `VALUES` array of length `width`."""

    fields: pa.Schema
    width: int

    def send(self, batches: _Batches) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            sample = batch[VALUES].take(
                np.linspace(0, len(batch) - 1, _SCALE_SAMPLE_ROWS, dtype=int)
            )
            scales = _choose_scales(lists_to_matrix(sample, self.width))
            buckets = list(_split_by_bucket(batch.sort_by(_BUCKET)))
            sizes, bundles = zip(
                *(self._encode(bucket, scales) for bucket in buckets), strict=True
            )
            bucket_ids = pa.array(
                [bucket[_BUCKET][0] for bucket in buckets], pa.int32()
            )
            yield pa.record_batch({_BUCKET: bucket_ids, _SIZE: sizes, _BUNDLE: bundles})

    def receive(self, batches: _Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, [_BUCKET], _BUCKET_ROWS):
            for bucket in _split_by_bucket(batch):
                bundles = bucket.select([_SIZE, _BUNDLE]).drop_null().to_pydict()
                side_rows = bucket.filter(bucket[_BUNDLE].is_null()).drop_columns(
                    [_BUCKET, _SIZE, _BUNDLE]
                )
                parts = [
                    *map(self._decode, bundles[_SIZE], bundles[_BUNDLE]),
                    side_rows,
                ]
                tables = [pa.Table.from_batches([part]) for part in parts if len(part)]
                yield from pa.concat_tables(
                    tables, promote_options="permissive"
                ).combine_chunks().to_batches()

    def _encode(self, batch: pa.RecordBatch, scales: np.ndarray) -> tuple[int, bytes]:
        """Serialize and compress the scales, other columns and values, byte-shuffling the values to form runs."""
        values = lists_to_matrix(batch[VALUES], self.width)
        integers, is_exact = _scale_to_integers(values, scales)
        encoded = np.hstack([integers * is_exact, values.view(np.int64) * ~is_exact])
        columns = pa.record_batch(
            batch.select(self.fields.names).columns, schema=self.fields
        )
        payload = b"".join(
            [scales.tobytes(), columns.serialize(), encoded.view(np.uint8).T.copy()]
        )
        return len(payload), pa.compress(payload, "zstd", asbytes=True)

    def _decode(self, uncompressed_size: int, bundle: bytes) -> pa.RecordBatch:
        reader = pa.BufferReader(pa.decompress(bundle, uncompressed_size, "zstd"))
        scales = np.frombuffer(reader.read(8 * self.width))
        columns = pa.ipc.read_record_batch(pa.ipc.read_message(reader), self.fields)
        encoded = (
            np.frombuffer(reader.read_buffer(), np.uint8)
            .reshape(-1, len(columns))
            .T.copy()
            .view(np.int64)
        )
        bits = (encoded[:, : self.width] / scales).view(np.int64) | encoded[
            :, self.width :
        ]
        return append_columns(columns, {VALUES: bits.view(np.float64)})


def _coalesce_batches(batches: _Batches) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _GATHERED_ROWS:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_rows = 0
            yield combined
    if n_rows:
        yield pa.concat_batches(buffer)


def _split_by_bucket(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*find_group_starts(batch, [_BUCKET]), len(batch)])
    )


def _scale_to_integers(
    values: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `values * scales` rounded to integers, and a mask of the values that round-trip bit for bit."""
    with np.errstate(over="ignore", invalid="ignore"):
        integers = np.rint(values * scales).astype(np.int64)
    return integers, (integers / scales).view(np.int64) == values.view(np.int64)


def _choose_scales(values: np.ndarray) -> np.ndarray:
    """For each column, return the smallest power of ten that losslessly encodes the most values as integers."""
    _, is_exact = _scale_to_integers(values, _SCALES[:, None, None])
    return _SCALES[is_exact.sum(axis=1).argmax(axis=0)]
