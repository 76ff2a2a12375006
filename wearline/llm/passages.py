"""Co-locate identical text windows without shuffling every window.

A window is a fixed number of units (bytes or words). Its anchor is its minimizer, the k-gram with the
smallest hash (Schleimer, Wilkerson and Aiken, 2003), so identical windows have identical anchors.
Consecutive windows usually share an anchor and are shuffled as a single passage. Passages are
hash-partitioned into shards by anchor, so each shard can be searched independently without missing matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm import ragged
from wearline.llm.dataflow import (
    DOC_KEY_COLUMNS,
    ScratchDir,
    add_columns,
    ddl_to_arrow_schema,
    document_key,
    with_document_key,
    map_slices,
    to_batch,
    make_temp_name,
)
from wearline.operators.groups import join_groups, materialize_with_stats
from wearline.session import HOT_KEY_ROWS

SPAN_SCHEMA = "doc_key long, version int, start long, end long"

# Windows are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)
# A span is packed into one integer as (start << _SPAN_BITS) + length. Packing the end instead would make the
# two halves nearly cancel in the JVM's hash, and the collisions would make building span sets quadratic.
_SPAN_BITS = 32
# The target shard size is the per-task limit divided by this factor.
_SHARD_HEADROOM = 4

ShardKernel = Callable[[pa.Table], Sequence[pa.Array | np.ndarray]]


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings: the unit type, the `length` in units, and the anchor length in fifths of a window."""

    units: type[ragged.Bytes]
    length: int
    anchor_fifths: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.length <= 1 << 15:
            raise ValueError("A window must be between 1 and 32,768 units long")

    @property
    def anchor_length(self) -> int:
        return min(max(1, self.anchor_fifths * self.length // 5), self.length)

    @property
    def n_choices(self) -> int:
        """Number of candidate anchors per window, which is also the maximum number of windows per passage."""
        return self.length - self.anchor_length + 1

    def passages(self, text: ragged.Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and anchor hashes of passages that cover each window exactly once."""
        run_starts, anchors = self._anchor_changes(text.codes())
        start_limits = np.maximum(text.offsets[1:] - self.length + 1, text.offsets[:-1])
        bounds = np.sort(
            np.concatenate([run_starts, text.offsets, start_limits]), kind="stable"
        )
        starts = bounds[:-1][np.diff(bounds) > 0]
        stops = bounds[1:][np.diff(bounds) > 0]
        is_valid = starts < start_limits[ragged.find_row_indices(text.offsets, starts)]
        starts, stops = starts[is_valid], stops[is_valid]
        return (
            starts,
            stops + self.length - 1,
            anchors[ragged.find_row_indices(run_starts, starts)],
        )

    def _anchor_changes(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and the new anchor hash at each."""
        hasher = ragged.SpanHasher(_CHUNK_SIZE + self.length)
        positions = np.arange(_CHUNK_SIZE + self.length, dtype=np.uint64)
        run_starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        previous_position = -1
        for chunk_start in range(0, len(codes) - self.length + 1, _CHUNK_SIZE):
            chunk = codes[chunk_start : chunk_start + _CHUNK_SIZE + self.length - 1]
            n_anchors = len(chunk) - self.anchor_length + 1
            hashes = hasher(chunk, slice(n_anchors), slice(self.anchor_length, None))
            rolling_min = (hashes & ~_POSITION_MASK) | positions[:n_anchors]
            width = 1
            while width < self.n_choices:
                step = min(width, self.n_choices - width)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                width = width + step
            anchor_positions = (rolling_min & _POSITION_MASK).view(np.int64)
            changes = np.flatnonzero(
                np.diff(anchor_positions, prepend=previous_position - chunk_start) != 0
            )
            run_starts.append(chunk_start + changes)
            anchors.append(hashes[anchor_positions[changes]])
            previous_position = chunk_start + anchor_positions[-1]
        return np.concatenate(run_starts), np.concatenate(anchors)


def estimate_shard_count(df: DataFrame, windows: WindowConfig) -> int:
    """Estimate the number of shards needed for the passages in the `content` column."""
    n_bytes = df.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    n_passages = 2 * n_bytes / windows.units.TYPICAL_BYTES / (windows.n_choices + 1)
    return max(
        1, math.ceil(_SHARD_HEADROOM * n_passages / HOT_KEY_ROWS.of(df.sparkSession))
    )


def shard_passages(
    df: DataFrame, windows: WindowConfig, n_shards: int, with_content: bool = True
) -> DataFrame:
    """Split rows of `content`, its `start` offset and any numeric metadata columns into bundles of passages.

    A bundle holds one batch's passages for one `shard`: arrays of their `start`, `length` and metadata,
    plus either their concatenated `content` or an array of their `anchor` hashes.
    """
    metadata_fields = [
        field for field in df.schema if field.name not in ("content", "start")
    ]
    metadata_names = [field.name for field in metadata_fields]

    def partition_batch(batch: pa.RecordBatch) -> list[pa.Array | np.ndarray]:
        text = windows.units(batch["content"])
        starts, ends, anchors = windows.passages(text)
        shards = (anchors % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
        order = np.argsort(shards, kind="stable")
        row_indices = ragged.find_row_indices(text.offsets, starts)[order]
        starts, ends = starts[order], ends[order]
        shard_ids, shard_sizes = np.unique(shards, return_counts=True)
        shard_offsets = ragged.lengths_to_offsets(shard_sizes)
        if with_content:
            data, byte_offsets = ragged.to_byte_buffer(text.slices(starts, ends))
            payload = ragged.to_binary_array(data, byte_offsets[shard_offsets])
        else:
            payload = ragged.to_list_array(anchors[order].view(np.int64), shard_offsets)
        base_offsets = batch["start"].to_numpy() - text.offsets[:-1]
        columns = [
            starts + base_offsets[row_indices],
            ends - starts,
            *(batch[name].to_numpy()[row_indices] for name in metadata_names),
        ]
        return [
            payload,
            shard_ids,
            *(ragged.to_list_array(column, shard_offsets) for column in columns),
        ]

    schema = [
        "content binary" if with_content else "anchor array<long>",
        "shard int, start array<long>, length array<int>",
        *(
            f"{field.name} array<{field.dataType.simpleString()}>"
            for field in metadata_fields
        ),
    ]
    return map_slices(
        df.select("content", "start", *metadata_names),
        partition_batch,
        ", ".join(schema),
    )


def search_shards(
    bundles: DataFrame,
    kernel: ShardKernel,
    schema: str,
    skew_fallback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `kernel` to each shard that fits in one task, and `skew_fallback` to the bundles of skewed shards.

    A shard is skewed when very frequent text pushes its passage count above the hot-key limit.
    """
    shard_sizes = bundles.groupBy("shard").agg(F.sum(F.size("start")).alias("size"))
    skewed_shards = materialize_with_stats(
        shard_sizes.where(F.col("size") > HOT_KEY_ROWS.of(bundles.sparkSession))
    )
    if not skewed_shards["n_rows"]:
        return map_shards(bundles, kernel, schema)
    regular_bundles, skewed_bundles = (
        bundles.join(skewed_shards.for_join(), "shard", how)
        for how in ("left_anti", "left_semi")
    )
    return map_shards(regular_bundles, kernel, schema).unionByName(
        skew_fallback(skewed_bundles)
    )


def map_shards(bundles: DataFrame, kernel: ShardKernel, schema: str) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_kernel(shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(kernel(shard), arrow_schema)])

    return bundles.groupBy("shard").applyInArrow(apply_kernel, schema)


def explode_passages(bundles: DataFrame, windows: WindowConfig) -> DataFrame:
    """Explode `bundles` into one row per passage, with its `content`, `start` and metadata columns."""
    array_fields = bundles.drop("shard", "content", "length").schema

    def explode_batch(batch: pa.RecordBatch) -> list[pa.Array | np.ndarray]:
        offsets = ragged.lengths_to_offsets(ragged.flat(batch["length"]))
        content = windows.units(batch["content"]).slices(offsets[:-1], offsets[1:])
        return [content, *(ragged.flat(batch[name]) for name in array_fields.names)]

    field_ddls = (
        f"{field.name} {field.dataType.elementType.simpleString()}"
        for field in array_fields
    )
    schema = ", ".join(["content binary", *field_ddls])
    return map_slices(
        bundles.select("content", "length", *array_fields.names), explode_batch, schema
    )


def find_first_occurrences(
    bundles: DataFrame, windows: WindowConfig, order: str
) -> DataFrame:
    """Return one row per window with its `start`, metadata and `first`, the minimum `order` among identical windows.

    This is the exact fallback for skewed shards. It groups by content with map-side aggregation,
    then uses a skew-aware join to distribute hot windows.
    """
    metadata_fields = [
        field
        for field in bundles.schema
        if field.name not in ("shard", "content", "start", "length")
    ]
    metadata_names = [field.name for field in metadata_fields]
    field_ddls = (
        f"{field.name} {field.dataType.elementType.simpleString()}"
        for field in metadata_fields
    )
    schema = ", ".join(["content binary, start long", *field_ddls])
    arrow_schema = ddl_to_arrow_schema(schema)

    def explode_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = windows.units(batch["content"])
            lengths = ragged.flat(batch["length"])
            columns = [
                ragged.lengths_to_offsets(lengths)[:-1],
                lengths - windows.length + 1,
            ]
            columns += [ragged.flat(batch[name]) for name in ["start", *metadata_names]]
            for chunk_start in range(0, len(lengths), _CHUNK_SIZE):
                offsets, counts, starts, *metadata = (
                    column[chunk_start : chunk_start + _CHUNK_SIZE]
                    for column in columns
                )
                offsets = ragged.ranges(offsets, counts)
                window_columns = [
                    text.slices(offsets, offsets + windows.length),
                    ragged.ranges(starts, counts),
                ]
                yield to_batch(
                    [
                        *window_columns,
                        *(np.repeat(column, counts) for column in metadata),
                    ],
                    arrow_schema,
                )

    occurrences = bundles.mapInArrow(explode_windows, schema)
    first_occurrences = occurrences.groupBy("content").agg(F.min(order).alias("first"))
    return join_groups(occurrences, first_occurrences, ["content"]).drop("content")


def find_candidate_segments(
    docs: DataFrame, windows: WindowConfig, max_windows: int, scratch: ScratchDir
) -> DataFrame:
    """Return text segments (`content`, `start` and document key) that cover every duplicated window.

    A window whose anchor occurs nowhere else is unique, which prunes most of a corpus.
    Each remaining window belongs to one segment, and a segment holds at most `max_windows` windows.
    """
    texts = docs.select(
        F.col("text").alias("content"), F.lit(0).alias("start"), *document_key()
    )
    bundles = shard_passages(
        texts, windows, estimate_shard_count(texts, windows), with_content=False
    )
    candidate_spans = scratch.store(
        group_spans_by_document(
            search_shards(
                bundles, _find_shared_anchor_spans, SPAN_SCHEMA, _bundles_to_spans
            )
        )
    )
    extract_segments = partial(
        _extract_segments, windows=windows, max_windows=max_windows
    )
    texts_with_spans = texts.join(candidate_spans, DOC_KEY_COLUMNS).select(
        "content", "spans", *DOC_KEY_COLUMNS
    )
    return scratch.store(
        map_slices(
            texts_with_spans,
            extract_segments,
            "content binary, start long, doc_key long, version int",
        )
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate SPAN_SCHEMA rows into one row of packed `spans` per document."""
    packed = F.shiftleft("start", _SPAN_BITS) + F.col("end") - F.col("start")
    return spans.groupBy(DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(packed)).alias("spans")
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    units: type[ragged.Bytes],
    size_col: str,
    output_ddl: str,
) -> DataFrame:
    """Return `docs` with their unit count in `size_col`, `n_removed`, `removed_spans` and the remaining text.

    `spans` comes from `group_spans_by_document`. `output_ddl` gives the name and type of the remaining text column.
    """

    def remove_from_batch(batch: pa.RecordBatch) -> list[pa.Array | np.ndarray]:
        text = units(batch["text"])
        row_indices, starts, ends = _merge_packed_spans(batch["spans"], overlap=0)
        row_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        return [
            np.diff(text.offsets),
            np.diff(ragged.lengths_to_offsets(ends - starts)[row_offsets]),
            ragged.to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                row_offsets,
            ),
            text.without(
                starts + text.offsets[row_indices], ends + text.offsets[row_indices]
            ),
        ]

    spans_col = make_temp_name()
    docs_with_spans = (
        with_document_key(docs)
        .join(spans, DOC_KEY_COLUMNS, "left")
        .select("row.*", F.col("spans").alias(spans_col))
    )
    schema = f"{size_col} long, n_removed long, removed_spans array<struct<start: long, end: long>>, {output_ddl}"
    return add_columns(
        docs_with_spans,
        {"text": F.col("text"), "spans": F.col(spans_col)},
        remove_from_batch,
        schema,
    ).drop(spans_col)


def _merge_packed_spans(
    spans: pa.ListArray, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge packed spans that overlap by at least `overlap` units, returning row indices, starts and ends."""
    mask = (1 << _SPAN_BITS) - 1
    packed = ragged.flat(spans)
    base_offsets = (
        ragged.lengths_to_row_indices(ragged.list_lengths(spans)) << _SPAN_BITS
    )
    starts = base_offsets + (packed >> _SPAN_BITS)
    starts, ends = ragged.merge_spans(starts, starts + (packed & mask), overlap)
    return starts >> _SPAN_BITS, starts & mask, ends & mask


def _find_shared_anchor_spans(shard: pa.Table) -> list[np.ndarray]:
    is_shared = (
        pd.Series(ragged.flat(shard["anchor"])).duplicated(keep=False).to_numpy()
    )
    doc_keys, versions, starts, lengths = (
        ragged.flat(shard[name])[is_shared]
        for name in [*DOC_KEY_COLUMNS, "start", "length"]
    )
    return [doc_keys, versions, starts, starts + lengths]


def _bundles_to_spans(bundles: DataFrame) -> DataFrame:
    passages = bundles.select(
        F.inline(F.arrays_zip(*DOC_KEY_COLUMNS, "start", "length"))
    )
    return passages.selectExpr(*DOC_KEY_COLUMNS, "start", "start + length AS end")


def _extract_segments(
    batch: pa.RecordBatch, windows: WindowConfig, max_windows: int
) -> list[pa.Array | np.ndarray]:
    text = windows.units(batch["content"])
    row_indices, starts, ends = _merge_packed_spans(
        batch["spans"], overlap=windows.length - 1
    )
    counts = (ends - starts - windows.length) // max_windows + 1
    row_indices, segment_indices = np.repeat(row_indices, counts), ragged.ranges(
        np.zeros_like(counts), counts
    )
    starts = np.repeat(starts, counts) + segment_indices * max_windows
    ends = np.minimum(
        np.repeat(ends, counts), starts + max_windows + windows.length - 1
    )
    content = text.slices(
        starts + text.offsets[row_indices], ends + text.offsets[row_indices]
    )
    return [
        content,
        starts,
        *(batch[name].take(row_indices) for name in DOC_KEY_COLUMNS),
    ]
