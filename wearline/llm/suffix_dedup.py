"""Remove repeated byte strings using distributed prefix doubling (Manber and Myers, 1993).

Two suffixes share a rank if and only if their first `depth` bytes are equal. Each iteration pairs the rank
at each position with the rank at an increasing offset, sorts the pairs in Spark, and reranks them. Suffixes
that become unique are dropped, and iteration stops when `depth` reaches the length threshold.

The rank of an equivalence class is the position of its first member. Within a duplicated passage, ranks
therefore increase in step with positions, so consecutive suffixes can be run-length encoded as a single
`position, length, rank` row. This makes it practical to rank every byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.arrays import find_group_starts, rebatch_by_group
from wearline.llm import passages, ragged
from wearline.llm.dataflow import (
    DOC_KEY_COLUMNS,
    ScratchDir,
    ddl_to_arrow_schema,
    to_batch,
)
from wearline.llm.passages import WindowConfig
from wearline.operators.groups import join_to_stored
from wearline.session import materialize

_RUNS_SCHEMA = "position long, length long, rank long"
_PAIRS_SCHEMA = f"{_RUNS_SCHEMA}, gap long"
# Key columns that identify equal runs of rank pairs. `gap` is the second rank minus the first.
_PAIR_KEYS = ["gap", "rank", "length"]
# `monotonically_increasing_id` stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33
_RUNS_PER_BATCH = 512
_SEEDS_PER_BATCH = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, seed_bytes: int = 25
) -> DataFrame:
    """Remove all bytes of `text` covered by a substring of length `min_bytes` that has an earlier occurrence.

    An occurrence is earlier if it has a smaller `doc_id` or starts earlier in the same text. Matches are found in
    the original input. `seed_bytes` is the prefix length for the initial ranks and only affects performance.

    Adds or replaces `n_bytes`, `n_removed`, `removed_spans` (half-open byte ranges) and `kept_bytes`, which is
    binary because a removal may split a multi-byte character. Null text is treated as empty. Duplicate rows count
    as one document and get the same result. Null ids sort last, and different texts with the same id are ordered
    by hash. Empty input returns no rows. Each text is loaded in full on one worker, regardless of length.
    """
    segment_bits = max(12, (2 * min_bytes).bit_length())
    seed_windows = WindowConfig(ragged.Bytes, min(seed_bytes, min_bytes))
    with ScratchDir(docs.sparkSession, "suffix-ranks") as scratch:
        windows = WindowConfig(ragged.Bytes, min_bytes)
        segments = passages.find_candidate_segments(
            docs, windows, (1 << segment_bits) - min_bytes, scratch
        )
        n_shards = passages.estimate_shard_count(segments, seed_windows)
        segments = scratch.store(
            _assign_global_offsets(segments, segment_bits, n_shards)
        )

        ranks, depth = (
            scratch.store(_compute_seed_ranks(segments, seed_windows, n_shards)),
            seed_windows.length,
        )
        while depth < min_bytes:
            offset = min(depth, min_bytes - depth)
            pairs = scratch.store(
                _build_rank_pairs(ranks, offset, segment_bits, n_shards)
            )
            ranks, depth = _rerank(pairs, segment_bits), depth + offset
            if pairs.isEmpty():
                break

        duplicate_runs = ranks.where("rank < position")
        duplicate_runs = duplicate_runs.withColumn(
            "origin", F.expr(f"position - position % {1 << segment_bits}")
        )
        intervals = duplicate_runs.join(segments.drop("content"), "origin").selectExpr(
            *DOC_KEY_COLUMNS,
            "start + position - origin AS start",
            f"start + position - origin + length + {min_bytes - 1} AS end",
        )
        spans = materialize(scratch.store(passages.group_spans_by_document(intervals)))
    return passages.remove_spans(
        docs, spans, ragged.Bytes, "n_bytes", "kept_bytes binary"
    )


def _assign_global_offsets(
    segments: DataFrame, segment_bits: int, n_shards: int
) -> DataFrame:
    """Assign each segment a global offset, `origin`, that preserves corpus order and leaves gaps between segments."""
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        max(parallelism, math.ceil(n_shards / 32)), 1 << (63 - _ROW_BITS - segment_bits)
    )
    sort_keys = [*DOC_KEY_COLUMNS, "start"]
    sorted_segments = (
        segments.repartitionByRange(n_partitions, *sort_keys)
        .dropDuplicates(sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    return sorted_segments.withColumn(
        "origin", F.shiftleft(F.monotonically_increasing_id(), segment_bits)
    )


def _compute_seed_ranks(
    segments: DataFrame, seed_windows: WindowConfig, n_shards: int
) -> DataFrame:
    """Compute the initial run-length encoded ranks from the first `seed_windows.length` bytes of each suffix."""

    def rank_individual_windows(bundles: DataFrame) -> DataFrame:
        occurrences = passages.find_first_occurrences(bundles, seed_windows, "start")
        return occurrences.selectExpr(
            "start AS position", "1L AS length", "first AS rank"
        )

    bundles = passages.shard_passages(
        segments.selectExpr("content", "origin AS start"), seed_windows, n_shards
    )
    return passages.search_shards(
        bundles,
        partial(_rank_seeds, depth=seed_windows.length),
        _RUNS_SCHEMA,
        rank_individual_windows,
    )


def _rank_seeds(shard: pa.Table, depth: int) -> list[np.ndarray]:
    data = ragged.to_byte_buffer(shard["content"])[0]
    lengths = ragged.flat(shard["length"])
    seed_counts = lengths - depth + 1
    buffer_offsets = ragged.ranges(ragged.lengths_to_offsets(lengths)[:-1], seed_counts)
    positions = ragged.ranges(ragged.flat(shard["start"]), seed_counts)
    # Each materialized seed takes `depth` bytes, so rank one bucket at a time to limit memory use.
    # Bucketing by first and last byte keeps equal seeds together.
    seeds = sliding_window_view(data, depth)
    n_buckets = min(math.ceil(len(buffer_offsets) / _SEEDS_PER_BATCH), 255)
    bucket_ids = ((seeds[:, 0] * 31 + seeds[:, -1]) % n_buckets)[buffer_offsets]
    ranks = np.empty_like(positions)
    is_duplicate = np.empty(len(positions), dtype=bool)
    for bucket in range(n_buckets):
        member_idx = np.flatnonzero(bucket_ids == bucket)
        bucket_seeds = ragged.to_binary_array(
            seeds[buffer_offsets[member_idx]].ravel(),
            np.arange(len(member_idx) + 1) * depth,
        )
        distinct_seeds, seed_ids = ragged.distinct(bucket_seeds)
        ranks[member_idx] = ragged.min_per_group(
            positions[member_idx], seed_ids, len(distinct_seeds)
        )[seed_ids]
        is_duplicate[member_idx] = np.bincount(seed_ids)[seed_ids] > 1
    positions = positions[is_duplicate]
    ranks = ranks[is_duplicate]
    run_starts, lengths = _find_consecutive_runs(positions, ranks)
    return [positions[run_starts], lengths, ranks[run_starts]]


def _find_consecutive_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which every column increments by one."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [np.diff(column) != 1 for column in columns]
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def _build_rank_pairs(
    ranks: DataFrame, offset: int, segment_bits: int, n_shards: int
) -> DataFrame:
    """Build runs of rank pairs where both `position` and `position + offset` still have a rank."""
    arrow_schema = ddl_to_arrow_schema(_PAIRS_SCHEMA)

    def build_shard_pairs(runs: pa.Table) -> pa.Table:
        runs = runs.sort_by("position")
        starts, lengths, first_ranks = (
            runs[name].to_numpy() for name in ("position", "length", "rank")
        )
        ends = starts + lengths
        rank_deltas = first_ranks - starts
        is_run_start = np.append(
            True, (starts[1:] != ends[:-1]) | (rank_deltas[1:] != rank_deltas[:-1])
        )
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]
        rank_deltas = rank_deltas[is_run_start]

        boundaries = np.sort(
            np.concatenate([starts, ends, starts - offset, ends - offset])
        )
        positions = boundaries[:-1]
        lengths = np.diff(boundaries)
        left_idx = ragged.find_row_indices(starts, positions)
        right_idx = ragged.find_row_indices(starts, positions + offset)
        has_both_ranks = (
            (lengths > 0)
            & (left_idx >= 0)
            & (positions < ends[left_idx])
            & (positions + offset < ends[right_idx])
        )
        columns = [
            positions,
            lengths,
            positions + rank_deltas[left_idx],
            offset + rank_deltas[right_idx] - rank_deltas[left_idx],
        ]
        return pa.Table.from_batches(
            [to_batch([column[has_both_ranks] for column in columns], arrow_schema)]
        )

    shard = F.pmod(F.xxhash64(F.shiftright("position", segment_bits)), F.lit(n_shards))
    return (
        ranks.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(build_shard_pairs, _PAIRS_SCHEMA)
    )


def _rerank(pairs: DataFrame, segment_bits: int) -> DataFrame:
    """Sort the rank pairs, rank each by the position of its first occurrence, and drop unique pairs.

    Identical runs are deduplicated before sorting, so the cost does not depend on how often a passage occurs.
    Joining the new ranks back distributes the runs of a very frequent passage across many tasks.
    """
    schema = (
        "gap long, rank long, length long, skip long, new_length long, new_rank long"
    )
    arrow_schema = ddl_to_arrow_schema(schema)

    def rerank_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["gap", "stretch"], _RUNS_PER_BATCH):
            yield to_batch(_rank_sorted_pairs(batch, segment_bits), arrow_schema)

    reranked = (
        pairs.groupBy(_PAIR_KEYS)
        .agg(F.min("position").alias("first"), F.count("*").alias("n"))
        .withColumn("stretch", F.shiftright("rank", segment_bits))
        .repartition("gap", "stretch")
        .sortWithinPartitions("gap", "rank")
        .mapInArrow(rerank_partition, schema)
    )
    joined = join_to_stored(pairs, reranked, _PAIR_KEYS)
    return joined.selectExpr(
        "position + skip AS position", "new_length AS length", "new_rank AS rank"
    )


def _rank_sorted_pairs(
    batch: pa.RecordBatch, segment_bits: int
) -> list[pa.Array | np.ndarray]:
    """Align runs so that equal rank pairs share a coordinate, then split each where its new ranks are not consecutive."""
    ranks, lengths, first_positions, counts = (
        batch[name].to_numpy() for name in ("rank", "length", "first", "n")
    )
    group_sizes = np.diff(
        find_group_starts(batch, ["gap", "stretch"]), append=len(batch)
    )
    starts = (ragged.lengths_to_row_indices(group_sizes) << segment_bits) + ranks % (
        1 << segment_bits
    )
    # Between adjacent boundaries, the set of overlapping runs is constant, and so is the earliest of them.
    boundaries, boundary_idx = np.unique(
        np.concatenate([starts, starts + lengths]), return_inverse=True
    )
    start_idx, end_idx = np.split(boundary_idx, 2)
    overlap_counts = np.cumsum(
        np.bincount(start_idx, counts, len(boundaries))
        - np.bincount(end_idx, counts, len(boundaries))
    )
    rank_deltas = np.full(len(boundaries), np.iinfo(np.int64).max)
    for chunk_start in range(0, len(batch), _RUNS_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _RUNS_PER_BATCH)
        interval_counts = end_idx[chunk] - start_idx[chunk]
        np.minimum.at(
            rank_deltas,
            ragged.ranges(start_idx[chunk], interval_counts),
            np.repeat(first_positions[chunk] - starts[chunk], interval_counts),
        )

    is_duplicate = overlap_counts > 1
    is_breakpoint = np.append(
        True,
        (rank_deltas[1:] != rank_deltas[:-1]) | (is_duplicate[1:] != is_duplicate[:-1]),
    )
    boundaries = boundaries[is_breakpoint]
    rank_deltas = rank_deltas[is_breakpoint]
    is_duplicate = is_duplicate[is_breakpoint]
    start_idx = ragged.find_row_indices(boundaries, starts)
    interval_counts = np.searchsorted(boundaries, starts + lengths) - start_idx
    run_idx, interval_idx = ragged.lengths_to_row_indices(
        interval_counts
    ), ragged.ranges(start_idx, interval_counts)
    run_idx, interval_idx = (
        run_idx[is_duplicate[interval_idx]],
        interval_idx[is_duplicate[interval_idx]],
    )
    new_starts = np.maximum(boundaries[interval_idx], starts[run_idx])
    new_ends = np.minimum(boundaries[interval_idx + 1], (starts + lengths)[run_idx])
    return [
        *(batch[name].take(run_idx) for name in _PAIR_KEYS),
        new_starts - starts[run_idx],
        new_ends - new_starts,
        new_starts + rank_deltas[interval_idx],
    ]
