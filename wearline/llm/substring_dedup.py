"""Remove passages that appear in an earlier document, using one compressed FM-index per shard.

Searching every shard for every document would be quadratic in corpus size. Instead, documents are split into
passages, each routed to the only shard that can contain a match. Each shard indexes its passages, computes
their matching statistics against earlier documents, and returns the intervals that meet the length threshold.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm import passages, ragged
from wearline.llm.dataflow import DOC_KEY_COLUMNS, ScratchDir
from wearline.llm.fm_index import FmIndex
from wearline.operators.groups import join_groups
from wearline.session import materialize

_STRETCH_WINDOWS = 1 << 16
_INTERVALS = "doc_key long, version long, start long, end long"


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove sequences of at least `min_words` words from `text` if they also appear under a smaller `doc_id`.

    Words are compared exactly, ignoring whitespace, and matches are found in the original input. Adds or
    replaces `n_words`, `n_removed`, `removed_spans` (half-open word ranges) and `kept_text`, which preserves the
    remaining text verbatim. Null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and null ids sort last. Empty input returns no rows. Each text is loaded in full on one worker,
    regardless of length.
    """
    windows = passages.WindowConfig(ragged.WordBatch, min_words)
    with ScratchDir(docs.sparkSession, "passages") as scratch:
        segments = passages.find_candidate_segments(
            docs, windows, _STRETCH_WINDOWS, scratch
        )
        intervals = _find_repeated_intervals(segments, windows, scratch).withColumn(
            "version", F.col("version").cast("int")
        )
        spans = materialize(scratch.store(passages.group_spans_by_document(intervals)))
    return passages.remove_spans(
        docs, spans, ragged.WordBatch, "n_words", "kept_text string"
    )


def _find_repeated_intervals(
    segments: DataFrame, windows: passages.WindowConfig, scratch: ScratchDir
) -> DataFrame:
    """Return `_INTERVALS` rows for text in `segments` that also appears in a segment with a smaller `doc_key`."""
    bundles = passages.shard_passages(
        segments, windows, passages.estimate_shard_count(segments, windows)
    )
    search_shard = partial(_match_shard_intervals, min_words=windows.length)
    return passages.search_shards(
        bundles,
        search_shard,
        _INTERVALS,
        partial(_find_intervals_in_skewed_shards, windows, scratch),
    )


def _find_intervals_in_skewed_shards(
    windows: passages.WindowConfig, scratch: ScratchDir, bundles: DataFrame
) -> DataFrame:
    """Handle the shards in `_find_repeated_intervals` that are skewed by very frequent text.

    Identical passages are reduced to two representatives, from the first and last documents, because every
    document after the first gets the same result as the last. The representatives are then resharded using
    longer anchors, which separates passages that only share a phrase.
    """
    occurrences = passages.explode_passages(bundles, windows)
    doc_key_bounds = occurrences.groupBy("content").agg(
        F.min("doc_key").alias("first"), F.max("doc_key").alias("last")
    )
    distinct_passages = scratch.store(
        doc_key_bounds.withColumn("passage", F.monotonically_increasing_id())
    )
    key_exprs = (
        "explode(array_distinct(array(first, last))) AS doc_key",
        "passage AS version",
    )
    representatives = distinct_passages.selectExpr("content", "0L AS start", *key_exprs)
    if windows.n_choices > 1:
        intervals = _find_repeated_intervals(
            representatives,
            replace(windows, anchor_fifths=2 * windows.anchor_fifths),
            scratch,
        )
    else:
        intervals = _find_intervals_by_content_hash(representatives, windows)

    by_passage = intervals.groupBy(F.col("version").alias("passage"))
    passage_intervals = by_passage.agg(
        F.expr("collect_list(struct(doc_key, start, end)) AS found")
    ).join(distinct_passages, "passage")
    doc_intervals_sql = "explode(filter(found, each -> each.doc_key = if(doc_key = first, first, last))) AS own"
    matches = join_groups(occurrences, passage_intervals, ["content"]).selectExpr(
        *DOC_KEY_COLUMNS, "start", doc_intervals_sql
    )
    return matches.selectExpr(
        *DOC_KEY_COLUMNS, "start + own.end AS end", "start + own.start AS start"
    )


def _find_intervals_by_content_hash(
    single_windows: DataFrame, windows: passages.WindowConfig
) -> DataFrame:
    """Find repeated intervals in single-window passages.

    Anchors only use word prefixes, so these passages are sharded by a hash of their full content.
    """
    shard = F.pmod(
        F.xxhash64("content"),
        F.lit(passages.estimate_shard_count(single_windows, windows)),
    ).alias("shard")
    with_length = single_windows.withColumn("length", F.lit(windows.length))
    bundles = with_length.select(
        "content",
        shard,
        *(F.array(name).alias(name) for name in ["start", "length", *DOC_KEY_COLUMNS]),
    )
    return passages.map_shards(
        bundles, partial(_match_shard_intervals, min_words=windows.length), _INTERVALS
    )


def _encode_words(texts: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode the words in `texts` as collision-free 32-bit ids."""
    return ragged.distinct(ragged.WordBatch(texts).array())[1].astype(np.int32)


def _match_shard_intervals(shard: pa.Table, min_words: int) -> list[np.ndarray]:
    doc_keys, versions, passage_starts, lengths = (
        ragged.flat(shard[name]) for name in [*DOC_KEY_COLUMNS, "start", "length"]
    )
    offsets = ragged.lengths_to_offsets(lengths)
    doc_ranks = np.unique(doc_keys, return_inverse=True)[1]

    # Index each distinct passage once, labeled with the earliest document that contains it.
    distinct_passages, passage_ids = ragged.distinct(
        ragged.to_binary_array(_encode_words(shard["content"]), offsets)
    )
    first_doc_ranks = ragged.min_per_group(
        doc_ranks, passage_ids, len(distinct_passages)
    )
    data, byte_offsets = ragged.to_byte_buffer(distinct_passages)
    symbols = data.view(np.int32)
    symbol_offsets = byte_offsets // 4
    index = FmIndex(symbols, symbol_offsets, first_doc_ranks)

    # A passage has the same matching statistics in all later documents, so they share a single query.
    query_keys, query_idx = np.unique(
        2 * passage_ids + (doc_ranks > first_doc_ranks[passage_ids]),
        return_inverse=True,
    )
    query_passage_ids, is_later_doc = np.divmod(query_keys, 2)
    starts = symbol_offsets[query_passage_ids]
    ends = symbol_offsets[query_passage_ids + 1]
    skip = min_words - 1
    statistics = index.matching_statistics(
        symbols, starts, ends, first_doc_ranks[query_passage_ids] + is_later_doc, skip
    )

    match_lengths = statistics[
        ragged.ranges(
            ragged.lengths_to_offsets(ends - starts - skip)[query_idx], lengths - skip
        )
    ]
    match_ends = ragged.ranges(offsets[:-1] + min_words, lengths - skip)
    meets_threshold = match_lengths >= min_words
    starts, ends = ragged.merge_spans(
        (match_ends - match_lengths)[meets_threshold],
        match_ends[meets_threshold],
        overlap=1,
    )
    row_idx = ragged.find_row_indices(offsets, starts)
    shifts = passage_starts[row_idx] - offsets[row_idx]
    return [doc_keys[row_idx], versions[row_idx], starts + shifts, ends + shifts]
