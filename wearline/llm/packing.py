"""Pack documents into training sequences without splitting any that fit in one sequence (Ding et al., 2024).

Spark computes a bounded histogram of piece lengths, `packing_plan` converts it into packing patterns, and Spark
assigns the pieces to the slots in those patterns. Packing is solved globally over the whole corpus.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm import ragged
from wearline.llm.dataflow import add_columns, map_slices
from wearline.llm.packing_plan import PackingPattern, plan_packing
from wearline.llm.token_ids import TokenEncoder
from wearline.session import materialize, create_small_df

# Target bucket size and maximum bucket count used when assigning row numbers to pieces of the same length.
_BUCKET_ROWS = 256
_MAX_BUCKETS = 1 << 16
_SLOTS_SCHEMA = "length long, first long, last long, per_sequence long, first_sequence long, first_offset long"


def pack_documents(
    docs_df: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Pack documents into training sequences with columns `sequence_id, input_ids, doc_ids, pieces, offsets`.

    Chains `tokenize_and_split`, `assign_pieces_to_sequences` and `assemble_sequences`, and inherits their edge case
    handling. Token ids are shuffled as 16-bit integers when they fit.
    """
    config = json.loads(tokenizer)
    vocabulary = config["model"]["vocab"]
    added_ids = (token["id"] for token in config.get("added_tokens", []))
    max_id = max(
        end_id,
        *added_ids,
        *(vocabulary.values() if isinstance(vocabulary, dict) else [len(vocabulary)]),
    )
    id_type = "<u2" if max_id < 1 << 16 else "<u4"

    def deserialize_ids(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = ragged.to_byte_buffer(batch["ids"])
        ids = data.view(id_type)
        return [ragged.to_list_array(ids.astype(np.int32), offsets // ids.itemsize)]

    sequences_df = assemble_sequences(
        assign_pieces_to_sequences(
            tokenize_and_split(docs_df, tokenizer, capacity, end_id, id_type), capacity
        )
    )
    return add_columns(
        sequences_df, {"ids": F.col("ids")}, deserialize_ids, "input_ids array<int>"
    ).drop("ids")


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split only the documents longer than `capacity`.

    `tokenizer` is the content of a `tokenizers` JSON file. Returns `doc_id, piece, start, length` and `ids`, which
    is encoded as little-endian uint32 by default. A null or empty text produces only `end_id`. Each row is treated
    as a separate document, even if its id is duplicated or null. Empty input returns no rows. Each text is loaded
    in full on a single worker, regardless of its length.
    """
    splitter = _DocumentSplitter(
        docs_df.sparkSession.sparkContext.broadcast(tokenizer),
        capacity,
        end_id,
        id_type,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(docs_df.select("text", "doc_id"), splitter, schema)


def assign_pieces_to_sequences(
    pieces_df: DataFrame,
    capacity: int = 2048,
    small_share: float = 1 / 3,
    n_groups: int = 256,
) -> DataFrame:
    """Add each piece's `sequence_id` and contiguous `offset` in that sequence, overwriting any such columns.

    The packing plan depends only on `length`. Pieces of equal length are assigned to slots by a hash of `doc_id`
    and `piece`, so the result does not depend on partitioning.
    """
    spark = pieces_df.sparkSession
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"))
    histogram = dict(pieces_df.groupBy("length").count().collect())
    patterns = plan_packing(histogram, capacity, small_share, n_groups)
    totals_df = create_small_df(spark, histogram.items(), "length long, total long")
    slots_df = create_small_df(spark, _generate_slots(patterns), _SLOTS_SCHEMA)

    hashed_df = pieces_df.select(
        "length",
        F.struct("*").alias("row"),
        F.xxhash64("doc_id", "piece").alias("draw"),
    )
    bucket_expr = f"pmod(draw, least(ceil(total / {_BUCKET_ROWS}), {_MAX_BUCKETS}))"
    hashed_df = hashed_df.join(F.broadcast(totals_df), "length").withColumn(
        "bucket", F.expr(bucket_expr)
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    buckets_df = (
        hashed_df.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("draw", F.xxhash64("row"))
    )
    numbered_df = hashed_df.withColumn("within", bucket_row_number).join(
        buckets_df, ["length", "bucket"]
    )
    numbered_df = numbered_df.selectExpr(
        "row", "length", "earlier + within - 1 AS number"
    )
    return (
        numbered_df.join(F.broadcast(slots_df), "length")
        .where("number BETWEEN first AND last")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) div per_sequence AS sequence_id",
            "first_offset + (number - first) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, collecting `doc_ids`, `pieces` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.piece AS pieces",
            "parts.offset AS offsets",
        )
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOTS_SCHEMA` rows that map ranges of per-length piece numbers to the slots of each pattern."""
    n_assigned: Counter[int] = Counter()
    sequence_id = 0
    for length_counts, n_sequences in patterns:
        offset = 0
        for length, n in length_counts:
            yield length, n_assigned[length], n_assigned[
                length
            ] + n * n_sequences - 1, n, sequence_id, offset
            n_assigned[length] += n * n_sequences
            offset += n * length
        sequence_id += n_sequences


class _DocumentSplitter:
    """Tokenizes and splits batches of documents, reusing one tokenizer and its word cache per task."""

    def __init__(self, broadcast_tokenizer, capacity: int, end_id: int, id_type: str):
        self._definition = broadcast_tokenizer
        self._capacity = capacity
        self._end_id = end_id
        self._id_type = id_type
        self._tokenize = None

    def __call__(self, batch: pa.RecordBatch) -> list[pa.Array | np.ndarray]:
        self._tokenize = self._tokenize or TokenEncoder(self._definition.value)
        tokens = self._tokenize(batch["text"])
        doc_lengths = ragged.list_lengths(tokens) + 1
        terminated_ids = np.insert(
            ragged.flat(tokens).astype(self._id_type),
            np.cumsum(doc_lengths - 1),
            self._end_id,
        )
        n_pieces = (doc_lengths - 1) // self._capacity + 1
        rows = ragged.lengths_to_row_indices(n_pieces)
        piece_indices = ragged.ranges(np.zeros_like(n_pieces), n_pieces)
        starts = piece_indices * self._capacity
        lengths = np.minimum(doc_lengths[rows] - starts, self._capacity)
        ids = ragged.to_binary_array(terminated_ids, ragged.lengths_to_offsets(lengths))
        return [batch["doc_id"].take(rows), piece_indices, starts, lengths, ids]
