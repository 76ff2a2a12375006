"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment
differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard.
An equi-join on these signatures finds all candidate pairs, which are verified by their full Hamming
distance. Only distinct fingerprints are joined, so exact duplicates add no join cost.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm import ragged
from wearline.llm.components import component_roots
from wearline.llm.dataflow import (
    DOC_KEY_COLUMNS,
    add_columns,
    document_key,
    with_document_key,
)
from wearline.operators.groups import join_groups, materialize_with_stats, top_per_group
from wearline.session import materialize

BITS = 64
SEED = 42
MAX_BUCKET_SIZE = 64
_HASHES_PER_BATCH = 1 << 15


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace the `fingerprint` column with the 64-bit SimHash of `text`.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased shingles.
    Text with fewer than `shingle_words` words is a single shingle. Null text or text with no words hashes to zero.
    """
    kernel = partial(_compute_batch_fingerprints, shingle_words=shingle_words)
    return add_columns(docs, {"text": F.col("text")}, kernel, "fingerprint long")


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs `low < high` of the distinct `fingerprint` values within Hamming distance `max_distance`.

    Buckets with more than `max_bucket_size` fingerprints are excluded from the self-join. Their
    fingerprints are joined on neighborhood signatures instead, whose bucket sizes are bounded.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6")
    signatures = _segment_signatures(fingerprints, max_distance)
    # One row over the limit is enough to detect an oversized bucket, and Spark applies this limit before the shuffle.
    capped_buckets = top_per_group(
        signatures, ["signature"], ["fingerprint"], max_bucket_size + 1
    )
    bucket_size = F.count("*").over(Window.partitionBy("signature"))
    collisions = materialize_with_stats(
        capped_buckets.withColumn("size", bucket_size).where("size > 1"),
        largest="max(size)",
    )
    pairs = _join_and_verify_pairs(
        collisions.rows.where(F.col("size") <= max_bucket_size), max_distance
    )
    if collisions["largest"] > max_bucket_size:
        skewed_signatures = collisions.rows.where(
            F.col("place") > max_bucket_size
        ).select("signature")
        skewed_fingerprints = (
            join_groups(signatures, skewed_signatures, ["signature"], "left_semi")
            .select("fingerprint")
            .distinct()
        )
        pairs = pairs.union(
            _join_and_verify_pairs(
                _neighborhood_signatures(skewed_fingerprints, max_distance),
                max_distance,
            )
        )
    return pairs.distinct()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Matches are transitive, and texts with no words are matched like any other. Duplicate rows are all returned.
    Rows with a null id can connect a component but never supply its id, so a component of only such rows has a
    null id. Empty input returns no rows. Each text is loaded in full on one worker, regardless of length.
    """
    members = _assign_representatives(
        docs, shingle_words, max_distance, max_bucket_size
    )
    return members.selectExpr("doc_id", "fingerprint", "keeper.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing one with the smallest `doc_id`.

    Empty input returns no rows. Each text is loaded in full on one worker, regardless of length.
    """
    members = _assign_representatives(
        docs, shingle_words, max_distance, max_bucket_size
    )
    is_representative = F.expr(
        "bool_or(doc_key = keeper.doc_key AND version = keeper.version) AS keeps"
    )
    key_stats = members.groupBy(DOC_KEY_COLUMNS).agg(
        is_representative, F.count("*").alias("n")
    )
    duplicate_keys = materialize_with_stats(
        key_stats.where("n > 1 OR NOT keeps"), n_repeated="count_if(keeps)"
    )
    retained_docs = join_groups(
        with_document_key(docs),
        duplicate_keys.rows.select(DOC_KEY_COLUMNS),
        DOC_KEY_COLUMNS,
        "left_anti",
    ).select("row.*")
    if not duplicate_keys["n_repeated"]:
        return retained_docs
    representative_copies = join_groups(
        with_document_key(docs),
        duplicate_keys.rows.where("keeps").select(DOC_KEY_COLUMNS),
        DOC_KEY_COLUMNS,
        "left_semi",
    )
    return retained_docs.union(
        top_per_group(
            representative_copies, DOC_KEY_COLUMNS, DOC_KEY_COLUMNS, 1
        ).select("row.*")
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus the id and key of its group's first row as `keeper`.

    A row with no duplicates is its own representative, so only shared or matched fingerprints are joined back.
    """
    texts = docs.select("doc_id", *document_key(), "text")
    doc_ref = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    doc_fingerprints = materialize(add_fingerprints(texts, shingle_words).drop("text"))
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(doc_ref).alias("first"), F.count("*").alias("n")
        )
    )
    roots = component_roots(find_similar_pairs(nodes, max_distance, max_bucket_size))
    connected_nodes = roots.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    duplicate_nodes = nodes.join(connected_nodes, "fingerprint", "left").where(
        "n > 1 OR root IS NOT NULL"
    )
    components = materialize(
        duplicate_nodes.selectExpr(
            "fingerprint", "first", "coalesce(root, fingerprint) AS root"
        )
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("keeper"))
    representative_lookup = join_groups(components, representatives, ["root"]).select(
        "fingerprint", "keeper"
    )
    return join_groups(
        doc_fingerprints, representative_lookup, ["fingerprint"], "left"
    ).withColumn("keeper", F.coalesce("keeper", doc_ref))


def _to_signed_int64(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _segment_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate one `signature` per bit by hashing the bit's index with the remaining bits of its segment."""
    n_segments = max_distance // 2 + 1
    bounds = [BITS * segment // n_segments for segment in range(n_segments + 1)]
    masks = [
        (1 << end) - (1 << start) - (1 << bit)
        for start, end in pairwise(bounds)
        for bit in range(start, end)
    ]
    variants = fingerprints.selectExpr(
        "fingerprint", f"posexplode({_mask_array_sql(masks)}) AS (wildcard, mask)"
    )
    return variants.selectExpr(
        "fingerprint", "xxhash64(wildcard, fingerprint & mask) AS signature"
    )


def _neighborhood_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit every value within `ceil(max_distance / 2)` bits as a `signature`, so similar pairs share at least one."""
    radii = range((max_distance + 1) // 2 + 1)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in radii
        for bits in combinations(range(BITS), radius)
    ]
    variants = fingerprints.selectExpr(
        "fingerprint", f"explode({_mask_array_sql(flip_masks)}) AS flip"
    )
    return variants.selectExpr("fingerprint", "fingerprint ^ flip AS signature")


def _mask_array_sql(masks: list[int]) -> str:
    return "array(" + ", ".join(f"{_to_signed_int64(mask)}L" for mask in masks) + ")"


def _join_and_verify_pairs(signatures: DataFrame, max_distance: int) -> DataFrame:
    low, high = (
        signatures.selectExpr("signature", f"fingerprint AS {side}")
        for side in ("low", "high")
    )
    match_condition = f"low < high AND bit_count(low ^ high) <= {max_distance}"
    return low.join(high, "signature").where(match_condition).select("low", "high")


def _compute_batch_fingerprints(
    batch: pa.RecordBatch, shingle_words: int
) -> list[list[int]]:
    return [
        [
            _compute_fingerprint(text, shingle_words)
            for text in ragged.as_binary(batch["text"]).to_pylist()
        ]
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )
