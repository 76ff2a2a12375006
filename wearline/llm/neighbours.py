"""Approximate nearest neighbour search using multi-probe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

Each hash table buckets a vector by quantizing several Gaussian projections into slots. A query probes its own
bucket and then perturbed buckets, starting with those across the nearest slot boundaries. Buckets are partitioned
across Spark tasks, and the candidates from all tables are merged and reranked by exact Euclidean distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm import ragged
from wearline.llm.dataflow import ddl_to_arrow_schema, map_slices, to_batch
from wearline.llm.hash_tables import HashTables, tune_hash_tables
from wearline.operators.groups import join_groups, materialize_with_stats, top_per_group
from wearline.session import HOT_KEY_ROWS, materialize, create_small_df

_HITS_SCHEMA = "query_id long, vec_id long, score double"
# Slot width calibration starts slightly below the predicted width and uses increasing step sizes.
_FIRST_WIDTH = 0.92
_WIDTH_GROWTH = 1.015
_GROWTH_POWER = 1.1
# Number of standard errors by which recall on the sample must exceed the requested recall.
_CONFIDENCE_Z_SCORE = 3.5
_QUERY_BATCH_SIZE = 64
# Vectors are wide rows, so the per-task row limit is the hot-key limit divided by this factor.
_VECTOR_WEIGHT = 10


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the distinct `embedding, vec_id` rows that have a non-null id and a finite, non-zero vector."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.select("embedding", F.col("vec_id").cast("long")).distinct()


def fit_hash_tables(
    vectors_df: DataFrame,
    n_vectors: int,
    n_queries: int,
    k: int = 10,
    recall: float = 0.9,
    sample_size: int = 100,
    max_tables: int = 8,
    max_probes: int = 1024,
    seed: int = 0,
) -> HashTables:
    """Tune the tables, hashes, width and probes to reach `recall` on `n_queries` queries with the fewest candidates.

    `vectors_df` must contain valid vectors of a single dimension. Exact neighbours for up to `sample_size` of them
    are computed in one full scan. Their distances determine the initial parameters, and the slot width is then
    increased until the generated tables reach the recall on that sample, with a margin for sampling error. Each
    table shuffles the vectors once, so `max_tables` bounds the index size.
    """
    sample = (
        vectors_df.orderBy(F.xxhash64("vec_id", F.lit(seed)))
        .limit(sample_size)
        .toArrow()
    )
    queries = _to_matrix(sample["embedding"])
    candidates_df = map_slices(
        vectors_df,
        partial(_find_top_k_in_batch, sample=sample, k=k),
        f"{_HITS_SCHEMA}, embedding array<double>",
    )
    ground_truth = top_per_group(
        candidates_df, ["query_id"], ["score", "vec_id"], k
    ).toArrow()
    with np.errstate(over="ignore"):
        pair_dists = np.concatenate(
            [
                np.linalg.norm(queries[:i] - query, axis=1)
                for i, query in enumerate(queries)
            ]
        )
    near_dists, far_dists = (
        d[(d > 0) & np.isfinite(d)]
        for d in (ground_truth["score"].to_numpy(), pair_dists)
    )
    if not len(near_dists):
        return HashTables.random(1, 1, queries.shape[1], seed)

    def meets_target_recall(tables: HashTables) -> bool:
        neighbour_buckets = tables.buckets(_to_matrix(ground_truth["embedding"]))
        hits = (
            tables.probes(queries)[ground_truth["query_id"].to_numpy()]
            == neighbour_buckets[..., None]
        )
        return hits.any(axis=(1, 2)).mean() >= target_recall

    target_recall = _wilson_upper_bound(
        recall, 1 / len(ground_truth) + 1 / (k * n_queries)
    )
    tables = tune_hash_tables(
        near_dists,
        far_dists,
        n_vectors,
        queries.shape[1],
        target_recall,
        max_tables,
        max_probes,
        seed,
    )
    tables, growth = replace(tables, width=tables.width * _FIRST_WIDTH), _WIDTH_GROWTH
    while not meets_target_recall(tables):
        tables, growth = (
            replace(tables, width=tables.width * growth),
            growth**_GROWTH_POWER,
        )
    return tables


def find_nearest_neighbours(
    df: DataFrame, queries_df: DataFrame, k: int = 10, recall: float = 0.9, **fit_kwargs
) -> DataFrame:
    """Return the approximate `k` nearest neighbours in `df` of each query, as `query_id, rank, vec_id, score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id. `score` is the exact
    distance, with ties broken by the smaller id. Duplicate ids count once, at their minimum distance. Invalid rows
    are ignored, and empty input returns no rows. Vectors of different dimensions are not comparable, so each
    dimension gets its own index, tuned to find at least the fraction `recall` of its queries' true neighbours.
    `fit_kwargs` are passed to `fit_hash_tables`.
    """
    # Only the first k + 1 copies of an identical vector can ever be returned, so drop the rest.
    vectors_df = materialize(
        top_per_group(filter_valid_vectors(df), ["embedding"], ["vec_id"], k + 1).drop(
            "place"
        )
    )
    queries_df, dim_col = materialize(filter_valid_vectors(queries_df)), F.size(
        "embedding"
    )
    vector_counts_df = vectors_df.groupBy(dim_col.alias("length")).agg(
        F.count("*"), F.count_distinct("vec_id")
    )
    hit_dfs = [create_small_df(df.sparkSession, [], _HITS_SCHEMA)]
    query_counts_df = queries_df.groupBy(dim_col.alias("length")).count()
    for n_dimensions, n_vectors, n_ids, n_queries in vector_counts_df.join(
        query_counts_df, "length"
    ).collect():
        dim_vectors_df, dim_queries_df = (
            side.where(dim_col == n_dimensions) for side in (vectors_df, queries_df)
        )
        if n_ids > k:
            tables = fit_hash_tables(
                dim_vectors_df, n_vectors, n_queries, k, recall, **fit_kwargs
            )
        else:
            tables = replace(
                HashTables.random(1, 1, n_dimensions, seed=0), width=math.inf
            )
        hit_dfs += _search_with_widening_slots(
            dim_vectors_df, n_vectors, dim_queries_df, tables, k
        )
    return _rank_hits(reduce(DataFrame.union, hit_dfs), k)


def _wilson_upper_bound(recall: float, inverse_size: float) -> float:
    """Return the Wilson score upper bound: a true rate at which samples of this size rarely fall to `recall`."""
    z2_over_n = _CONFIDENCE_Z_SCORE**2 * inverse_size
    return min(
        1.0,
        (
            recall
            + z2_over_n / 2
            + math.sqrt(z2_over_n * recall * (1 - recall) + z2_over_n**2 / 4)
        )
        / (1 + z2_over_n),
    )


def _search_with_widening_slots(
    vectors_df: DataFrame,
    n_vectors: int,
    queries_df: DataFrame,
    tables: HashTables,
    k: int,
) -> Iterator[DataFrame]:
    """Yield each round's hits, retrying with wider slots for queries in sparse regions that find fewer than `k`."""
    growth = 2.0
    while True:
        hits_df = materialize(
            _rank_hits(
                _find_candidates(vectors_df, n_vectors, queries_df, tables, k), k
            )
        )
        yield hits_df.drop("rank")
        completed_df = hits_df.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id"
        )
        pending = materialize_with_stats(
            queries_df.join(completed_df, "vec_id", "left_anti").select(
                queries_df.columns
            )
        )
        if not pending["n_rows"] or math.isinf(tables.width):
            return
        queries_df = pending.rows
        tables = replace(tables, width=tables.width * growth)
        growth = growth * growth


def _rank_hits(hits_df: DataFrame, k: int) -> DataFrame:
    deduped_df = hits_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked_df = top_per_group(deduped_df, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _find_candidates(
    vectors_df: DataFrame,
    n_vectors: int,
    queries_df: DataFrame,
    tables: HashTables,
    k: int,
) -> DataFrame:
    """Partition buckets and probes into cells, and return each query's top `k` from every cell it probes.

    To handle skew, a cell with too many vectors or queries is split into blocks on both sides.
    """
    block_rows = math.ceil(HOT_KEY_ROWS.of(vectors_df.sparkSession) / _VECTOR_WEIGHT)
    n_cells = math.ceil(2 * n_vectors * len(tables.directions) / block_rows)

    def assign_cells(df: DataFrame, are_queries: bool) -> DataFrame:
        schema = f"{df.schema.toDDL()}, cell long, buckets array<long>"
        assign_fn = partial(
            _assign_to_cells,
            tables=tables,
            are_queries=are_queries,
            n_cells=n_cells,
            schema=ddl_to_arrow_schema(schema),
        )
        return df.mapInArrow(assign_fn, schema)

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).alias(output_col)
        )

    entries_df = assign_cells(vectors_df, False)
    probes_df = assign_cells(queries_df, True)
    block_counts_df = materialize(
        count_blocks(entries_df, "entry_block").join(
            count_blocks(probes_df, "visit_block"), "cell"
        )
    )

    def group_by_block(df: DataFrame, salt_col: str, replica_col: str):
        salted_df = join_groups(df, block_counts_df, ["cell"]).withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), salt_col)
        )
        replicated_df = salted_df.withColumn(
            replica_col, F.expr(f"explode(sequence(0L, {replica_col} - 1))")
        )
        return replicated_df.groupBy("cell", "entry_block", "visit_block")

    cogrouped = group_by_block(entries_df, "entry_block", "visit_block").cogroup(
        group_by_block(probes_df, "visit_block", "entry_block")
    )
    arrow_schema = ddl_to_arrow_schema(_HITS_SCHEMA)
    return cogrouped.applyInArrow(
        lambda entries, queries: _rerank(entries, queries, k, arrow_schema),
        _HITS_SCHEMA,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return ragged.flat(vectors).astype(np.float64).reshape(len(vectors), -1)


def _assign_to_cells(
    batches: Iterable[pa.RecordBatch],
    tables: HashTables,
    are_queries: bool,
    n_cells: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (vector, cell), listing the buckets in that cell that the vector hashes to or probes."""
    for input_batch in batches:
        batch_size = _QUERY_BATCH_SIZE if are_queries else max(len(input_batch), 1)
        for batch in (
            input_batch.slice(start, batch_size)
            for start in range(0, len(input_batch), batch_size)
        ):
            vectors = _to_matrix(batch["embedding"])
            buckets = (
                tables.probes(vectors) if are_queries else tables.buckets(vectors)
            ).reshape(len(batch), -1)
            row_cell_keys = (
                np.arange(len(batch))[:, None] * n_cells + (buckets >> 16) % n_cells
            ).ravel()
            order = np.argsort(row_cell_keys, kind="stable")
            row_cell_keys, counts = np.unique(row_cell_keys, return_counts=True)
            bucket_lists = ragged.to_list_array(
                buckets.ravel()[order], ragged.lengths_to_offsets(counts)
            )
            yield to_batch(
                [
                    *batch.take(row_cell_keys // n_cells).columns,
                    row_cell_keys % n_cells,
                    bucket_lists,
                ],
                schema,
            )


def _find_top_k(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of the `k` nearest vectors, deduplicated by id."""
    with np.errstate(over="ignore"):
        distances = np.sqrt(np.square(vectors - query).sum(axis=1))
    n_nearest = k
    while True:
        threshold = (
            np.partition(distances, n_nearest)[n_nearest]
            if n_nearest < len(ids)
            else np.inf
        )
        rows = np.flatnonzero(distances <= threshold)
        rows = rows[np.lexsort([ids[rows], distances[rows]])]
        top_k_idx = np.sort(np.unique(ids[rows], return_index=True)[1])[:k]
        if len(top_k_idx) == k or len(rows) == len(ids):
            return rows[top_k_idx], distances[rows[top_k_idx]]
        n_nearest *= 2


def _find_top_k_in_batch(
    batch: pa.RecordBatch, sample: pa.Table, k: int
) -> list[pa.Array | np.ndarray]:
    vectors = _to_matrix(batch["embedding"])
    ids = batch["vec_id"].to_numpy()
    results = []
    for query, query_id in zip(
        _to_matrix(sample["embedding"]), sample["vec_id"].to_numpy(), strict=True
    ):
        rows, distances = _find_top_k(query, vectors, ids, k + 1)
        results.append((rows[ids[rows] != query_id], distances[ids[rows] != query_id]))
    rows, distances = map(np.concatenate, zip(*results, strict=True))
    query_indices = ragged.lengths_to_row_indices(
        [len(hit_rows) for hit_rows, _ in results]
    )
    return [query_indices, ids[rows], distances, batch["embedding"].take(rows)]


def _rerank(
    entries: pa.Table, queries: pa.Table, k: int, schema: pa.Schema
) -> pa.Table:
    if not len(entries) or not len(queries):
        return schema.empty_table()
    vectors = _to_matrix(entries["embedding"])
    ids = entries["vec_id"].to_numpy()
    buckets = ragged.flat(entries["buckets"])
    order = np.argsort(buckets)
    buckets, entry_rows = (
        buckets[order],
        ragged.lengths_to_row_indices(ragged.list_lengths(entries["buckets"]))[order],
    )
    query_ids = queries["vec_id"].to_numpy()
    results = []
    for query_id, query, probes in zip(
        query_ids, _to_matrix(queries["embedding"]), queries["buckets"], strict=True
    ):
        starts, ends = (
            np.searchsorted(buckets, probes.values.to_numpy(), side)
            for side in ("left", "right")
        )
        candidates = np.sort(entry_rows[ragged.ranges(starts, ends - starts)])
        candidates = candidates[
            (np.diff(candidates, prepend=-1) > 0) & (ids[candidates] != query_id)
        ]
        rows, distances = _find_top_k(query, vectors[candidates], ids[candidates], k)
        results.append((ids[candidates[rows]], distances))
    vec_ids, distances = map(np.concatenate, zip(*results, strict=True))
    hit_query_ids = np.repeat(query_ids, [len(hit_ids) for hit_ids, _ in results])
    return pa.Table.from_batches(
        [to_batch([hit_query_ids, vec_ids, distances], schema)]
    )
