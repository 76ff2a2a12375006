from __future__ import annotations

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from wearline.llm.hash_tables import HashTables
from wearline.llm.neighbours import fit_hash_tables, find_nearest_neighbours
from wearline.session import create_small_df

SCHEMA = "vec_id long, embedding array<double>"


def test_probes_are_ordered_by_boundary_distance():
    tables = replace(HashTables.random(1, 4, 3, seed=0), n_probes=30)
    query = np.array([[0.3, -1.2, 2.0]])
    projections = tables.directions[0] @ query[0] + tables.shifts[0]
    perturbations = np.array(list(product((-1, 0, 1), repeat=4)))
    costs = (
        np.select(
            [perturbations < 0, perturbations > 0],
            [projections % 1, 1 - projections % 1],
        )
        ** 2
    ).sum(axis=1)
    slots = (
        np.floor(projections).astype(np.int64) + perturbations[np.argsort(costs)[:30]]
    )
    expected = (slots * tables.weights[0, :-1]).sum(axis=1) + tables.weights[:, -1]
    assert tables.probes(query)[0, 0].tolist() == expected.tolist()
    assert expected[0] == tables.buckets(query)[0, 0]


def test_recall_and_exact_scores_against_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(4000, 16)) * 1000
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 40 = 0")
    ).toPandas()
    n_hits = 0
    for query_id, hits in result.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        np.testing.assert_allclose(hits.score, distances[hits.vec_id], rtol=1e-12)
        assert (
            hits["rank"].tolist() == list(range(1, 11))
            and hits.score.is_monotonic_increasing
        )
        n_hits += len(set(hits.vec_id) & set(np.argsort(distances)[1:11]))
    assert n_hits >= 0.93 * 1000


@pytest.mark.parametrize(("n_vectors", "most"), [(4000, 0.02), (40_000, 0.005)])
def test_clustered_vectors_yield_few_candidates(spark, n_vectors, most):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_vectors // 40, 64)).repeat(
        40, axis=0
    ) + 0.3 * rng.normal(size=(n_vectors, 64))
    vectors_df = create_small_df(spark, enumerate(vectors), SCHEMA).select(
        "embedding", "vec_id"
    )
    tables = fit_hash_tables(vectors_df, n_vectors, n_queries=40)
    buckets = tables.buckets(vectors)
    queries = vectors[:: n_vectors // 40]
    candidate_mask = np.array(
        [np.isin(buckets, probes).any(axis=1) for probes in tables.probes(queries)]
    )
    true_neighbours = np.array(
        [np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11] for query in queries]
    )
    assert (
        np.take_along_axis(candidate_mask, true_neighbours, axis=1).mean() >= 0.9
        and candidate_mask.mean() < most
    )


def test_finds_neighbours_with_mixed_vector_dimensions(spark):
    records_2d = [(n, [1.0, float(n)]) for n in range(30)]
    records_3d = [(100 + n, [1.0, 0.0, float(n * n)]) for n in range(5)]
    vectors_df = create_small_df(
        spark, [*records_2d, *records_3d, (200, [7.0]), (201, [9.0])], SCHEMA
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 100 = 0"), k=2
    ).drop("rank")
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 1),
        (0, 2, 2),
        (100, 101, 1),
        (100, 102, 4),
        (200, 201, 2),
    ]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(session):
    records = [(n, [1.0, 2.0]) for n in range(60)] + [
        (n, [1.0, 2.0 + n / 100]) for n in range(60, 80)
    ]
    vectors_df = create_small_df(session, records, SCHEMA)
    result = sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id < 60"), k=3
        ).collect()
    )
    assert [(row.query_id, row.vec_id, row.score) for row in result] == [
        (query_id, vec_id, 0)
        for query_id in range(60)
        for vec_id in [n for n in range(4) if n != query_id][:3]
    ]


def test_finds_neighbours_for_outlier_query(spark):
    vectors_df = create_small_df(
        spark, [(n, [1.0, float(n)]) for n in range(50)], SCHEMA
    )
    result = find_nearest_neighbours(
        vectors_df, create_small_df(spark, [(-1, [1.0, 1e6])], SCHEMA), k=2
    )
    assert sorted(map(tuple, result.collect())) == [
        (-1, 1, 49, 1e6 - 49),
        (-1, 2, 48, 1e6 - 48),
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    records = [
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 9.0]),
        (2, [-3e3, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, [*records, *enumerate(invalid_vectors, 10)], SCHEMA),
        "score",
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result.collect())) == [(0, 1, 1, 3.0), (0, 2, 2, 3001.0)]


@pytest.mark.parametrize("records", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, records):
    vectors_df = create_small_df(spark, records, SCHEMA)
    result = find_nearest_neighbours(vectors_df, vectors_df)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result.collect() == []
