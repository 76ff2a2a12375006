from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm import simhash
from wearline.llm.components import component_roots
from wearline.session import create_small_df


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1000), (2, 3), (3, 3), (4, 1000)]
)
def test_finds_all_pairs_within_hamming_distance(spark, max_distance, max_bucket):
    rng = random.Random(0)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    perturbed = (
        c ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for c in centers
        for n in range(50)
    )
    fingerprints = sorted({value - 2**63 for value in perturbed})
    pairs_df = simhash.find_similar_pairs(
        create_small_df(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
        max_bucket,
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path_nodes),
        *((500, leaf) for leaf in range(100, 140)),
        (7, 7),
        (101, 500),
    ]
    roots = dict(
        component_roots(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )


def test_near_duplicate_groups_match_brute_force(session):
    original = generate_text(0, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        generate_text(1, 600),
        generate_text(2, 40_000),
    ]
    texts += [f"{original} {generate_text(n, n)}" for n in range(1, 14)]
    rows = simhash.find_near_duplicate_groups(
        with_conflicting_columns(
            make_documents_df(session, enumerate(texts)), "fingerprint"
        )
    ).collect()
    fingerprints = list(map(brute_force.fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = brute_force.find_connected_components(
        list(range(len(texts))), edges
    )
    assert sorted((n, value % 2**64, group) for n, value, group in rows) == [
        (n, fingerprints[n], component_ids[n]) for n in component_ids
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (3, None),
        (2, ""),
        (8, d),
    ]
    deduplicated_rows = simhash.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert sorted((row.text, row.doc_id) for row in deduplicated_rows) == sorted(
        [(a, 5), (b, 5), (c, None), ("", 2), (d, 8)]
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
