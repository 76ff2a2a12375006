from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm import jobs, packing, packing_plan
from wearline.llm.packing_plan import (
    pack_best_fit_decreasing,
    build_linear_groups,
    plan_packing,
)
from wearline.llm.token_ids import TokenEncoder, get_tokenizer_path
from wearline.sources.tables import table_path

FRAGMENTS = [
    "it",
    "'s",
    "'T",
    " ",
    "\n",
    ".",
    ",",
    "9",
    "É",
    "Σ",
    "́",
    "̸",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def count_sequences(patterns) -> int:
    return sum(pattern.count for pattern in patterns)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[TokenEncoder, Tokenizer]:
    tokenizer_json = get_tokenizer_path(request.param).read_text("utf-8")
    encoder = TokenEncoder(tokenizer_json)
    assert encoder.is_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizers, texts):
    encoder, reference = tokenizers
    assert encoder(pa.array(texts)).to_pylist() == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9)),
    st.sampled_from([0.1, 1 / 3]),
    st.integers(1, 20),
)
def test_plan_matches_length_histogram_exactly(histogram, small_share, n_groups):
    planned_counts = Counter()
    for pattern in plan_packing(histogram, 60, small_share, n_groups):
        assert 0 < pattern.used <= 60 and pattern.count > 0
        for length, n in pattern.contents:
            planned_counts[length] += n * pattern.count
    assert planned_counts == histogram


def test_uppercase_with_combining_marks_matches_reference_tokenizer(tokenizers):
    (encoder, reference), texts = tokenizers, [
        f"{chr(c)}{chr(mark)}alil" for c in range(65, 91) for mark in range(768, 820)
    ]
    assert encoder(pa.array(texts)).to_pylist() == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_small_plans_are_within_one_sequence_of_brute_force_optimum():
    def count_next_fit_sequences(lengths: tuple[int, ...]) -> int:
        n_sequences, remaining = 0, 0
        for length in lengths:
            n_sequences, remaining = (
                (n_sequences, remaining - length)
                if length <= remaining
                else (n_sequences + 1, 60 - length)
            )
        return n_sequences

    cases = np.random.default_rng(0).integers(8, 45, (60, 7)).tolist()
    excess = [
        count_sequences(plan_packing(Counter(x), 60))
        - min(map(count_next_fit_sequences, permutations(x)))
        for x in cases
    ]
    assert set(excess) <= {0, 1} and sum(excess) <= 3


def test_configuration_lp_converges_within_optimality_gap():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.choice(np.arange(200, 900), 120, False))[::-1]
    demands = rng.integers(10**6, 10**7, 120)
    basis, pattern_counts = packing_plan._solve_configuration_lp(sizes, demands, 2048)
    dual_prices = np.linalg.solve(basis, np.ones(len(sizes)))
    lower_bound = (
        dual_prices
        @ demands
        / (
            packing_plan._solve_pricing_knapsack(sizes, dual_prices, 2048) @ dual_prices
        ).max()
    )
    assert (pattern_counts @ basis <= demands).all() and (
        demands - pattern_counts @ basis
    ).sum() < 10 * len(sizes)
    assert pattern_counts.sum() <= 1.0001 * lower_bound


def test_linear_groups_have_equal_cardinality():
    groups = build_linear_groups(dict.fromkeys(range(50, 62), 5), 4)
    assert list(map(list, groups)) == [
        [61, 60, 59],
        [58, 57, 56],
        [55, 54, 53],
        [52, 51, 50],
    ]


def test_configuration_lp_beats_best_fit_decreasing_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(pack_best_fit_decreasing([], histogram, 100)) == 1100
    assert count_sequences(plan_packing(histogram, 100, small_share=0.2)) == 900


def test_packs_realistic_corpus_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    assert (
        count_sequences(plan_packing(Counter(lengths.tolist()), 2048))
        < 1.002 * lengths.sum() / 2048
    )


def test_sequences_contain_every_document_exactly_once(spark, word_tokenizer):
    reference = Tokenizer.from_str(word_tokenizer)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n % 30) for n in range(200)),
    ]
    rows = [*enumerate([*texts, *["same"] * 700]), (None, "no id"), (3, "one")]
    pieces_df = packing.tokenize_and_split(
        with_conflicting_columns(make_documents_df(spark, rows), "offset"),
        word_tokenizer,
        64,
    )
    assigned_df = packing.assign_pieces_to_sequences(pieces_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(assigned_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in assigned_df.collect()
    )
    encoded_docs = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (n, s // 64, s, *ids[s : s + 64])
        for n, ids in encoded_docs
        for s in range(0, len(ids), 64)
    )
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 64 and sum(sizes) == sum(len(ids) for _, ids in encoded_docs)
    assert len(sizes) <= math.ceil(sum(sizes) / 64) + 1


def test_job_checksums_match_reference_and_pieces_are_contiguous(
    spark, tiny_dir, word_tokenizer
):
    reference = Tokenizer.from_str(word_tokenizer)
    docs = pd.read_parquet(table_path(tiny_dir, "documents"))
    expected = []
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, n, 2048 * n, len(piece), zlib.crc32(piece.tobytes()))
            for n, piece in pieces
        ]
    rows = (
        jobs.packed_pieces(spark, tiny_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert sorted(
        map(tuple, rows[["doc_id", "piece", "start", "length", "ids_crc32"]].values)
    ) == sorted(expected)
    end_offsets = rows.groupby("sequence_id").length.cumsum()
    assert (
        rows.offset + rows.length == end_offsets
    ).all() and end_offsets.max() <= 2048


def test_empty_input_returns_no_pieces(spark, word_tokenizer):
    assert (
        packing.assign_pieces_to_sequences(
            packing.tokenize_and_split(make_documents_df(spark, []), word_tokenizer)
        ).collect()
        == []
    )
