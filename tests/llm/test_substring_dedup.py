from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_overlapping_texts,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm import ragged, substring_dedup
from wearline.llm.fm_index import FmIndex
from wearline.llm.passages import WindowConfig
from wearline.llm.substring_dedup import remove_repeated_passages


def assert_matches_brute_force(spark, texts: list[str | None], min_words: int) -> None:
    rows = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)), min_words
    ).collect()
    for row, text, flags in zip(
        sorted(rows),
        texts,
        brute_force.repeated_word_flags(texts, min_words),
        strict=True,
    ):
        assert list(map(tuple, row.removed_spans)) == brute_force.flags_to_spans(flags)
        assert (row.n_words, row.n_removed) == (len(flags), sum(flags))
        expected_words = [
            word
            for word, is_removed in zip(brute_force.words_of(text), flags)
            if not is_removed
        ]
        assert brute_force.words_of(row.kept_text) == expected_words
        assert any(flags) or row.kept_text == (text or "")


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=6))
def test_matching_statistics_against_earlier_documents(texts):
    data, offsets = ragged.to_byte_buffer(pa.array(texts))
    symbols = data - ord("a")
    doc_indices = np.arange(len(texts))
    match_lengths = FmIndex(symbols, offsets, doc_indices).matching_statistics(
        symbols, offsets[:-1], offsets[1:], doc_indices
    )
    assert match_lengths.tolist() == [
        max(
            n
            for n in range(end + 1)
            if n == 0 or any(text[end - n : end] in t for t in texts[:doc_index])
        )
        for doc_index, text in enumerate(texts)
        for end in range(1, len(text) + 1)
    ]


def test_index_is_smaller_than_fixed_width_encoding():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.5, 100_000), return_inverse=True
    )[1]
    index = FmIndex(symbols, np.array([0, len(symbols)]), np.array([0]))
    assert 8 * index.transform_bytes < len(symbols) * int(symbols.max()).bit_length()


@pytest.mark.parametrize("length", [1, 2, 9, 100])
def test_identical_windows_share_anchor_across_passages(length):
    texts = [*generate_overlapping_texts(1, 60, 40), "", "z" * 130]
    text = ragged.Bytes(pa.array(texts))
    anchor_by_window, n_windows = {}, 0
    for start, end, anchor in zip(
        *WindowConfig(ragged.Bytes, length).passages(text), strict=True
    ):
        windows = [
            text.data[n : n + length].tobytes() for n in range(start, end - length + 1)
        ]
        assert len(set(windows)) == len(windows)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        n_windows += len(windows)
    assert n_windows == sum(max(len(text.encode()) - length + 1, 0) for text in texts)


def test_removes_shared_passages_and_duplicate_documents(session):
    self_repeating_text = f"{generate_text(7, 20)} and {generate_text(7, 20)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(0, 40, 30),
        self_repeating_text,
        "a " * 13,
        "a\n" * 150,
        *[generate_text(0, 15)] * 120,
    ]
    assert_matches_brute_force(session, texts, 13)


def test_skewed_anchors_are_deduplicated_with_fm_index(crowded, monkeypatch):
    boilerplate_texts = [
        f"{generate_text(n, 3)} {generate_text(0, 20, 'bb')} {generate_text(-n, 2)}"
        for n in range(250)
    ]
    # These words differ only in their last characters, so all their anchors collide.
    colliding_texts = [
        " ".join(f"identifier{n % 150:03d}{k:02d}" for k in range(14))
        for n in range(170)
    ]
    assert_matches_brute_force(crowded, boilerplate_texts + colliding_texts, 13)

    original_matching_statistics = FmIndex.matching_statistics
    monkeypatch.setattr(substring_dedup, "FmIndex", type("Blind", (FmIndex,), {}))
    substring_dedup.FmIndex.matching_statistics = (
        lambda *args: 0 * original_matching_statistics(*args)
    )
    assert (
        remove_repeated_passages(
            make_documents_df(crowded, enumerate(boilerplate_texts))
        )
        .where("n_removed > 0")
        .isEmpty()
    )


def test_handles_long_text_and_min_words_boundary(spark):
    words = generate_text(0, 150_000).split()
    texts = [
        words,
        ["x", *words[50:62], "x"],
        ["x", *words[50:63], "x"],
        [*words[:70_000], "x", *words[70_001:]],
    ]
    assert_matches_brute_force(
        spark, [*map(" ".join, texts), " ".join(words[:30]).upper()], 13
    )


def test_handles_long_run_of_single_word(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(["word " * 300_000, "word " * 20]))
    )
    assert sorted(map(tuple, result_df.select("n_words", "n_removed").collect())) == [
        (20, 20),
        (300_000, 0),
    ]


def test_handles_duplicate_and_null_ids_and_preserves_whitespace(spark):
    rows = [
        (4, "b c d"),
        (4, "b c d"),
        (4, "b c d e"),
        (None, " a\n\nb  c\td\n z "),
        (7, "z\tb c d\n"),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows), "kept_text"), 3
    ).collect()
    assert_conflicting_columns_preserved(result)
    actual = sorted(((row.doc_id, row.kept_text) for row in result), key=str)
    assert actual == [
        (4, "b c d e"),
        (4, "b c d"),
        (4, "b c d"),
        (7, "z\t"),
        (None, " a\n\nz "),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_removes_nothing_without_duplicates(spark, texts):
    assert_matches_brute_force(spark, texts, 13)
