from __future__ import annotations

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_overlapping_texts,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm.suffix_dedup import remove_repeated_bytes


def assert_matches_brute_force(
    spark, texts: list[str | None], min_bytes: int, **options
) -> None:
    rows = remove_repeated_bytes(
        make_documents_df(spark, enumerate(texts)), min_bytes, **options
    ).collect()
    all_flags = brute_force.repeated_byte_flags(texts, min_bytes)
    for row, text, flags in zip(sorted(rows), texts, all_flags, strict=True):
        assert list(map(tuple, row.removed_spans)) == brute_force.flags_to_spans(flags)
        assert (row.n_bytes, row.n_removed) == (len(flags), sum(flags))
        assert row.kept_bytes == bytes(
            b for b, is_removed in zip((text or "").encode(), flags) if not is_removed
        )


def test_handles_shared_passages_periodic_texts_and_duplicate_documents(session):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(0, 30, 30),
        "a" * 100,
        "a" * 350,
        "ab" * 51,
        *[generate_text(0, 24)] * 120,
    ]
    assert_matches_brute_force(session, texts, 100)


def test_handles_small_alphabet_requiring_multiple_rounds(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(30)]
    assert_matches_brute_force(spark, texts, 13, seed_bytes=2)


def test_handles_long_text_and_min_bytes_boundary(spark):
    long_text = generate_text(0, 60_000)
    texts = [
        long_text,
        f"<{long_text[500:599]}>",
        f"<{long_text[500:600]}>",
        f"{long_text[:90_000]}|{long_text[90_001:]}",
    ]
    assert_matches_brute_force(spark, texts, 100)


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text(0, 60)
    other_text = generate_text(1, 60)
    rows = [
        (4, text),
        (4, text),
        (None, text),
        (-1, other_text),
        (9, other_text),
        (9, f"{other_text}!"),
    ]
    result = remove_repeated_bytes(
        with_conflicting_columns(make_documents_df(spark, rows), "n_removed")
    ).collect()
    assert_conflicting_columns_preserved(result)
    actual = sorted(((row.doc_id, row.kept_bytes.decode()) for row in result), key=str)
    assert actual == [
        (-1, other_text),
        (4, text),
        (4, text),
        (9, "!"),
        (9, ""),
        (None, ""),
    ]


@pytest.mark.parametrize("texts", [[], [None, generate_text(0, 99)]])
def test_removes_nothing_without_duplicates(spark, texts):
    assert_matches_brute_force(spark, texts, 100)
