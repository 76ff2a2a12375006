"""Tests for spelling correction. All misspellings are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from wearline.llm.spelling import (
    group_variants,
    assign_blocks,
    correct_spelling,
    extract_word_occurrences,
)
from wearline.session import create_small_df


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variants(counts: dict[str, int]) -> set[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return {
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    }


def make_words_df(spark, counts: dict[str, int]):
    return create_small_df(spark, counts.items(), "word string, n int").selectExpr(
        "explode(array_repeat(word, n)) AS word"
    )


@pytest.mark.parametrize(
    ("setting", "block_words"), [("spark", 2048), ("spark", 3), ("crowded", 150)]
)
def test_variants_match_all_pairs_comparison(request, setting, block_words):
    rng = random.Random(0)
    words = (
        "".join(rng.choices("abé", [5, 3, 1], k=rng.randint(6, 10)))
        for _ in range(1200)
    )
    counts = {
        word: rng.choices([1, 2, 3, 20, 30, 200, 2000], [5, 40, 20, 10, 5, 3, 1])[0]
        for word in words
    }
    expected = reference_variants(
        {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    )
    variants_df = group_variants(
        make_words_df(request.getfixturevalue(setting), counts), block_words=block_words
    )
    assert Counter(map(tuple, variants_df.collect())) == Counter(expected)
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_handles_ties_chains_and_anagrams(spark):
    counts = {
        "teletype": 2000,
        "teletypo": 200,
        "teletyo": 20,
        "teletzo": 20,
        "teletao": 2,
        "teletpye": 2,
    }
    rows = {
        row.word: row for row in group_variants(make_words_df(spark, counts)).collect()
    }
    assert tuple(rows["teletao"]) == ("teletao", "teletyo", "teletype", 2, 2, 20)
    assert tuple(rows["teletpye"]) == ("teletpye", None, "teletpye", 2, 0, None)


def test_finds_all_pairs_with_large_alphabet(spark):
    counts = {f"日本語のテキ{chr(0x4E00 + n)}": 2 + n for n in range(150)} | {
        "日本語のテキ🙂一": 2
    }
    assert set(
        map(tuple, group_variants(make_words_df(spark, counts)).collect())
    ) == reference_variants(counts)


def test_words_with_common_prefix_are_split_into_bounded_blocks(spark):
    suffixes = map("".join, product("abcdefgh", repeat=4))
    words_df = create_small_df(
        spark, ((f"counter{suffix}", 2) for suffix in suffixes), "word string, n long"
    )
    block_sizes = (
        assign_blocks(words_df, block_words=100)
        .groupBy("size", "low", "high", "frame")
        .count()
        .toPandas()["count"]
    )
    assert block_sizes.max() <= 100 and block_sizes.sum() <= 12 * 8**4


def test_handles_edge_case_rows_long_words_and_empty_input(spark):
    long_word = "ab" * 100_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (
                None,
                f"ÉcolierS, Écoliers7ÉCOLIER {long_word} {long_word}c b{long_word[1:-1]}a",
            )
        ]
        * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "word", "run", "n", "size"
    )
    variants = group_variants(extract_word_occurrences(docs_df)).collect()
    assert {
        row.word[:8] + str(len(row.word)): (row.n, row.n_near) for row in variants
    } == {
        "Écoliers8": (4, 1),
        "Écolier7": (2, 1),
        "abababab200000": (2, 1),
        "abababab200001": (2, 1),
        "bbababab200000": (2, 0),
    }
    assert group_variants(extract_word_occurrences(docs_df.limit(0))).collect() == []


def test_correction_preserves_case_and_surrounding_text(session):
    corrections = {"Teletyo": "Teletype", "TELETYO": "TELETYPE", "Écoliars": "Écoliers"}
    corrections |= dict.fromkeys(["teletypo", "teletypos"], "teletype")
    mixed_text = "🙂 Teletyo,\tTELETYO7 Écoliars\nteletypos! Écoliars"
    texts = [
        *EDGE_CASE_TEXTS,
        "teletype " * 4000 + "Écoliers " * 40,
        "teletypo " * 400,
        mixed_text,
        mixed_text,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(session, [(None, text) for text in texts]),
        "word",
        "root",
        "row",
        "corrections",
    )
    result_df = correct_spelling(docs_df)
    rows = result_df.collect()
    assert result_df.columns == [*docs_df.columns, "respelt_text"] and Counter(
        row.text for row in rows
    ) == Counter(texts)
    for row in rows:
        matches = [
            match
            for match in re.finditer("[A-Za-zÀ-ÿ]+", row.text or "")
            if match[0] in corrections
        ]
        assert list(map(tuple, row.corrections)) == [
            (*match.span(), match[0], corrections[match[0]]) for match in matches
        ]
        expected = row.text and re.sub(
            "[A-Za-zÀ-ÿ]+", lambda match: corrections.get(match[0], match[0]), row.text
        )
        assert row.respelt_text == expected


def test_applies_precomputed_variants_to_new_documents(spark):
    variants_df = create_small_df(
        spark, [("recieved", "received")], "word string, root string"
    )
    docs_df = make_documents_df(spark, [(1, "Recieved, not unrecieved.")])
    assert (
        correct_spelling(docs_df, variants_df).first().respelt_text
        == "Received, not unrecieved."
    )
    assert correct_spelling(docs_df.limit(0), variants_df).collect() == []
