from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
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
from wearline.llm import jobs, quality
from wearline.sources.tables import table_path


def generate_symbol_heavy_text(seed: int) -> str:
    return " ".join(
        word + "*" * (n % 2) for n, word in enumerate(generate_text(seed, 80).split())
    )


def test_quality_metrics_match_brute_force(spark):
    line = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(0, 40, 20),
        f"{line}\n \n{line}\n \n{line} ",
        "a " * 8,
        "a " * 9,
        line,
        line,
    ]
    texts += ["<b>#1 & 2%</b> $|*", generate_text(2, 300_000) * 2]
    rows = (
        quality.measure_quality(
            with_conflicting_columns(
                make_documents_df(spark, enumerate(texts)), "n_words"
            )
        )
        .drop("text")
        .collect()
    )
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        expected = brute_force.quality_measures(texts[row.doc_id])
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == expected
        assert row.n_echoes == sum(
            a == b for a, b in pairwise(brute_force.words_of(texts[row.doc_id]))
        )
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )


def test_thresholds_are_per_group_with_fallback_for_small_groups(session):
    rows = [(n, generate_text(n, 80), "aa", "books") for n in range(120)]
    rows += [
        (200 + n, generate_symbol_heavy_text(n), "aa", "markup") for n in range(30)
    ]
    rows += [(300 + n, generate_symbol_heavy_text(n), None, None) for n in range(30)]
    rows += [
        (400, generate_symbol_heavy_text(99), "aa", "books"),
        (401, generate_symbol_heavy_text(99), "aa", "tiny"),
        (402, None, "aa", "books"),
    ]
    rows += [
        (403, generate_text(5, 80), "aa", "tiny"),
        rows[0],
        (None, generate_text(7, 80), "rare", "books"),
    ]
    filtered_rows = quality.filter_quality(
        with_conflicting_columns(make_documents_df(session, rows), "kept")
    ).collect()
    assert_conflicting_columns_preserved(filtered_rows)
    assert {row.kept for row in filtered_rows} == {"kept"}
    assert sorted((row.doc_id for row in filtered_rows), key=str) == sorted(
        (row[0] for row in rows if row[0] not in (400, 401, 402)), key=str
    )


def test_merged_sketches_approximate_overall_quartiles(spark):
    rules = quality.QualityRules(
        [quality.QualitySignal("size", "n_words", two_sided=True)], reach=0
    )
    word_counts = np.random.default_rng(0).integers(20, 2000, 200).tolist()
    metrics_df = spark.createDataFrame(
        [("aa", "s", n, False) for n in word_counts],
        "lang source n_words base_failed".split(),
    )
    partial_sketches = [
        quality.sketch_signals(metrics_df.where(f"n_words % 2 = {n}"), rules)
        for n in (0, 1)
    ]
    (row,) = quality.fit_thresholds(
        partial_sketches[0].union(partial_sketches[1]), rules
    ).collect()
    exact_quartiles = np.quantile(word_counts, [0.25, 0.75], method="inverted_cdf")
    assert tuple(row.limits["size"]) == pytest.approx(
        exact_quartiles, rel=rules.accuracy
    )


def test_groups_with_same_median_and_different_spreads_get_different_thresholds(spark):
    step_by_source = {"narrow": 1, "wide": 10}
    rows = [
        ("aa", source, 1000, 500 + step * n, False)
        for source, step in step_by_source.items()
        for n in range(-20, 21)
    ]
    rows += [("aa", source, 1000, 650, False) for source in step_by_source]
    metrics_df = spark.createDataFrame(
        rows, "lang source n_words n_symbols base_failed".split()
    )
    verdicts_df = quality.apply_quality_rules(
        metrics_df, quality.QualityRules(quality.QUALITY_SIGNALS[1:2])
    )
    assert [
        (row.source, row.n_symbols) for row in verdicts_df.where("NOT kept").collect()
    ] == [("narrow", 650)]


def test_verdicts_match_exact_quantiles_within_sketch_accuracy(spark, small_dir):
    rules, docs = quality.QualityRules(), pd.read_parquet(
        table_path(small_dir, "documents")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    docs[metric_columns] = list(map(brute_force.quality_measures, docs.text))
    docs["n_echoes"] = [
        sum(a == b for a, b in pairwise(brute_force.words_of(text)))
        for text in docs.text
    ]
    docs = docs.query(
        "n_words >= 20 and 100 * n_repeat_words <= 30 * n_words"
    ).set_index("doc_id")
    must_pass, must_fail = (pd.Series(flag, docs.index) for flag in (True, False))
    for (lang, _), group in docs.groupby(["lang", "source"]):
        baseline_docs = next(
            rows
            for rows in (group, docs[docs.lang == lang], docs)
            if len(rows) >= rules.min_documents
        )
        for signal in rules.signals:
            baseline_values = baseline_docs.eval(f"{signal.expression} + {signal.step}")
            lower, upper = np.quantile(
                baseline_values, [0.25, 0.75], method="inverted_cdf"
            )
            values = group.eval(signal.expression)
            tolerance = (1 + 2 * rules.reach) * rules.accuracy * upper
            excess = np.maximum(
                values - upper, lower - values if signal.two_sided else -np.inf
            )
            must_pass[group.index] &= excess < rules.reach * (upper - lower) - tolerance
            must_fail[group.index] |= excess > rules.reach * (upper - lower) + tolerance
    passed = (
        jobs.quality_verdicts(spark, small_dir)
        .toPandas()
        .set_index("doc_id")
        .kept[docs.index]
    )
    assert (
        passed[must_pass].all()
        and not passed[must_fail].any()
        and (must_pass | must_fail).mean() > 0.97
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_rejects_all_rows_when_no_document_is_valid(spark, texts):
    verdicts_df = quality.apply_quality_rules(
        quality.measure_quality(make_documents_df(spark, enumerate(texts)))
    )
    assert [row.kept for row in verdicts_df.collect()] == [False] * len(texts)
