from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm import jobs
from wearline.llm.language_id import (
    UNSEEN_FREQUENCY,
    filter_languages,
    fit_language_model,
    identify_languages,
)
from wearline.sources.tables import table_path


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, language), language)
        for n in range(30)
        for language in SYLLABLES
    ]
    # "kakatatanana" is spelled like a word of language aa but only occurs in bb.
    rows += [
        (None, "kakatatanana " * 5, "bb"),
        (1, None, "xx"),
        (2, "unlabelled", None),
        (3, "123", "yy"),
        rows[0],
    ]
    return fit_language_model(with_conflicting_columns(make_documents_df(spark, rows)))


def test_identifies_language_of_unseen_texts(model):
    assert model.languages == list(SYLLABLES)
    for language in SYLLABLES:
        predicted, scores = model.predict(
            [generate_text(seed, 5, language).upper() for seed in range(100, 200)]
        )
        assert set(predicted) == {language} and 0.8 < scores.min() <= scores.max() <= 1


def test_backs_off_to_character_ngrams_only_for_unknown_words(model):
    predicted, _ = model.predict(["kakatatanana", "mikutomikuto", "qqöqq"])
    assert predicted.tolist() == ["bb", "aa", "bb"]


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = (
        f"{generate_text(0, 100_000, 'aa')} {generate_text(0, 400_000, 'cc')}"
    )
    texts = [None, "", "12 ?!", "日本語", mixed_language_text, "ka", "ka"]
    docs = with_conflicting_columns(make_documents_df(spark, enumerate(texts)), "score")
    rows = sorted(identify_languages(docs, model).drop("text").collect())
    assert_conflicting_columns_preserved(rows)
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "aa",
        "aa",
    ]
    assert [row.score for row in rows[:4]] == pytest.approx([0, 0, 0, 1 / 3])
    filtered_rows = filter_languages(docs, model, languages=["aa"]).collect()
    assert sorted((row.doc_id, row.score) for row in filtered_rows) == [
        (5, "score"),
        (6, "score"),
    ]


def test_max_documents_limits_training_sample(spark):
    docs = make_documents_df(spark, [(n, "abcdefghij"[n] * 3, "aa") for n in range(10)])
    assert fit_language_model(docs, max_documents=4, max_order=0).table.num_rows == 4


def test_vocabulary_is_not_truncated_with_many_labels(spark):
    text = generate_text(0, 300_000) + " rarity"
    rows = [(0, text, "aa"), *((n, "word", f"label {n}") for n in range(1, 1200))]
    table = fit_language_model(make_documents_df(spark, rows)).table.to_pandas()
    assert (
        len(table.query("lang == 'aa' and order == 0")) == len(set(text.split()))
        and table.lang.nunique() == 1200
    )


def test_job_scores_match_reference_backoff_model(spark, tiny_dir):
    def extract_features(word: str, order: int) -> list[str]:
        padded = f" {word} " if order > 1 else word
        return (
            [padded[i : i + order] for i in range(len(padded) - order + 1)]
            if order
            else [word]
        )

    def score_word(word: str) -> np.ndarray:
        for order, weights in weights_by_order.items():
            if matched_weights := [
                weights[feature]
                for feature in extract_features(word, order)
                if feature in weights
            ]:
                return np.mean(matched_weights, axis=0)
        return np.zeros(len(languages))

    docs = pd.read_parquet(table_path(tiny_dir, "documents"))
    rows = jobs.language_predictions(spark, tiny_dir).toPandas().merge(docs)
    rows["words"] = [
        regex.findall(r"[\p{L}\p{M}]+", text.lower()) for text in rows.text
    ]
    training_words = (
        rows[~rows.held_out]
        .drop_duplicates(["lang", "text"])
        .groupby("lang")
        .words.sum()
    )
    languages = training_words.index
    weights_by_order = {}
    for order in (0, 5, 4, 3, 2, 1):
        counts = pd.DataFrame(
            {
                lang: Counter(
                    f
                    for word in training_words[lang]
                    for f in extract_features(word, order)
                )
                for lang in languages
            }
        )
        weights_by_order[order] = dict(
            zip(
                counts.index,
                np.log1p(counts.fillna(0) / counts.sum() / UNSEEN_FREQUENCY).values,
            )
        )
    for row in rows[rows.held_out & rows.words.astype(bool)].itertuples():
        odds = np.exp(np.mean([score_word(word) for word in row.words], axis=0))
        assert (row.lang_pred, row.score) == (
            languages[odds.argmax()],
            pytest.approx(odds.max() / odds.sum()),
        )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, []))
    docs = make_documents_df(spark, [(1, "words"), (2, "42")])
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    assert {
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    } == {("und", 0)}
    assert [row.doc_id for row in filter_languages(docs, model).collect()] == [1]
