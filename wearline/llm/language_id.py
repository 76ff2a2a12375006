"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is scored
by its longest character n-grams seen in any language. The prediction for a text is the language with the highest
mean word score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm import ragged
from wearline.llm.dataflow import add_columns, map_slices
from wearline.operators.groups import join_groups, materialize_with_stats, top_per_group
from wearline.session import materialize

UNDETERMINED_LANG = "und"

# Sentinel n-gram order for whole words. Character n-grams use orders 1 and up.
_WORD_NGRAM_ORDER = 0
# Additive smoothing: the frequency assumed for a feature unseen in a language. It is added to every frequency.
UNSEEN_FREQUENCY = 2e-6
# Spark only pushes a per-group limit below the shuffle for limits up to this size.
_STRATUM_ROWS = 1000
_LETTER_PATTERN = regex.compile(r"\p{L}")
_WORD_CHAR_PATTERN = regex.compile(r"[\p{L}\p{M}]")


@dataclass(frozen=True)
class _FeatureTable:
    """Lookup table for one n-gram order: sorted feature hashes, plus each language's indices into them and gains.

    A gain is the log ratio of a feature's smoothed frequency to the frequency assumed for an unseen feature.
    """

    hashes: np.ndarray
    slots: list[np.ndarray]
    gains: list[np.ndarray]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `hashes` of the known features, and their indices in this table."""
        slots = np.searchsorted(self.hashes, hashes)
        in_bounds = np.flatnonzero(slots < len(self.hashes))
        matched = in_bounds[self.hashes[slots[in_bounds]] == hashes[in_bounds]]
        return matched, slots[matched]

    def gains_of(self, lang_idx: int) -> np.ndarray:
        gains = np.zeros(len(self.hashes))
        gains[self.slots[lang_idx]] = self.gains[lang_idx]
        return gains


class _Vocabulary:
    """The distinct words in a batch of texts. A word is a lowercased run of Unicode letters and marks."""

    def __init__(self, texts: list[str]):
        code_points, text_offsets = ragged.to_code_points(
            [f" {text.lower()} " for text in texts]
        )
        is_word_char = np.bincount(code_points) > 0
        is_word_char[is_word_char] = [
            bool(_WORD_CHAR_PATTERN.match(chr(cp)))
            for cp in np.flatnonzero(is_word_char)
        ]
        is_word_char = is_word_char[code_points]
        self._codes = np.where(is_word_char, code_points, np.uint32(ord(" ")))
        self._hasher = ragged.SpanHasher(len(code_points))
        starts, ends = (
            (np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1).reshape(-1, 2).T
        )
        hashes, self.word_at = ragged.distinct(
            pa.array(self._hasher(self._codes, starts, ends))
        )
        self.text_at = ragged.lengths_to_row_indices(
            np.diff(np.searchsorted(starts, text_offsets))
        )
        self.size = len(hashes)
        occurrence_idx = np.zeros(self.size, dtype=np.int64)
        occurrence_idx[self.word_at] = np.arange(len(starts))
        self._hashes = hashes.to_numpy()
        self._starts = starts[occurrence_idx]
        self._ends = ends[occurrence_idx]

    def features(
        self, word_ids: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of each feature of the given words. Orders above 1 pad words with spaces."""
        if order == _WORD_NGRAM_ORDER:
            return word_ids, self._hashes[word_ids]
        padding = int(order > 1)
        counts = np.maximum(
            self._ends[word_ids] - self._starts[word_ids] + 2 * padding - order + 1, 0
        )
        starts = ragged.ranges(self._starts[word_ids] - padding, counts)
        return np.repeat(word_ids, counts), self._hasher(
            self._codes, starts, starts + order
        )


class LanguageModel:
    """Per-language word and n-gram frequencies, built from a table with columns `lang, order, hash, gain`.

    To persist the model, save `table` as Parquet and pass it back to the constructor.
    """

    def __init__(self, table: pa.Table):
        self.table = table
        lang_names, lang_indices = ragged.distinct(table["lang"].combine_chunks())
        lang_names = lang_names.to_pylist()
        self.languages = sorted(lang_names)
        orders = table["order"].to_numpy()
        gains = table["gain"].to_numpy()
        hashes = table["hash"].to_numpy().view(np.uint64)
        self._features = {}
        for order in [_WORD_NGRAM_ORDER, *range(orders.max(initial=0), 0, -1)]:
            rows = np.flatnonzero(orders == order)
            unique_hashes, slots = np.unique(hashes[rows], return_inverse=True)
            masks = [
                lang_indices[rows] == lang_names.index(name) for name in self.languages
            ]
            self._features[order] = _FeatureTable(
                unique_hashes,
                [slots[m] for m in masks],
                [gains[rows[m]] for m in masks],
            )

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its probability, a softmax over the mean word scores."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED_LANG), np.zeros(len(texts))
        gains = self._mean_gains(texts)
        scores = 1 / np.exp(gains - gains.max(axis=0)).sum(axis=0)
        has_letter = np.array([bool(_LETTER_PATTERN.search(text)) for text in texts])
        predictions = np.array(self.languages)[gains.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED_LANG), scores * has_letter

    def _mean_gains(self, texts: list[str]) -> np.ndarray:
        """Return the mean gain per word as an array of shape (n_languages, n_texts)."""
        vocabulary = _Vocabulary(texts)
        n_features = np.zeros(vocabulary.size, dtype=np.int64)
        matches = []
        for order, feature_table in self._features.items():
            word_ids, hashes = vocabulary.features(
                np.flatnonzero(n_features == 0), order
            )
            matched, slots = feature_table.find(hashes)
            matches.append((feature_table, word_ids[matched], slots))
            n_features += np.bincount(word_ids[matched], minlength=vocabulary.size)

        def sum_gains_per_text(lang_idx: int) -> np.ndarray:
            word_gains = sum(
                np.bincount(
                    word_ids, feature_table.gains_of(lang_idx)[slots], vocabulary.size
                )
                for feature_table, word_ids, slots in matches
            ) / np.maximum(n_features, 1)
            return np.bincount(
                vocabulary.text_at, word_gains[vocabulary.word_at], len(texts)
            )

        n_words = np.bincount(vocabulary.text_at, minlength=len(texts))
        return np.array(
            [sum_gains_per_text(i) for i in range(len(self.languages))]
        ) / np.maximum(n_words, 1)


def fit_language_model(
    labelled_df: DataFrame, max_documents: int = 2000, max_order: int = 5
) -> LanguageModel:
    """Fit a language identification model on the rows where both `text` and `lang` are non-null.

    To bound the model size, each language is fitted on at most `max_documents` distinct, untruncated texts,
    sampled by text hash. No features are pruned, so each language is fitted independently of the others.
    """
    texts_df = labelled_df.select(
        "text", "lang", F.xxhash64("text").alias("digest")
    ).dropna()
    n_strata = math.ceil(max_documents / _STRATUM_ROWS)
    digests_df = texts_df.select(
        "lang", "digest", F.pmod("digest", F.lit(n_strata)).alias("stratum")
    ).distinct()
    sample_keys = materialize_with_stats(
        top_per_group(
            digests_df, ["lang", "stratum"], ["digest"], max_documents // n_strata
        )
    )

    sample_df = (
        texts_df.join(sample_keys.for_join(), ["lang", "digest"], "left_semi")
        .select("text", "lang")
        .distinct()
    )
    sample_df = sample_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism
    )
    counts_df = map_slices(
        sample_df,
        partial(_count_ngrams, max_order=max_order),
        "lang string, order int, hash long, n long",
    )
    counts_df = materialize(
        counts_df.groupBy("lang", "order", "hash").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    frequencies_df = join_groups(counts_df, totals_df, ["lang", "order"])
    gain_expr = f"float(log1p(n / total / {UNSEEN_FREQUENCY}D)) AS gain"
    return LanguageModel(
        frequencies_df.selectExpr("lang", "order", "hash", gain_expr).toArrow()
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1) to `docs_df`, overwriting any existing columns with those names.

    Predictions depend only on the full `text`, so duplicate rows get the same result. Texts that are null or have
    no letters get `und` with score 0, as do all texts if the model has no languages. Ties are broken by language
    name. Empty input returns no rows. Each text is loaded in full on a single worker, regardless of its length.
    """
    broadcast_table = docs_df.sparkSession.sparkContext.broadcast(model.table)
    return add_columns(
        docs_df,
        {"text": F.col("text")},
        _Predictor(broadcast_table),
        "lang_pred string, score double",
    )


def filter_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose prediction scores above `min_score` and is one of `languages`, if given. Rows are unchanged.

    A model with no languages cannot classify anything, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return docs_df.where(F.col("text").rlike(_LETTER_PATTERN.pattern))
    predictions_df = identify_languages(
        docs_df.select("text", F.struct("*").alias("row")), model
    )
    is_target_lang = F.col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions_df.where(is_target_lang & (F.col("score") > min_score)).select(
        "row.*"
    )


class _Predictor:
    """Batch predictor that lazily builds the model from the broadcast table, once per task."""

    def __init__(self, table):
        self._table = table
        self._model = None

    def __call__(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        self._model = self._model or LanguageModel(self._table.value)
        return self._model.predict(ragged.to_python_strings(batch["text"]))


def _count_ngrams(batch: pa.RecordBatch, max_order: int) -> list[pa.Array]:
    """Count word and n-gram occurrences per language, extracting n-grams only once per distinct word."""
    vocabulary = _Vocabulary(ragged.to_python_strings(batch["text"]))
    lang_names, text_langs = ragged.distinct(batch["lang"])
    token_langs = text_langs[vocabulary.text_at]
    chunks = []
    for lang_idx in range(len(lang_names)):
        word_counts = np.bincount(
            vocabulary.word_at[token_langs == lang_idx], minlength=vocabulary.size
        )
        for order in range(max_order + 1):
            word_ids, hashes = vocabulary.features(np.flatnonzero(word_counts), order)
            hashes, inverse = np.unique(hashes, return_inverse=True)
            counts = np.bincount(inverse, word_counts[word_ids]).astype(np.int64)
            chunks.append(
                np.stack(
                    np.broadcast_arrays(lang_idx, order, hashes.view(np.int64), counts)
                )
            )
    lang_indices, *columns = np.concatenate(chunks, axis=1)
    return [lang_names.take(lang_indices), *columns]
