"""Filter documents by quality, with thresholds fitted to each language and source.

Metrics are computed once per document. A log-bucket quantile sketch (DDSketch; Masson, Rim and Lee, 2019) is
built per signal, language and source. Sketches are plain counts, so they merge by addition across both tasks
and groups. A document is kept if every signal lies within its group's Tukey fences. The fences scale with
the group's interquartile range, so almost nothing is dropped from a group of uniformly good documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm import ragged
from wearline.llm.dataflow import add_columns, make_temp_name
from wearline.operators.groups import join_groups
from wearline.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
# Word n-gram size for repetition detection. Must be a power of two.
REPEAT_WINDOW = 8

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_echoes long"
# Smaller signal values are clamped into the sketch's lowest bucket.
_MIN_SKETCH_VALUE = 1e-6
_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class QualitySignal:
    """A non-negative SQL expression over the metrics, where high outliers suggest poor quality.

    The rate of a rare event is zero in most documents, which would make its quartiles zero too. Such rates are
    sketched with add-one smoothing, and `step` is the SQL expression for one event's contribution.
    A `two_sided` signal also flags low outliers.
    """

    name: str
    expression: str
    step: str = "0"
    two_sided: bool = False


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", two_sided=True),
    QualitySignal("symbol_rate", "n_symbols / n_words", "1 / n_words"),
    QualitySignal("duplicate_line_rate", "n_dup_lines / n_words", "1 / n_words"),
    QualitySignal("echo_rate", "n_echoes / n_words", "1 / n_words"),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds lie `reach` interquartile ranges beyond the quartiles, which are estimated to a relative `accuracy`.

    A (language, source) group with fewer than `min_documents` falls back to the merged sketch for its language,
    then to the corpus-wide sketch if that is also too small.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 3.0
    accuracy: float = 0.005
    min_documents: int = 30

    @property
    def growth(self) -> float:
        """The ratio of a sketch bucket's upper bound to its lower bound."""
        return (1 + self.accuracy) / (1 - self.accuracy)


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add `text` metrics and the base rule result to `docs`, treating null text as empty.

    Adds or replaces `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
    earlier line), `n_repeat_words` (words in an 8-gram repeated within the text), `n_echoes` (words equal
    to the previous word) and `base_failed` (fewer than 20 words, or more than 30% repeated). Empty input
    returns no rows. Each text is loaded fully on one worker, regardless of length.
    """
    metrics = add_columns(
        docs, {"text": F.col("text")}, _compute_metrics, _METRICS_SCHEMA
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", F.expr(failure_condition))


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build quantile sketches (`lang, source, signal, bucket, n`) from documents that pass the base rules.

    The union of two sketch tables is the sketch of the combined corpora.
    """
    stack_args = ", ".join(
        f"'{signal.name}', double(({signal.expression}) + ({signal.step}))"
        for signal in rules.signals
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(_MIN_SKETCH_VALUE))) / math.log(rules.growth)
    )
    return (
        metrics.where("NOT base_failed")
        .selectExpr(
            *_GROUP_KEYS,
            f"stack({len(rules.signals)}, {stack_args}) AS (signal, value)",
        )
        .groupBy(*_GROUP_KEYS, "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def fit_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `limits` per `lang` and `source`: a map from each signal to its `low` and `high` thresholds."""
    sketches = materialize(sketches)
    group_quartiles = _estimate_quartiles(
        sketches, _GROUP_KEYS, rules, "own"
    ).withColumn("language_key", _null_safe_join_key("lang"))
    language_quartiles = _estimate_quartiles(sketches, ["lang"], rules, "language")
    language_quartiles = language_quartiles.select(
        _null_safe_join_key("lang").alias("language_key"), "signal", "language"
    )
    corpus_quartiles = _estimate_quartiles(sketches, [], rules, "corpus")
    joined = join_groups(
        group_quartiles, language_quartiles, ["language_key", "signal"]
    ).join(F.broadcast(corpus_quartiles), "signal")

    quartiles = (
        F.when(F.col("own.n") >= rules.min_documents, F.col("own"))
        .when(F.col("language.n") >= rules.min_documents, F.col("language"))
        .otherwise(F.col("corpus"))
    )
    thresholds = F.lit(None)
    for signal in rules.signals:
        margin = rules.reach * (quartiles["upper"] - quartiles["lower"])
        low = quartiles["lower"] - margin if signal.two_sided else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (quartiles["upper"] + margin).alias("high"))
        thresholds = F.when(F.col("signal") == signal.name, bounds).otherwise(
            thresholds
        )
    entries = F.collect_list(F.struct("signal", thresholds))
    return joined.groupBy(*_GROUP_KEYS).agg(F.map_from_entries(entries).alias("limits"))


def apply_quality_rules(
    metrics: DataFrame,
    rules: QualityRules = QualityRules(),
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Add `failed_signals` and `kept` to `metrics` using `thresholds`, which are fitted to `metrics` by default.

    Every row is evaluated, including duplicates. A null language or source is treated as its own group.
    Thresholds are inclusive, and groups without thresholds are checked against the base rules only.
    """
    thresholds = (
        fit_thresholds(sketch_signals(metrics, rules), rules)
        if thresholds is None
        else thresholds
    )
    keyed_metrics = metrics.select(
        _null_safe_join_key(*_GROUP_KEYS).alias("group_key"), F.struct("*").alias("row")
    )
    joined = join_groups(
        keyed_metrics,
        thresholds.select(
            _null_safe_join_key(*_GROUP_KEYS).alias("group_key"), "limits"
        ),
        ["group_key"],
        "left",
    )
    thresholds_col = make_temp_name()

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = F.col(thresholds_col)[signal.name]
        return F.when(
            ~F.expr(signal.expression).between(bounds["low"], bounds["high"]),
            signal.name,
        )

    failed_signals = F.when(F.col("base_failed"), F.array()).otherwise(
        F.array(*map(flag_outlier, rules.signals))
    )
    return (
        joined.select("row.*", F.col("limits").alias(thresholds_col))
        .withColumn("failed_signals", F.array_compact(failed_signals))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
        .drop(thresholds_col)
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows of `docs` that pass the quality rules, unchanged. Texts are read twice and never shuffled.

    Empty input returns no rows. Each text is loaded fully on one worker, regardless of length.
    """
    wrapped_docs = docs.select("text", *_GROUP_KEYS, F.struct("*").alias("original"))
    return (
        apply_quality_rules(measure_quality(wrapped_docs), rules)
        .where("kept")
        .select("original.*")
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Build a join key that treats nulls as equal."""
    return F.to_json(F.array(*(F.col(column).cast("string") for column in columns)))


def _estimate_quartiles(
    sketches: DataFrame, group_keys: list[str], rules: QualityRules, output_col: str
) -> DataFrame:
    """Merge sketches by `group_keys` and signal into a struct of the count `n` and the `lower` and `upper` quartiles."""
    merged = sketches.groupBy(*group_keys, "signal", "bucket").agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy(*group_keys, "signal")
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(F.when(F.col("share") >= probability, F.col("bucket")))
        return 2 * F.pow(F.lit(rules.growth), bucket) / (1 + rules.growth)

    summary = F.struct(
        F.sum("n").alias("n"),
        estimate_quantile(0.25).alias("lower"),
        estimate_quantile(0.75).alias("upper"),
    )
    return (
        merged.withColumn("share", cdf)
        .groupBy(*group_keys, "signal")
        .agg(summary.alias(output_col))
    )


def _compute_metrics(batch: pa.RecordBatch) -> list[np.ndarray | list[int]]:
    words = ragged.WordBatch(batch["text"])
    n_words = np.diff(words.offsets)
    byte_offsets = words.place(words.offsets)
    continuation_bytes = ragged.count_per_row((words.data & 0xC0) == 0x80, byte_offsets)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    vocab_ids = ragged.distinct(words.array())[1]
    row_indices = ragged.lengths_to_row_indices(n_words)
    # Offset the IDs by row so that equal words share an ID only within the same text.
    word_ids = row_indices * len(vocab_ids) + vocab_ids
    return [
        n_words,
        np.diff(byte_offsets) - n_words - continuation_bytes,
        ragged.count_per_row(is_symbol[words.data], byte_offsets),
        [
            _count_duplicate_lines(text)
            for text in ragged.as_binary(batch["text"]).to_pylist()
        ],
        _count_repeated_words(word_ids, words.offsets),
        ragged.count_per_row(np.diff(word_ids, prepend=-1) == 0, words.offsets),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated n-grams using prefix doubling, pruning unique n-grams at each step."""
    n_words = len(word_ids)
    starts = np.arange(n_words)
    ngram_keys = word_ids
    width = 1
    while True:
        ngram_ids = pd.factorize(ngram_keys)[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width == REPEAT_WINDOW:
            break
        id_by_position = np.full(n_words + width, -1)
        id_by_position[starts] = ngram_ids
        text_ends = offsets[ragged.find_row_indices(offsets, starts) + 1]
        can_extend = (id_by_position[starts + width] >= 0) & (
            starts + width < text_ends
        )
        starts = starts[can_extend]
        ngram_keys = ngram_ids[can_extend] * n_words + id_by_position[starts + width]
        width *= 2
    return ragged.count_per_row(
        ragged.spans_to_mask(*ragged.merge_spans(starts, starts + width), n_words),
        offsets,
    )
