"""Credential detection and redaction, using a random forest to filter out false positives.

High-recall regexes generate candidates. A random forest, trained in Spark on labelled findings, scores each
on its length, character transitions, dictionary coverage, path and context words (based on Saha et al.,
2020). The fitted trees are shipped to the executors, so a scan is a single pass with no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm import ragged
from wearline.llm.dataflow import add_columns, map_slices
from wearline.llm.secret_features import (
    CONTEXT_CHARS,
    FEATURE_NAMES,
    CANDIDATE_PREFILTER_PATTERN,
    MIN_WORD_LETTERS,
    extract_features,
    find_candidates,
)
from wearline.models.trees import FlatTrees
from wearline.session import materialize

REDACTION_PLACEHOLDER = "<SECRET>"
_FINDING_TEXT_COLUMNS = ["value", "before", "after", "path"]
_ROWS_PER_BATCH = 4096


class Finding(NamedTuple):
    row: int
    start: int
    end: int
    kind: str
    value: str
    before: str
    after: str
    path: str


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret when its predicted probability is at least `threshold`."""

    forest: FlatTrees
    dictionary: Set[str]
    threshold: float = 0.5

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each feature row's secret probability: the fraction of secrets in its leaf, averaged over trees."""
        return self.forest.leaf_outputs(features).mean(axis=1)

    def scan(self, texts: pa.Array, paths: pa.Array) -> list[tuple[Finding, float]]:
        """Return every candidate in a batch, in order, with its probability of being a secret."""
        findings = list(_iter_findings(texts, paths))
        probabilities = []
        for start in range(0, len(findings), _ROWS_PER_BATCH):
            chunk = findings[start : start + _ROWS_PER_BATCH]
            features = [
                extract_features(f.value, f.before, f.after, f.path, self.dictionary)
                for f in chunk
            ]
            probabilities += self.probabilities(
                np.array(features, dtype=np.float64)
            ).tolist()
        return list(zip(findings, probabilities, strict=True))


def extract_vocabulary_words(tokenizer_json: str) -> frozenset[str]:
    """Extract a dictionary of whole words from a `tokenizers` JSON definition that has an end-of-word suffix."""
    model = json.loads(tokenizer_json)["model"]
    suffix = model["end_of_word_suffix"]
    words = (
        token.removesuffix(suffix) for token in model["vocab"] if token.endswith(suffix)
    )
    return frozenset(
        w
        for w in words
        if len(set(w)) > 1 and len(w) >= MIN_WORD_LETTERS and w.encode().isalpha()
    )


def fit_secret_scanner(
    labelled_df: DataFrame,
    dictionary: Set[str],
    max_findings: int = 100_000,
    n_trees: int = 32,
    max_depth: int = 12,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on findings with `value, before, after, path, is_secret`, as returned by `scan_secrets`.

    Findings are deduplicated, then sampled by hash to at most `max_findings`. Rows with a null value or label
    are dropped; other nulls are treated as empty strings. Both secrets and false positives must be present.
    """
    valid_df = (
        labelled_df.select(*_FINDING_TEXT_COLUMNS, "is_secret")
        .dropna(subset=["value", "is_secret"])
        .distinct()
    )
    sample_df = valid_df.orderBy(F.xxhash64(*valid_df.columns)).limit(max_findings)
    build_examples = partial(_build_training_examples, dictionary=dictionary)
    training_df = materialize(
        map_slices(sample_df, build_examples, "features array<double>, label double")
    )
    if training_df.agg(F.min("label") < F.max("label")).first()[0] is not True:
        raise ValueError(
            "The labelled findings must include both secrets and false positives"
        )

    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector(F.col("features")))
    )
    probability_expr = "impurityStats[1] / (impurityStats[0] + impurityStats[1])"
    return SecretScanner(
        FlatTrees.of(labelled_df.sparkSession, model, probability_expr),
        frozenset(dictionary),
    )


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner, path_col: str | None = "source"
) -> DataFrame:
    """Scan each full `text` and return one row per candidate, with the predicted `probability` and `is_secret`.

    `start` and `end` are character offsets. `value, before, after, path` are included for review, and reviewed
    rows can be used for retraining. Null or empty texts have no findings, and duplicate rows produce duplicate
    findings. Empty input returns no rows. Each text is loaded fully into one worker's memory, regardless of length.
    """

    def scan_batch(batch: pa.RecordBatch) -> list[pa.Array | list]:
        scored_findings = scanner.scan(batch["text"], batch["path"])
        row_indices, *columns = (
            [finding[i] for finding, _ in scored_findings]
            for i in range(len(Finding._fields))
        )
        probabilities = np.array([probability for _, probability in scored_findings])
        doc_ids = batch["doc_id"].take(pa.array(row_indices, pa.int64()))
        return [doc_ids, *columns, probabilities, probabilities >= scanner.threshold]

    schema = (
        "doc_id long, start long, end long, kind string, value string, before string, after string, "
        "path string, probability double, is_secret boolean"
    )
    return map_slices(
        docs.select("text", "doc_id", _path(path_col).alias("path")), scan_batch, schema
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    path_col: str | None = "source",
    replacement: str = REDACTION_PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in `text` with `replacement`, and add or overwrite the `n_secrets` column.

    Everything else is unchanged, including false positives and null texts. Empty input returns no rows.
    Each text is loaded fully into one worker's memory, regardless of length.
    """

    def redact_batch(batch: pa.RecordBatch) -> list[list]:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        counts = [0] * len(batch)
        secrets = (
            f
            for f, prob in scanner.scan(batch["text"], batch["path"])
            if prob >= scanner.threshold
        )
        for row, row_findings in groupby(secrets, key=lambda finding: finding.row):
            text = texts[row].decode(errors="replace")
            boundaries = [
                0,
                *(
                    pos
                    for finding in row_findings
                    for pos in (finding.start, finding.end)
                ),
                len(text),
            ]
            clean_segments = [
                text[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
            ]
            texts[row], counts[row] = (
                replacement.join(clean_segments).encode(),
                len(clean_segments) - 1,
            )
        return [pa.array(texts, pa.binary()).view(pa.string()), counts]

    return add_columns(
        docs,
        {"text": F.col("text"), "path": _path(path_col)},
        redact_batch,
        "text string, n_secrets long",
    )


def _path(path_col: str | None) -> Column:
    return (F.col(path_col) if path_col else F.lit(None)).cast("string")


def _iter_findings(texts: pa.Array, paths: pa.Array) -> Iterator[Finding]:
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(ragged.as_binary(texts), CANDIDATE_PREFILTER_PATTERN)
    )
    texts, paths = (
        ragged.to_python_strings(column.take(row_indices)) for column in (texts, paths)
    )
    for row, text, path in zip(row_indices.to_pylist(), texts, paths, strict=True):
        for start, end, kind in find_candidates(text):
            before = text[max(0, start - CONTEXT_CHARS) : start]
            after = text[end : end + CONTEXT_CHARS]
            yield Finding(row, start, end, kind, text[start:end], before, after, path)


def _build_training_examples(
    batch: pa.RecordBatch, dictionary: Set[str]
) -> list[pa.Array]:
    columns = (ragged.to_python_strings(batch[name]) for name in _FINDING_TEXT_COLUMNS)
    features = np.array(
        [
            extract_features(*fields, dictionary)
            for fields in zip(*columns, strict=True)
        ],
        dtype=np.float64,
    )
    return [
        ragged.to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURE_NAMES)
        ),
        batch["is_secret"],
    ]
