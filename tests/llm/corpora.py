"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.tables import SCHEMAS
from wearline.session import create_small_df

SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ta", "to", "na", "mi"],
    "bb": ["sch", "ung", "ei", "ber", "öt", "pf", "ach"],
    "cc": ["ло", "ва", "ни", "ст", "ко", "ре", "мы"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "no break space and\x00nul \x1cseparator\x85",
    "ÉÀ ΑΣ İ 日本語のテキスト 🙂🙂 é",
    "12 34 !?",
]
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "original",
        "content",
        "start",
        "spans",
        "doc_key",
        "version",
        "shard",
        "place",
        "digest",
    ),
    *(
        "signal",
        "value",
        "limits",
        "group_key",
        "path",
        "piece",
        "length",
        "payload",
        "cell",
        "odd.name x",
    ),
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    records = [(*row, row[1] and len(row[1]) or None) for row in padded]
    return create_small_df(spark, records, SCHEMAS["documents"]).repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `names` to `df`, using each column's name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *names])
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_overlapping_texts(
    seed: int, n_texts: int, passage_words: int
) -> list[str]:
    """Generate texts that mix random words with full or partial copies of a few shared passages."""
    rng = random.Random(seed)
    passages = [generate_text(-i - 1, passage_words, "bb") for i in range(4)]

    def sample_fragment() -> str:
        passage = rng.choice(passages)
        start = rng.randrange(len(passage))
        random_text = generate_text(
            rng.getrandbits(32), rng.randrange(passage_words // 2), "cc"
        )
        return rng.choice(
            [random_text, passage, passage[start : start + rng.randrange(len(passage))]]
        )

    separators = rng.choices([" ", "\n", "", " \t"], k=n_texts)
    return [
        sep.join(sample_fragment() for _ in range(rng.randint(1, 4)))
        for sep in separators
    ]
