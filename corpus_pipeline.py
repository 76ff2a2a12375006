"""Pipeline that turns raw documents into packed training sequences.

The stages filter by language, drop near duplicates, remove passages already present in an earlier document,
redact credentials, and pack the result. Each stage consumes the output of the previous one, and all but the
last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.dataflow import spread
from wearline.llm.jobs import load_secret_scanner, load_word_tokenizer
from wearline.llm.language_id import filter_languages, fit_language_model
from wearline.llm.packing import pack_documents
from wearline.llm.secret_scan import redact_secrets
from wearline.llm.simhash import drop_near_duplicates
from wearline.llm.substring_dedup import remove_repeated_passages
from wearline.llm.tables import read_corpus_table
from wearline.session import new_shared_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts it cannot classify confidently.

    Null texts and texts with no letters are dropped. A null `lang` only excludes a document from training. Empty
    input returns no rows. Each text is loaded in full on a single worker, regardless of its length.
    """
    docs = spread(docs)
    return filter_languages(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash fingerprints linked by Hamming distance <= 2.

    Identical rows are deduplicated too, and all null or empty texts form one cluster. Empty input returns
    no rows. Each text is loaded in full on a single worker, regardless of its length.
    """
    return drop_near_duplicates(spread(docs), shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a lower id, dropping fully removed documents.

    Null and empty texts pass through unchanged, and rows with the same id are not deduplicated against each other.
    Empty input returns no rows. Each text is loaded in full on a single worker, regardless of its length.
    """
    deduped_df = remove_repeated_passages(
        _select_with_original_row(docs, "doc_id", "text"), min_words=13
    )
    retained_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    return _apply_text_changes(
        retained_df, is_changed="n_removed > 0", text="kept_text"
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and texts without secrets are unchanged.

    Empty input returns no rows. Each text is loaded in full on a single worker, regardless of its length.
    """
    redacted_df = redact_secrets(
        _select_with_original_row(docs, "text", "source"), load_secret_scanner(spark)
    )
    return _apply_text_changes(redacted_df, is_changed="n_secrets > 0", text="text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 `input_ids`, with their `doc_ids`, `pieces` and `offsets`.

    Every row is packed, including duplicates, and a null or empty text yields only its end token. Empty input
    returns no rows. Each text is loaded in full on a single worker, regardless of its length.
    """
    return pack_documents(spread(docs), load_word_tokenizer(), capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet under the stage name.

    `output_dir` must not already contain these tables. It defaults to a new path under the shared directory.
    """
    base_dir = output_dir or new_shared_path(spark, "corpus")
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, df, sf_dir)
        result_df.write.parquet(f"{base_dir}/{name}")
        df = spark.read.schema(result_df.schema).parquet(f"{base_dir}/{name}")
    return df


def _select_with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct so its outputs cannot overwrite it."""
    return spread(docs).select(*columns, F.struct("*").alias("original"))


def _apply_text_changes(df: DataFrame, is_changed: str, text: str) -> DataFrame:
    updated = (
        F.col("original")
        .withField("text", F.col(text))
        .withField("n_chars", F.length(text).cast("long"))
    )
    return df.select(
        F.when(F.expr(is_changed), updated).otherwise(F.col("original")).alias("row")
    ).select("row.*")
