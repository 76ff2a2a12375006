"""Corpus jobs. Each job applies one operator to an entire table and returns row-level results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm import (
    language_id,
    packing,
    personal_data,
    quality,
    secret_scan,
    sentence_pieces,
    simhash,
    warc,
)
from wearline.llm.conversations import (
    build_edit_log,
    repair_conversations,
    extract_repaired_turns,
)
from wearline.llm.neighbours import find_nearest_neighbours
from wearline.llm.secret_examples import generate_synthetic_findings
from wearline.llm.spelling import (
    group_variants,
    correct_spelling,
    extract_word_occurrences,
)
from wearline.llm.substring_dedup import remove_repeated_passages
from wearline.llm.suffix_dedup import remove_repeated_bytes
from wearline.llm.tables import read_corpus_table
from wearline.llm.token_ids import WORD_TOKENIZER, get_tokenizer_path
from wearline.session import materialize, new_shared_path
from wearline.sources.store import JobOutput

PIECE_MODEL = "piece_bpe_32k.model"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    evaluated_df = quality.apply_quality_rules(
        materialize(quality.measure_quality(docs_df).drop("text"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_signals"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    groups_df = simhash.find_near_duplicate_groups(docs_df, shingle_words, max_distance)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(
    spark: SparkSession,
    data_dir: str,
    labelled_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return candidate credential spans with the classifier's predictions. Values are only exposed as hashes."""
    scanner = load_secret_scanner(spark, labelled_path, tokenizer_dir)
    findings_df = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), scanner
    )
    value_hash = F.sha2("value", 256).alias("value_sha256")
    return findings_df.select(
        "doc_id", "start", "end", "kind", value_hash, "probability", "is_secret"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = sentence_pieces.PieceModel(
        get_tokenizer_path(PIECE_MODEL, tokenizer_dir).read_bytes()
    )
    encoded_df = sentence_pieces.encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    decoded_df = sentence_pieces.decode_pieces(encoded_df, model, text="decoded")
    n_pieces_expr = "bigint(coalesce(array_size(piece_ids), 0)) AS n_pieces"
    return decoded_df.selectExpr(
        "doc_id", n_pieces_expr, "piece_ids", "decoded <=> text AS round_trips"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the assigned sequence and offset of each document piece, with a checksum of its token ids."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = packing.tokenize_and_split(
        docs_df, load_word_tokenizer(tokenizer_dir), capacity
    )
    return packing.assign_pieces_to_sequences(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Count the bytes in each document that duplicate earlier text, and hash the remaining bytes."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    summary_exprs = (
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return remove_repeated_bytes(docs_df, min_bytes).selectExpr(
        "doc_id", "n_bytes", "n_removed", *summary_exprs
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC archives in `output_dir`, then read the new archives back and return their records."""
    archive_dir = output_dir or new_shared_path(spark, "archives")
    archives_df = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes
    )
    return warc.read_archives(
        spark, [row.archive for row in archives_df.collect()], strict=True
    ).selectExpr(
        f"bigint(headers['{warc.PAGE_HEADER.lower()}']) AS page_id",
        "coalesce(length(payload), bigint(http_headers['content-length'])) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        f"bigint(headers['{warc.REVISITED_PAGE_HEADER.lower()}']) AS refers_to",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    docs_df = docs_df.withColumn("held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2"))
    model = language_id.fit_language_model(docs_df.where("NOT held_out"))
    return language_id.identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Count the words in each document that duplicate an earlier document, and hash the remaining words."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    deduped_df = remove_repeated_passages(docs_df, min_words)
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.where(F.col("vec_id") % query_every == 0), k
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of personal data and disclosing terms in each document, formatted as `kind:start:end`.

    The result also has an entity count for each kind, and `base_sha256`, a hash of the entity spans only.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_entities(kind: personal_data.EntityType) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind.name))
            .cast("long")
            .alias(f"n_{kind.name}")
        )

    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    entity_spans = F.filter("spans", lambda span: span.kind != personal_data.TERM_KIND)
    return personal_data.sanitise(docs_df).select(
        "doc_id",
        *map(count_entities, personal_data.ENTITY_TYPES),
        F.sha2(format_spans(entity_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sanitised_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: personal_data.RedactionPolicy = personal_data.RedactionPolicy(),
    protected: Mapping[str, Sequence[str]] | None = None,
    taxonomy_path: str | None = None,
) -> DataFrame:
    """Redact personal data and the terms that disclose it, and write the documents for release.

    `protected` maps additional entity types to their phrases. `taxonomy_path` points to a Parquet table with `term`
    and `broader` columns. Writes and returns `documents`, with updated `text` and `n_chars` and the number of
    redacted spans in `n_hidden`. Columns other than `text` are not scanned. Also writes `disclosing_terms`, which
    contains the redacted terms in plain text and must stay private.
    """
    output = JobOutput(spark, output_dir, "sanitised_documents")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    custom_types = (
        personal_data.EntityType.listed(name, phrases)
        for name, phrases in (protected or {}).items()
    )
    policy = replace(policy, kinds=(*policy.kinds, *custom_types))
    taxonomy_df = None if taxonomy_path is None else spark.read.parquet(taxonomy_path)
    terms_df = output.save(
        "disclosing_terms", personal_data.disclosing_terms(docs_df, policy, taxonomy_df)
    )
    updated_cols = {
        "text": F.col("sanitised_text"),
        "n_chars": F.length("sanitised_text").cast("long"),
    }
    sanitised_df = personal_data.sanitise(docs_df, policy, terms_df).withColumns(
        updated_cols | {"n_hidden": F.size("spans")}
    )
    return output.save("documents", sanitised_df.drop("sanitised_text", "spans"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, recurring word in the documents to the more frequent spelling it is a variant of."""
    return group_variants(
        extract_word_occurrences(read_corpus_table(spark, data_dir, "documents"))
    )


def respelt_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace rare spellings in each document with the common ones, and list the corrections made."""
    return correct_spelling(read_corpus_table(spark, data_dir, "documents"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after applying the minimum-cost edits that make it well formed."""
    return extract_repaired_turns(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def conversation_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit log of the conversation repairs, with the turn, fault and cost of each edit."""
    return build_edit_log(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def load_secret_scanner(
    spark: SparkSession,
    labelled_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> secret_scan.SecretScanner:
    """Train a secret scanner on synthetic findings, plus reviewed findings from a Parquet table if one is given."""
    dictionary = secret_scan.extract_vocabulary_words(
        load_word_tokenizer(tokenizer_dir)
    )
    labelled_df = generate_synthetic_findings(spark, dictionary)
    if labelled_path is not None:
        labelled_df = labelled_df.unionByName(
            spark.read.parquet(labelled_path).select(labelled_df.columns)
        )
    return secret_scan.fit_secret_scanner(labelled_df, dictionary)


def load_word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Read the JSON definition of the tokenizer used for packing and for the secret scanner's dictionary."""
    return get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir).read_text("utf-8")
