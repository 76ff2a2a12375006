"""Tests for the corpus jobs on the sample tables and for the pipeline on handcrafted cases."""

from __future__ import annotations

import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wearline.__main__ import main
from wearline.catalog import discover_jobs
from wearline.llm import jobs, sql_definitions
from wearline.llm.secret_scan import REDACTION_PLACEHOLDER
from wearline.sources.tables import table_path


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


@pytest.mark.parametrize(
    "job", [jobs.repeated_bytes, jobs.repeated_passages, jobs.archived_pages]
)
def test_job_matches_sql_definition(spark, tiny_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(tiny_dir, name)}'"
            )
        expected = pa.table(
            connection.sql(getattr(sql_definitions, job.__name__.upper()))
        )
    assert_same_rows(job(spark, tiny_dir), expected)


def test_quality_verdicts_match_labels(spark, small_dir):
    verdicts = (
        jobs.quality_verdicts(spark, small_dir)
        .toPandas()
        .merge(table(small_dir, "labels"))
    )
    pass_rate = verdicts[~verdicts.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.95 and pass_rate[0] < 0.7


def test_fingerprints_are_hexadecimal_and_duplicates_share_a_group(spark, tiny_dir):
    groups = (
        jobs.simhash_groups(spark, tiny_dir)
        .toPandas()
        .merge(table(tiny_dir, "documents"))
    )
    assert groups.fingerprint[:30].tolist() == [
        f"{brute_force.fingerprint(text):016x}" for text in groups.text[:30]
    ]
    assert (
        groups.text.duplicated().any()
        and (groups.groupby("text").component_id.nunique() == 1).all()
    )


def test_predicts_language_of_held_out_documents(spark, small_dir):
    result = jobs.language_predictions(spark, small_dir)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    rows = result.toPandas().merge(table(small_dir, "documents"))
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert rows[rows.held_out].eval("lang == lang_pred").mean() > 0.98


def test_piece_encodings_round_trip_for_every_document(spark, tiny_dir):
    rows = jobs.piece_encodings(spark, tiny_dir).toPandas()
    assert rows.round_trips.all() and len(rows) == len(table(tiny_dir, "documents"))


def test_embedding_neighbours_recall_on_sample_data(spark, small_dir):
    embeddings = table(small_dir, "embeddings").set_index("vec_id").sort_index()
    vectors = np.stack(embeddings.embedding).astype(float)
    neighbours = jobs.embedding_neighbours(spark, small_dir).collect()
    query_ids = embeddings.index[embeddings.index % 100 == 0]
    expected = {
        (q, n)
        for q in query_ids
        for n in np.argsort(np.linalg.norm(vectors - vectors[q], axis=1))[1:11]
    }
    assert len(
        {(row.query_id, row.vec_id) for row in neighbours} & expected
    ) >= 0.9 * len(expected)


def test_cli_lists_corpus_jobs(capsys):
    main([], discover_jobs(jobs))
    assert len(capsys.readouterr().out.splitlines()) == 16


def test_pipeline_applies_every_stage(spark, tmp_path, word_tokenizer):
    # The credential is fake test data.
    secret = "9f3be0c71da4852e6b"
    passage = generate_text(100, 60)
    clean_rows = [
        (n, f"{generate_text(n, 80, language)}\n", language)
        for n, language in enumerate(["aa", "bb"] * 10)
    ]
    dirty_rows = [
        (20, "12 34 !?", "aa"),
        (21, clean_rows[0][1].upper(), "aa"),
        (22, f"{generate_text(22, 200)} {passage}", "aa"),
        (23, f"{passage}\n{generate_text(23, 200)}", None),
        (24, f"{generate_text(24, 80)} password={secret}", "aa"),
        (25, generate_text(100, 20), "aa"),
    ]
    make_documents_df(spark, clean_rows + dirty_rows).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    stage_outputs = [
        pd.read_parquet(tmp_path / "stages" / name).set_index("doc_id")
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert [sorted(set(range(26)) - set(output.index)) for output in stage_outputs] == [
        [20],
        [20, 21],
        *[[20, 21, 25]] * 2,
    ]
    cleaned_texts = {
        22: dirty_rows[2][1],
        23: generate_text(23, 200),
        24: dirty_rows[4][1].replace(secret, REDACTION_PLACEHOLDER),
    }
    assert (
        stage_outputs[-1].text.to_dict()
        == {n: text for n, text, _ in clean_rows} | cleaned_texts
    )
    assert (stage_outputs[-1].n_chars == stage_outputs[-1].text.str.len()).all()
    pieces = [
        (doc_id, ids.tolist())
        for row in packed_df.collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.array(row.input_ids), row.offsets[1:]), strict=True
        )
    ]
    encode = Tokenizer.from_str(word_tokenizer).encode
    expected = [
        (n, [*encode(text, add_special_tokens=False).ids, 0])
        for n, text in stage_outputs[-1].text.items()
    ]
    assert sorted(pieces) == sorted(expected)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_handle_edge_cases_and_empty_input(spark, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, generate_text(0, 30_000), "aa")] * 2,
        (None, generate_text(1, 40, "bb"), "bb"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "score", "n_secrets"
    )
    result = stage(spark, docs, "unused")
    output_rows = result.collect()
    if name == corpus_pipeline.STAGES[-1][0]:
        assert {doc_id for row in output_rows for doc_id in row.doc_ids} == {
            row[0] for row in rows
        }
    else:
        assert {50, None} <= {row.doc_id for row in output_rows}
        assert result.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(output_rows)
    assert stage(spark, docs.limit(0), "unused").collect() == []
