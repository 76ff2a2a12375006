"""Tests for PII redaction. All names, addresses and numbers are fictitious."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pandas as pd
import pytest
import regex

from tests.comparison import get_physical_plan, read_output_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm import jobs
from wearline.llm.personal_data import (
    ENTITY_TYPES,
    REDACTION_PLACEHOLDER,
    TERM_KIND,
    EntityType,
    RedactionPolicy,
    disclosing_terms,
    sanitise,
)
from wearline.session import create_small_df
from wearline.sources.tables import table_path

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def reference_entities(text: str) -> list[tuple[str, int, int, str]]:
    entities = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn_sum = sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                entities.append(
                    (
                        kind,
                        *match.span(),
                        digits if kind in ("card", "phone") else match[0].lower(),
                    )
                )
    return sorted(entities, key=lambda entity: entity[1])


def reference_disclosures(
    texts: list[str], policy: RedactionPolicy = RedactionPolicy()
) -> dict[str, float]:
    """Map each term above the policy threshold to the largest fraction of an entity's information it discloses."""
    term_counts = Counter()
    entity_counts = Counter()
    cooccurrence_counts = Counter()
    distinct_texts = set(texts)
    for text in distinct_texts:
        terms, entities = list(TERM_PATTERN.finditer(text)), reference_entities(text)
        term_counts.update({term[0].lower() for term in terms})
        entity_counts.update({(kind, value) for kind, _, _, value in entities})
        cooccurrence_counts.update(
            {
                ((kind, value), term[0].lower())
                for kind, start, end, value in entities
                for term in terms
                if start - policy.reach <= term.start()
                and term.end() <= end + policy.reach
            }
        )
    disclosures: dict[str, float] = {}
    for (entity, term), support in cooccurrence_counts.items():
        information_content = -math.log(entity_counts[entity] / len(distinct_texts))
        pmi = math.log(
            support * len(distinct_texts) / (entity_counts[entity] * term_counts[term])
        )
        if (
            support >= policy.min_support
            and pmi > policy.max_disclosure * information_content
        ):
            disclosures[term] = max(disclosures.get(term, 0), pmi / information_content)
    return disclosures


def reference_spans(
    text: str, disclosures: dict[str, float]
) -> list[tuple[str, int, int]]:
    entities = [entity[:3] for entity in reference_entities(text)]
    terms = [
        (TERM_KIND, *term.span())
        for term in TERM_PATTERN.finditer(text)
        if term[0].lower() in disclosures
        if not any(
            start <= term.start() and term.end() <= end for _, start, end in entities
        )
    ]
    return sorted(entities + terms, key=lambda span: span[1])


def make_empty_terms_df(spark):
    return create_small_df(spark, [], "term string, replacement string")


def test_entities_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+_( )\n",
        "a",
        "é🙂",
        "﻿",
        "0",
        "25",
        "256",
        "x.y",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "0000001.2.3.4 1.2.3.256 99999999999.1.1.1.1",
        "+378282246310005",
        "1.2.3.4.5.6.7.8",
    ]
    rows = sanitise(
        make_documents_df(spark, enumerate(texts)), terms=make_empty_terms_df(spark)
    ).collect()
    assert {span.kind for row in rows for span in row.spans} == set(PATTERNS)
    for row in rows:
        assert [span[:3] for span in row.spans] == reference_spans(row.text, {})
        redacted_positions = {
            i for span in row.spans for i in range(span.start, span.end)
        }
        remaining_text = "".join(
            character
            for i, character in enumerate(row.text)
            if i not in redacted_positions
        )
        assert re.sub(r"\[[A-Z]+\]", "", row.sanitised_text) == remaining_text


@pytest.mark.parametrize(("setting", "min_support"), [("spark", 2), ("crowded", 1)])
def test_disclosing_terms_and_spans_match_reference(request, setting, min_support):
    session = request.getfixturevalue(setting)
    rng = random.Random(1)
    policy = RedactionPolicy(reach=25, max_disclosure=0.8, min_support=min_support)
    people = [
        (f"Näme{n}", f"p{n}@example.org" if n % 2 else f"+1 555 010 {1000 + n}")
        for n in range(25)
    ]

    def make_text(seed: int) -> str:
        name, contact = people[0] if seed % 3 == 0 else rng.choice(people)
        parts = [
            generate_text(seed, 6),
            name * (rng.random() < 0.7),
            generate_text(-seed, 1),
            contact * (rng.random() < 0.6),
        ]
        return " ".join(parts)

    texts = [make_text(seed) for seed in range(400)]
    docs = make_documents_df(session, enumerate(texts + texts[:1] * 200))
    disclosures = reference_disclosures(texts, policy)
    terms = disclosing_terms(docs, policy)
    assert {row.term: row.disclosure for row in terms.collect()} == pytest.approx(
        disclosures
    )
    assert 0 < sum(name.lower() in disclosures for name, _ in people) < len(people)
    for row in sanitise(docs, policy, terms).collect():
        assert [span[:3] for span in row.spans] == reference_spans(
            row.text, disclosures
        )


def test_terms_are_minimally_generalised_or_redacted(spark):
    background_texts = [
        f"{generate_text(n, 5)} of Wintergarden, in Birch town at the clinic"
        for n in range(200)
    ]
    sensitive_texts = [
        f"{generate_text(n, 3)}: Zyx of Winterhalde, in Birkenau at Oakford, ann@example.org"
        for n in range(6)
    ]
    taxonomy = [("oakford", ["oak county", "a town"]), ("town", ["a town"])]
    docs = make_documents_df(
        spark, enumerate([*sensitive_texts, "Ask ZYX.", *background_texts])
    )
    terms = disclosing_terms(
        docs,
        taxonomy=create_small_df(spark, taxonomy, "term string, broader array<string>"),
    )
    texts = [
        row.sanitised_text
        for row in sanitise(docs, terms=terms).orderBy("doc_id").collect()
    ]
    assert (
        texts[0]
        == f"{generate_text(0, 3)}: {REDACTION_PLACEHOLDER} of winte*, in bir* at a town, [EMAIL]"
    )
    assert texts[6:] == [f"Ask {REDACTION_PLACEHOLDER}.", *background_texts]


def test_duplicates_add_no_support_and_listed_phrases_are_redacted(spark):
    policy = RedactionPolicy(
        [*ENTITY_TYPES, EntityType.listed("disease", ["blue fever", "c++ pox"])],
        min_support=2,
    )
    texts = [
        *["Quill 10.0.0.1"] * 50,
        "Blue Fever needs zorbium",
        "zorbium cures blue fever",
        "bluE feverish, C++ pox",
    ]
    rows = (
        sanitise(make_documents_df(spark, enumerate(texts)), policy)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        "Quill [IP]",
        f"[DISEASE] needs {REDACTION_PLACEHOLDER}",
        f"{REDACTION_PLACEHOLDER} cures [DISEASE]",
        "bluE feverish, [DISEASE]",
    ]
    assert [row.sanitised_text for row in rows[49:]] == expected


def test_term_overlapping_an_entity_is_fully_redacted(spark):
    terms = create_small_df(
        spark, [("no4111111111111111", "no411*")], "term string, replacement string"
    )
    row = sanitise(
        make_documents_df(spark, [(0, "see no4111111111111111.")]), terms=terms
    ).first()
    assert row.sanitised_text == f"see {REDACTION_PLACEHOLDER}[CARD]."


def test_handles_edge_cases_long_texts_and_empty_input(spark):
    long_texts = [
        "a" * 500_000 + " @",
        "7" * 500_000 + ".1",
        "1 " * 200_000,
        "x@y" + ".z" * 100_000,
        "é a@b.cc " * 30_000,
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), *[(None, "mail q@r.st")] * 2]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "term", "number")
    result = sanitise(docs).collect()
    assert sorted(len(row.spans) for row in result) == [0] * (
        len(EDGE_CASE_TEXTS) + 3
    ) + [1, 2, 2, 60_000]
    assert [row.sanitised_text for row in result if row.doc_id is None] == [
        f"{REDACTION_PLACEHOLDER} [EMAIL]"
    ] * 2
    assert all(row.sanitised_text == row.text for row in result if not row.spans)
    assert f"{REDACTION_PLACEHOLDER} [EMAIL] " * 30_000 in {
        row.sanitised_text for row in result
    }
    assert all(
        row[name] == name
        for row in result
        for name in {*CONFLICTING_COLUMNS, "term", "number"} - {"spans"}
    )
    assert sanitise(docs.limit(0)).collect() == []
    invalid_utf8_df = spark.sql("SELECT string(X'FFE2206140622E6363') AS text")
    assert (
        sanitise(invalid_utf8_df, terms=make_empty_terms_df(spark))
        .select("sanitised_text")
        .first()[0]
        == "�� [EMAIL]"
    )


def test_job_matches_reference_and_uses_no_python_udfs(spark, small_dir):
    result = jobs.personal_data_spans(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    texts = (
        pd.read_parquet(table_path(small_dir, "documents"))
        .set_index("doc_id")
        .text.fillna("")
    )
    disclosures = reference_disclosures(list(texts))
    rows = result.collect()
    assert len(rows) == len(texts) and any(TERM_KIND in row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id], disclosures)
        entity_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans if kind != TERM_KIND
        )
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(entity_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )


def test_sanitised_output_omits_original_text_and_stores_terms_separately(
    spark, tmp_path
):
    background_texts = [
        f"{generate_text(n, 5)} in town with a cough" for n in range(50)
    ]
    texts = [
        "Zyx in Oakford with Blue Fever, ann@example.org",
        None,
        "",
        *background_texts,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    taxonomy_path = str(tmp_path / "taxonomy")
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    taxonomy_rows = [("oakford", ["a town"]), ("town", ["a town"])]
    create_small_df(
        spark, taxonomy_rows, "term string, broader array<string>"
    ).write.parquet(taxonomy_path)

    options = {"protected": {"disease": ["blue fever"]}, "taxonomy_path": taxonomy_path}
    sanitised_df = jobs.sanitised_documents(
        spark, str(tmp_path), str(tmp_path / "out"), **options
    )
    rows = sanitised_df.orderBy("doc_id").collect()
    assert sanitised_df.dtypes == [*docs.dtypes, ("n_hidden", "int")]
    assert [row.text for row in rows] == [
        f"{REDACTION_PLACEHOLDER} in a town with [DISEASE], [EMAIL]",
        *texts[1:],
    ]
    assert [(row.n_chars, row.n_hidden) for row in rows[:3]] == [
        (len(rows[0].text), 4),
        (None, 0),
        (0, 0),
    ]
    terms = {
        row.term: row.replacement
        for row in read_output_table(
            spark, tmp_path / "out" / "disclosing_terms"
        ).collect()
    }
    assert (terms["zyx"], terms["oakford"]) == (
        REDACTION_PLACEHOLDER,
        "a town",
    ) and "with" not in terms
