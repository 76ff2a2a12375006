"""Redact personal data and the terms that disclose it (C-sanitisation; Sánchez and Batet, 2016).

Protected entities are detected with regular expressions. Masking them is not enough, since a name or street that
often co-occurs with an address still identifies it. The corpus therefore models the attacker's knowledge. An entity
c has information content IC(c) = -log p(c) bits, of which a term t discloses PMI(c; t) = log p(c | t) - log p(c).
A term that exceeds the disclosure threshold for any entity is replaced everywhere by its most specific
safe generalisation, or removed if it has none.

Probabilities are computed over distinct texts, so duplicates add no evidence. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.dataflow import make_temp_name
from wearline.llm.text_spans import (
    SubstringFn,
    let,
    find_matches,
    record,
    replace_spans,
    with_substring_fn,
    with_running_max_end,
)
from wearline.operators.groups import join_groups, materialize_with_stats
from wearline.session import materialize

# The span kind for terms found by co-occurrence, and the placeholder for terms with no safe generalisation.
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_TERM_CHARACTERS}]++"
_COMPLETE_TERM_PATTERN = (
    f"(?<=[^{_TERM_CHARACTERS}]){_TERM_PATTERN}(?=[^{_TERM_CHARACTERS}])"
)
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, replacement: string>>"
)


@dataclass(frozen=True)
class EntityType:
    """A type of protected entity, defined by the matches of a Java regex `pattern` that pass `is_valid`.

    Matches with the same `identity` are the same entity. `hint` is a cheaper regex used to prefilter texts.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower
    hint: str | None = None

    @classmethod
    def listed(cls, name: str, phrases: Iterable[str]) -> EntityType:
        """Create an entity type that matches `phrases` case-insensitively, such as patient or disease names."""
        longest_first = sorted(filter(None, phrases), key=len, reverse=True)
        if not longest_first:
            raise ValueError(f"The kind {name!r} needs at least one phrase")
        alternation = "|".join(map(re.escape, longest_first))
        return cls(
            name,
            f"(?iu)(?<![{_TERM_CHARACTERS}])(?:{alternation})(?![{_TERM_CHARACTERS}])",
        )

    def find(self, text: Column) -> Column:
        """Return the `start`, `end` and `value` of each valid match."""
        valid_matches = F.filter(
            find_matches(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        return F.when(text.rlike(self.hint or self.pattern), valid_matches).otherwise(
            F.array()
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_valid_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_valid_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear on long runs.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_valid_ip_address,
        hint=r"\.[0-9]",
    ),
    EntityType(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number, _extract_digits
    ),
    EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_valid_phone_number, _extract_digits
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity types to protect and the thresholds for flagging disclosing terms.

    A term co-occurs with an entity if it lies entirely within `reach` code points of a mention. It may disclose at
    most the fraction `max_disclosure` of the entity's information content. A single text counts as evidence, since
    anyone with the corpus can look up a unique term; raise `min_support` to treat rarer co-occurrences as chance.
    Terms not listed in a taxonomy are generalised to their first `stem_lengths` code points plus an asterisk.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    reach: int = 60
    max_disclosure: float = 0.95
    min_support: int = 1
    stem_lengths: Sequence[int] = (5, 3)

    def __post_init__(self) -> None:
        if not (self.kinds and 0 < self.max_disclosure < 1):
            raise ValueError(
                "A policy needs a kind to protect, and max_disclosure strictly between 0 and 1"
            )


def disclosing_terms(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return each `term` over the disclosure threshold, with the `entity` at risk, its `disclosure` and a `replacement`.

    Terms are lowercased runs of letters and digits. `taxonomy` has one row per `term` with an array of
    `broader` terms, most specific first. A broader term uses the maximum of its members' document frequencies
    and the sum of their co-occurrence counts, which can only overestimate its disclosure.
    Entities are identified by type and digest. Null texts are treated as empty, and empty input returns no rows.
    """
    texts = docs.select(_valid_utf8_text().alias("text")).withColumn(
        "digest", _sha256_digest(F.col("text"))
    )
    distinct_texts = materialize_with_stats(
        texts.select(
            "digest", _extract_mentions(F.col("text"), policy).alias("mentions")
        )
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.any_value("mentions").alias("mentions"))
    )
    doc_frequencies = _explode_generalisations(
        _count_document_frequencies(texts, distinct_texts.rows), policy, taxonomy
    )
    co_occurrences = _explode_generalisations(
        _count_co_occurrences(distinct_texts.rows, policy), policy, taxonomy
    )
    disclosing_forms = materialize(
        _find_disclosing_forms(
            co_occurrences, doc_frequencies, distinct_texts["n_rows"], policy
        )
    )

    terms = disclosing_forms.where("is_term").selectExpr(
        "form AS term", "entity", "disclosure"
    )
    unsafe_forms = disclosing_forms.where("NOT is_term").selectExpr(
        "form", "true AS is_unsafe"
    )
    candidates = join_groups(
        _explode_generalisations(terms, policy, taxonomy),
        unsafe_forms,
        ["form"],
        "left",
    )
    first_safe_form = F.expr(
        "min_by(form, level) FILTER (WHERE level > 0 AND is_unsafe IS NULL)"
    )
    return candidates.groupBy(terms.columns).agg(
        F.coalesce(first_safe_form, F.lit(REDACTION_PLACEHOLDER)).alias("replacement")
    )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Add the redaction `spans` and `sanitised_text` to `docs`, replacing any columns with those names.

    Each span has a `kind`, `start`, `end` and `replacement`. Spans are sorted by start, then by the order of
    `policy.kinds`. Entities of different types may overlap; a term contained in an entity gets no separate span.
    `terms` is the output of `disclosing_terms` and is computed from `docs` by default.

    All rows are returned, including duplicates, and empty input returns no rows. A null text has no spans and
    stays null. Invalid UTF-8 bytes are read as U+FFFD. Each text is loaded fully in one task, regardless of length.
    """
    terms = disclosing_terms(docs, policy) if terms is None else terms
    text_col, digest_col, hits_col = (make_temp_name() for _ in range(3))
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _valid_utf8_text().alias(text_col)
    ).withColumn(digest_col, _sha256_digest(F.col(text_col)))
    occurrences = keyed_docs.select(
        digest_col,
        F.posexplode(_extract_terms(F.col(text_col))).alias("number", "term"),
    )
    replacements = terms.select("term", "replacement")
    hits = join_groups(
        occurrences.withColumn("term", F.lower("term")), replacements, ["term"]
    )
    hits_by_text = hits.groupBy(digest_col).agg(
        F.collect_set(F.struct("number", "replacement")).alias(hits_col)
    )

    docs_with_hits = (
        join_groups(keyed_docs.drop(text_col), hits_by_text, [digest_col], "left")
        .select("row.*", hits_col)
        .withColumn(text_col, _valid_utf8_text())
    )
    sanitised_text = F.when(
        F.size("spans") > 0, replace_spans(F.col(text_col), F.col("spans"))
    ).otherwise(F.col("text"))
    docs_with_spans = docs_with_hits.withColumn(
        "spans", _build_redaction_spans(F.col(text_col), F.col(hits_col), policy)
    )
    return docs_with_spans.withColumn("sanitised_text", sanitised_text).drop(
        text_col, hits_col
    )


def _valid_utf8_text() -> Column:
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def _sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _extract_terms(text: Column, pattern: str = _TERM_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_mentions(text: Column, policy: RedactionPolicy) -> Column:
    """Return each mention's `entity` ID and the `terms` in its context window, which includes the mention."""

    def find_mentions(entity_type: EntityType) -> Column:
        def assign_entity_id(match: Column) -> Column:
            return match.withField(
                "value",
                F.concat(
                    F.lit(f"{entity_type.name}:"),
                    F.md5(entity_type.identity(match["value"])),
                ),
            )

        return F.transform(entity_type.find(text), assign_entity_id)

    def extract_contexts(mentions: Column, substring: SubstringFn) -> Column:
        def extract_context(mention: Column) -> Column:
            # Include one extra code point on each side to detect terms truncated at the window boundary.
            context = substring(
                F.greatest(mention["start"] - policy.reach, F.lit(0)),
                mention["end"] + policy.reach + 2,
            )
            return record(
                entity=mention["value"],
                terms=F.array_distinct(_extract_terms(context, _COMPLETE_TERM_PATTERN)),
            )

        return F.transform(mentions, extract_context)

    def extract_contexts_or_null(mentions: Column) -> Column:
        padded = F.concat(F.lit(" "), text, F.lit(" "))
        return F.when(
            F.size(mentions) > 0,
            with_substring_fn(
                padded, lambda substring: extract_contexts(mentions, substring)
            ),
        )

    return let(F.concat(*map(find_mentions, policy.kinds)), extract_contexts_or_null)


def _count_document_frequencies(
    texts: DataFrame, distinct_texts: DataFrame
) -> DataFrame:
    """Count the distinct texts containing each `term`. Weighting by 1 / copies avoids a shuffle to deduplicate texts."""
    duplicates = distinct_texts.where("copies > 1").select("digest", "copies")
    distinct_terms = F.array_distinct(
        F.transform(_extract_terms(F.col("text")), lambda term: F.lower(term))
    )
    return (
        join_groups(texts, duplicates, ["digest"], "left")
        .select(F.explode(distinct_terms).alias("term"), "copies")
        .groupBy("term")
        .agg(F.expr("bigint(rint(sum(1 / coalesce(copies, 1)))) AS n_term"))
    )


def _count_co_occurrences(
    distinct_texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """For each `entity` and `term`, count the texts that mention the entity and those where the two co-occur."""
    entities = distinct_texts.selectExpr(
        "explode(array_distinct(mentions.entity)) AS entity"
    )
    entity_counts = entities.groupBy("entity").agg(F.count("*").alias("n_entity"))
    mentions = distinct_texts.selectExpr(
        "xxhash64(digest) AS text_key", "inline(mentions)"
    )
    return (
        join_groups(
            mentions,
            entity_counts.where(F.col("n_entity") >= policy.min_support),
            ["entity"],
        )
        .selectExpr("entity", "n_entity", "text_key", "explode(terms) AS term")
        .groupBy("entity", "n_entity", F.lower("term").alias("term"))
        .agg(F.count_distinct("text_key").alias("n_both"))
    )


def _explode_generalisations(
    df: DataFrame, policy: RedactionPolicy, taxonomy: DataFrame | None
) -> DataFrame:
    """Explode each term into one row per `form`: the term itself at `level` 0, then increasingly broad forms."""
    stems = [
        F.when(F.length("term") > n, F.concat(F.substring("term", 1, n), F.lit("*")))
        for n in policy.stem_lengths
    ]
    broader = F.array(*stems).cast("array<string>")
    if taxonomy is not None:
        df = join_groups(df, taxonomy.select("term", "broader"), ["term"], "left")
        broader = F.coalesce("broader", broader)
    forms = df.select(
        "*", F.posexplode(F.concat(F.array("term"), broader)).alias("level", "form")
    )
    return forms.where("form IS NOT NULL").withColumn("is_term", F.col("level") == 0)


def _find_disclosing_forms(
    co_occurrences: DataFrame,
    doc_frequencies: DataFrame,
    n_texts: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return the forms that exceed the disclosure threshold for at least one entity.

    PMI > max_disclosure * IC exactly when the form's document frequency is below `crowd`, a cutoff set by the pair alone.
    Taking each form's maximum cutoff before the join leaves one row per form, even if it co-occurs with every entity.
    """
    min_safe_frequency = F.col("n_both") * F.pow(
        n_texts / F.col("n_entity"), 1 - policy.max_disclosure
    )
    worst_pairs = (
        co_occurrences.groupBy("form", "is_term", "entity", "n_entity")
        .agg(F.least(F.sum("n_both"), "n_entity").alias("n_both"))
        .where(F.col("n_both") >= policy.min_support)
        .groupBy("form", "is_term")
        .agg(
            F.max(
                F.struct(
                    min_safe_frequency.alias("crowd"), "entity", "n_entity", "n_both"
                )
            ).alias("worst")
        )
    )
    form_frequencies = doc_frequencies.groupBy("form", "is_term").agg(
        F.max("n_term").alias("n_form")
    )
    disclosure = f"1 + try_divide(ln(worst.n_both / n_form), ln({n_texts} / worst.n_entity)) AS disclosure"
    disclosing_forms = (
        worst_pairs.hint("shuffle_hash")
        .join(form_frequencies, ["form", "is_term"])
        .where("n_form < worst.crowd")
    )
    return disclosing_forms.selectExpr("form", "is_term", "worst.entity", disclosure)


def _build_redaction_spans(
    text: Column, hits: Column, policy: RedactionPolicy
) -> Column:
    """Build spans for all entities and for the terms whose index in the text (`number`) is listed in `hits`."""

    def build_span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
        start, end = match["start"], match["end"]
        return record(
            start=start,
            rank=F.lit(rank),
            end=end,
            kind=F.lit(kind),
            replacement=replacement,
        )

    def build_entity_spans(rank: int, entity_type: EntityType) -> Column:
        return F.transform(
            entity_type.find(text),
            lambda match: build_span(
                match, rank, entity_type.name, F.lit(f"[{entity_type.name.upper()}]")
            ),
        )

    def build_term_spans(matches: Column) -> Column:
        return F.transform(
            hits,
            lambda hit: build_span(
                matches[hit["number"]], len(policy.kinds), TERM_KIND, hit["replacement"]
            ),
        )

    def resolve_overlaps(spans: Column, running_max_end: Column) -> Column:
        def resolve_span(span: Column, index: Column) -> Column:
            # Fully redact a term that overlaps an entity, since its stem could leak part of that entity.
            is_term = span["kind"] == TERM_KIND
            overlaps = (span["start"] < running_max_end[index]) | (
                F.get(spans, index + 1)["start"] < span["end"]
            )
            replacement = F.when(is_term & overlaps, REDACTION_PLACEHOLDER).otherwise(
                span["replacement"]
            )
            resolved = record(
                kind=span["kind"],
                start=span["start"],
                end=span["end"],
                replacement=replacement,
            )
            return F.when(~is_term | (span["end"] > running_max_end[index]), resolved)

        return F.array_compact(F.transform(spans, resolve_span))

    term_spans = F.when(
        hits.isNotNull(), let(find_matches(text, _TERM_PATTERN), build_term_spans)
    ).otherwise(F.array().cast(_SPANS_SCHEMA))
    entity_spans = (
        build_entity_spans(rank, entity_type)
        for rank, entity_type in enumerate(policy.kinds)
    )
    return with_running_max_end(
        F.sort_array(F.concat(*entity_spans, term_spans)), resolve_overlaps
    )
