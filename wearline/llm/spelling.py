"""Group spelling variants using blocked Gram matrices of letter counts.

A single insertion, deletion or substitution changes a word's letter-count vector by a squared distance of at
most two. Words of equal and adjacent lengths form a block. Multiplying the block's count matrix by its transpose
gives all pairwise distances, and the few candidate pairs within the threshold are verified letter by letter.

Each block covers a range of edit positions, initially all of them. An oversized block is split by halving its
range and, for each half, grouping the words that match outside it. This keeps blocks small regardless of
vocabulary size, and each pair at edit distance one is found in exactly one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.arrays import (
    get_group_indices,
    find_group_starts,
    rebatch_by_group,
)
from wearline.functions.scalar import ascii_lower
from wearline.llm import ragged
from wearline.llm.dataflow import ddl_to_arrow_schema, to_batch, make_temp_name
from wearline.llm.text_spans import let, find_matches, record, replace_spans
from wearline.operators.groups import join_groups, materialize_with_stats
from wearline.session import materialize

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
BLOCK_WORDS = 2048

# A block contains words of length `size` and `size + 1`, and covers edit positions in [`low`, `high`).
_BLOCK_KEYS = ["size", "low", "high", "frame"]
_AFFIX_HASH_SQL = "xxhash64(left(word, low), right(word, size - high))"
_NEIGHBORS_SCHEMA = "word string, n long, n_near long, best string, best_n long"
_MAX_SQUARED_DISTANCE = 2
# Letters share columns in larger alphabets, which never pushes a true match over the distance threshold.
_LETTER_COUNT_COLUMNS = 64
# Dot products are exact in float32 for words up to this length.
_MAX_SHORT_WORD_LENGTH = 2048
_TILE_WORDS = 128
_BATCH_WORDS = 8192
_LETTERS_PER_BATCH = 1 << 20


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and the ASCII-lowercased `word` for each maximal run of at least `min_length` `letters`.

    Null and empty texts yield no rows, and duplicate rows each count. Each text is loaded in full in one task.
    """
    tokens = F.regexp_extract_all("text", F.lit(_word_pattern(min_length, letters)), 0)
    return docs.select("doc_id", F.explode(tokens).alias("run")).selectExpr(
        "doc_id", f"{ascii_lower('run')} AS word"
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Map rare spellings to frequent ones, returning `word, form, root, n, n_near, form_n`.

    `occurrences` has one row per occurrence of a `word`; other columns and null words are ignored. The result has
    one row per word with at least `min_length` code points and frequency `n >= min_count`. `n_near` counts such
    words at edit distance one. The most frequent of them, with ties broken by code-point order, becomes the word's
    `form` if it is at least `dominance` times as frequent. `root` is the last word in the chain of forms. Empty
    input returns no rows.
    """
    if dominance <= 1 or min_length < 1:
        raise ValueError(
            "dominance must exceed 1, or forms could run in a circle, and min_length must be positive"
        )
    word_counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    blocks = assign_blocks(
        materialize(word_counts.where(F.col("n") >= min_count)), min_length, block_words
    )
    arrow_schema = ddl_to_arrow_schema(_NEIGHBORS_SCHEMA)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_batch(_find_neighbors(batch, dominance), arrow_schema)
            for batch in rebatch_by_group(batches, _BLOCK_KEYS, _BATCH_WORDS)
        )

    most_frequent_sql = (
        "min(struct(-best_n AS rarity, best)) FILTER (WHERE best IS NOT NULL) AS top"
    )
    word_forms = materialize(
        blocks.repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(_BLOCK_KEYS)
        .mapInArrow(search_partition, _NEIGHBORS_SCHEMA)
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), F.expr(most_frequent_sql))
        .selectExpr("word", "top.best AS form", "n", "n_near", "-top.rarity AS form_n")
    )
    with_roots = join_groups(word_forms, _resolve_roots(word_forms), ["form"], "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def correct_spelling(
    docs: DataFrame,
    variants: DataFrame | None = None,
    min_length: int = MIN_LENGTH,
    letters: str = LATIN_LETTERS,
) -> DataFrame:
    """Replace each spelling variant with its root, adding or overwriting `respelt_text` and `corrections`.

    `variants` is the output of `group_variants` and is computed from `docs` by default. Rare words may be spelled
    correctly, so filter `variants` first if false positives matter. Each correction has a `start` and exclusive `end`
    in code points, the `original` and the `replacement`. If the original is uppercase or capitalized, the same casing
    is applied to the replacement's ASCII letters.

    All rows are returned, including duplicates, and empty input returns no rows. Text with no variants, including null
    or empty text, is unchanged. In all other text, invalid UTF-8 bytes become U+FFFD. Each text is loaded in full in
    one task, regardless of length.
    """
    if variants is None:
        variants = group_variants(
            extract_word_occurrences(docs, min_length, letters), min_length
        )
    text = F.make_valid_utf8("text")
    pattern = _word_pattern(min_length, letters)
    digest_col = make_temp_name()
    matches_col = make_temp_name()
    hashed_docs = docs.withColumn(
        digest_col, F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
    )
    tokens = hashed_docs.select(
        digest_col,
        F.posexplode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias(
            "number", "run"
        ),
    )
    roots = variants.where("root != word").select("word", "root")
    matched_tokens = join_groups(
        tokens.withColumn("word", F.expr(ascii_lower("run"))), roots, ["word"]
    )
    matches_by_text = matched_tokens.groupBy(digest_col).agg(
        F.sort_array(F.collect_set(F.struct("number", "root"))).alias(matches_col)
    )

    def build_corrections(words: Column) -> Column:
        return F.transform(
            matches_col,
            lambda match: _build_correction(words[match["number"]], match["root"]),
        )

    has_variants = F.col(matches_col).isNotNull()
    return (
        join_groups(
            hashed_docs.select(digest_col, F.struct("*").alias("row")),
            matches_by_text,
            [digest_col],
            "left",
        )
        .select("row.*", matches_col)
        .withColumn(
            "corrections",
            F.when(
                has_variants, let(find_matches(text, pattern), build_corrections)
            ).otherwise(F.array()),
        )
        .withColumn(
            "respelt_text",
            F.when(has_variants, replace_spans(text, F.col("corrections"))).otherwise(
                F.col("text")
            ),
        )
        .drop(digest_col, matches_col)
    )


def assign_blocks(
    words: DataFrame, min_length: int = MIN_LENGTH, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Expand materialized `word, n` rows to one row per block assignment, keyed by `size, low, high, frame`.

    Blocks have at most `block_words` words, except single-position blocks, which are bounded by the alphabet size.
    """
    sizes_sql = "explode(array(length(word) - 1, length(word))) AS size"
    assignments = words.selectExpr("word", "n", sizes_sql).where(
        F.col("size") >= min_length
    )
    assignments = assignments.selectExpr(
        "*", "0 AS low", "size + 1 AS high", "0L AS frame", "true AS is_new"
    )
    split_ranges_sql = "array(array(low, shiftright(low + high, 1)), array(shiftright(low + high, 1), high))"
    while True:
        block_counts = (
            assignments.where("is_new AND high - low > 1").groupBy(_BLOCK_KEYS).count()
        )
        oversized_blocks = materialize_with_stats(
            block_counts.where(F.col("count") > block_words)
        )
        if not oversized_blocks["n_rows"]:
            return assignments.drop("is_new")
        assignments = (
            join_groups(assignments, oversized_blocks.rows, _BLOCK_KEYS, "left")
            .selectExpr(
                "*",
                f"explode(if(count IS NULL, array(array(low, high)), {split_ranges_sql})) AS places",
            )
            .selectExpr(
                "word",
                "n",
                "size",
                "places[0] AS low",
                "places[1] AS high",
                "count IS NOT NULL AS is_new",
            )
            .withColumn("frame", F.expr(_AFFIX_HASH_SQL))
        )


def _word_pattern(min_length: int, letters: str) -> str:
    return f"[{letters}]{{{min_length},}}+"


def _build_correction(word: Column, root: Column) -> Column:
    original = word["value"]
    uppercase_root = F.translate(root, ascii_lowercase, ascii_uppercase)
    replacement = (
        F.when(original.rlike("[A-Z]") & ~original.rlike("[a-z]"), uppercase_root)
        .when(
            original.rlike("^[A-Z]"),
            F.overlay(root, F.substring(uppercase_root, 1, 1), 1),
        )
        .otherwise(root)
    )
    return record(
        start=word["start"], end=word["end"], original=original, replacement=replacement
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Use pointer jumping to resolve the `root` of each `form` that itself maps to another form.

    Chains are short because the word frequency grows at every step.
    """
    edges = word_forms.where("form IS NOT NULL")
    forms = edges.selectExpr("form AS word").distinct().hint("shuffle_hash")
    state = materialize_with_stats(
        edges.join(forms, "word", "left_semi").selectExpr("word", "form AS root"),
        n_moved="count(*)",
    )
    while state["n_moved"]:
        parents = state.rows.select("word", "root")
        with_grandparents = join_groups(
            parents, parents.toDF("root", "further"), ["root"], "left"
        )
        state = materialize_with_stats(
            with_grandparents.withColumn("root", F.coalesce("further", "root")),
            n_moved="count(further)",
        )
    return state.rows.selectExpr("word AS form", "root")


def _find_neighbors(
    batch: pa.RecordBatch, dominance: int
) -> list[pa.Array | np.ndarray]:
    """Compute the `_NEIGHBORS_SCHEMA` columns for a batch of complete blocks.

    Each word is always emitted by its first block, even if it has no neighbors.
    """
    code_points, offsets = ragged.to_code_points(
        ragged.to_python_strings(batch["word"])
    )
    frequencies, size, low, high = (
        batch[name].to_numpy() for name in ("n", "size", "low", "high")
    )
    lengths = np.diff(offsets)
    verified_pairs = [np.empty((2, 0), dtype=np.int64)]
    for pairs in _iter_candidate_pairs(
        _letter_counts(code_points, lengths), find_group_starts(batch, _BLOCK_KEYS)
    ):
        pairs = np.where(lengths[pairs[0]] <= lengths[pairs[1]], pairs, pairs[::-1])
        pairs = pairs[:, lengths[pairs[0]] == size[pairs[0]]]
        edit_positions = _find_edit_positions(code_points, offsets, *pairs)
        verified_pairs.append(
            pairs[
                :, (low[pairs[0]] <= edit_positions) & (edit_positions < high[pairs[0]])
            ]
        )
    pairs = np.concatenate(verified_pairs, axis=1)
    word_idx = pairs.ravel()
    neighbor_idx = pairs[::-1].ravel()

    frequency_order = (
        pc.sort_indices(batch, [("n", "descending"), ("word", "ascending")])
        .to_numpy()
        .astype(np.int64)
    )
    is_dominant = frequencies[neighbor_idx] >= dominance * frequencies[word_idx]
    best_ranks = ragged.min_per_group(
        np.argsort(frequency_order)[neighbor_idx[is_dominant]],
        word_idx[is_dominant],
        len(batch),
    )
    neighbor_counts = np.bincount(word_idx, minlength=len(batch))
    output_idx = np.flatnonzero(
        (neighbor_counts > 0) | ((lengths == size) & (low == 0))
    )
    best_idx = pa.array(
        frequency_order.take(best_ranks[output_idx], mode="clip"),
        mask=best_ranks[output_idx] >= len(batch),
    )
    return [
        batch["word"].take(output_idx),
        frequencies[output_idx],
        neighbor_counts[output_idx],
        batch["word"].take(best_idx),
        batch["n"].take(best_idx),
    ]


def _letter_counts(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the letter-count matrix, with words as rows and letters as columns."""
    alphabet, letter_ids = ragged.distinct(pa.array(code_points))
    n_columns = min(len(alphabet), _LETTER_COUNT_COLUMNS)
    counts = np.bincount(
        ragged.lengths_to_row_indices(lengths) * n_columns + letter_ids % n_columns,
        minlength=len(lengths) * n_columns,
    )
    return counts.reshape(-1, n_columns).astype(
        np.float32 if lengths.max() <= _MAX_SHORT_WORD_LENGTH else np.float64
    )


def _iter_candidate_pairs(
    counts: np.ndarray, block_starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield same-block row pairs within the distance threshold, as one (2, n_pairs) array per Gram matrix tile."""
    block_ends = np.append(block_starts[1:], len(counts))[
        get_group_indices(block_starts, len(counts))
    ]
    squared_norms = np.square(counts).sum(axis=1)
    for tile_start in range(0, len(counts), _TILE_WORDS):
        rows = slice(tile_start, tile_start + _TILE_WORDS)
        columns = slice(tile_start, block_ends[rows][-1])
        squared_distances = (-2 * counts[rows]) @ counts[columns].T
        squared_distances += squared_norms[rows, None]
        squared_distances += squared_norms[columns]
        pairs = tile_start + np.array(
            np.divmod(
                np.flatnonzero(squared_distances <= _MAX_SQUARED_DISTANCE),
                squared_distances.shape[1],
            )
        )
        yield pairs[:, (pairs[0] < pairs[1]) & (pairs[1] < block_ends[pairs[0]])]


def _find_edit_positions(
    code_points: np.ndarray,
    offsets: np.ndarray,
    shorter_idx: np.ndarray,
    longer_idx: np.ndarray,
) -> np.ndarray:
    """Return the first differing position for each pair of distinct words, or -1 if their edit distance is not one."""
    lengths = offsets[shorter_idx + 1] - offsets[shorter_idx]
    edit_positions = np.empty(len(shorter_idx), dtype=np.int64)
    for length in np.unique(lengths):
        same_length_idx = np.flatnonzero(lengths == length)
        char_offsets = np.arange(length)
        for pair_idx in np.array_split(
            same_length_idx, len(same_length_idx) * length // _LETTERS_PER_BATCH + 1
        ):
            letters = code_points[offsets[shorter_idx[pair_idx], None] + char_offsets]
            prefix_matches = (
                letters
                == code_points[offsets[longer_idx[pair_idx], None] + char_offsets]
            )
            suffix_matches = (
                letters
                == code_points[
                    offsets[longer_idx[pair_idx] + 1, None] - length + char_offsets
                ]
            )
            prefix_lengths, suffix_lengths = (
                np.where(matches.all(axis=1), length, matches.argmin(axis=1))
                for matches in (prefix_matches, suffix_matches[:, ::-1])
            )
            is_single_edit = (
                prefix_lengths + suffix_lengths
                >= offsets[longer_idx[pair_idx] + 1] - offsets[longer_idx[pair_idx]] - 1
            )
            edit_positions[pair_idx] = np.where(is_single_edit, prefix_lengths, -1)
    return edit_positions
