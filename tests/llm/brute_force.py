"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter

import xxhash

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_measures(text: str | None) -> tuple[int, int, int, int, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fingerprint(text: str | None, width: int = 3) -> int:
    words = words_of((text or "").translate(_ASCII_LOWER_TABLE))
    shingles = (
        [words[i : i + width] for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def repeated_byte_flags(texts: list[str | None], width: int) -> list[list[bool]]:
    """Flag each byte covered by a `width`-byte substring seen earlier. `texts` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        flags = [False] * len(data)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                flags[start : start + width] = [True] * width
            seen.add(data[start : start + width])
        results.append(flags)
    return results


def repeated_word_flags(texts: list[str | None], width: int) -> list[list[bool]]:
    """Flag each word covered by an n-gram seen in an earlier text. `texts` must be in corpus order."""
    seen, results = set(), []
    for words in map(words_of, texts):
        flags = [False] * len(words)
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                flags[start : start + width] = [True] * width
        seen.update(ngrams)
        results.append(flags)
    return results


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]
