"""Encode text as token IDs using a `tokenizers` vocabulary file, tokenizing each distinct word only once."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wearline.llm import ragged

WORD_TOKENIZER = "word_bpe_49k.json"

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 64
_ID_LIST_TYPE = pa.list_(pa.uint32())
# Word-level and full-text encoding differ on this text if a tokenizer keeps whitespace or merges words with punctuation.
_TOKENIZER_TEST_TEXT = "The  Cat's\tnaïve idea:\nIt WORKS, 42 times... (really) at a1!"


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder) / name


class TokenEncoder:
    """Encodes texts as token IDs without adding special tokens. Nulls are treated as empty strings.

    If the tokenizer uses an end-of-word suffix and ignores whitespace, texts are encoded word by word using a
    bounded cache. Other tokenizers fall back to full-text encoding, as does any text that contains one
    of the tokenizer's special tokens.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            token.content.lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], _ID_LIST_TYPE)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[
            [
                idx
                for token, idx in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array([_TOKENIZER_TEST_TEXT])
        self.is_by_word = bool(suffix) and self._by_word(probe).equals(
            self._whole(probe)
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self.is_by_word:
            return self._whole(texts)
        lowercased = pc.ascii_lower(texts.fill_null(""))
        ids = self._by_word(texts)
        has_special = np.zeros(len(texts), dtype=bool)
        for token in self._special:
            has_special |= pc.match_substring(lowercased, token).to_numpy(
                zero_copy_only=False
            )
        if not has_special.any():
            return ids
        row_indices = np.where(
            has_special, len(texts) + np.cumsum(has_special) - 1, np.arange(len(texts))
        )
        return pa.concat_arrays([ids, self._whole(texts.filter(has_special))]).take(
            row_indices
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [encode([text])[0].ids for text in ragged.to_python_strings(texts)],
            _ID_LIST_TYPE,
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode word by word, preserving case: a combining mark may compose with only a letter's lowercase form."""
        batch = ragged.WordBatch(_separate_punctuation(texts))
        words, word_indices = ragged.distinct(batch.array())
        ids_per_word = self._recall(words).take(word_indices)
        return ragged.to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[batch.offsets]
        )

    def _recall(self, words: pa.BinaryArray) -> pa.ListArray:
        """Look up the token IDs of distinct words in the cache, encoding and caching any misses."""
        if len(self._known_words) > _MAX_CACHED_WORDS:
            self._known_words, self._known_ids = (
                self._known_words[:0],
                self._known_ids[:0],
            )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        ] = np.arange(len(self._known_words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_alpha = pc.match_substring_regex(
            words.take(misses).view(pa.string()), r"^\pL+ $"
        )
        alpha, non_alpha = (
            misses[mask.to_numpy(zero_copy_only=False)]
            for mask in (is_alpha, pc.invert(is_alpha))
        )
        cache_indices[np.concatenate([alpha, non_alpha])] = len(
            self._known_words
        ) + np.arange(len(misses))
        alpha = words.take(alpha)
        non_alpha = words.take(non_alpha)
        self._known_words = pa.concat_arrays([self._known_words, alpha, non_alpha])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._in_bulk(alpha), self._whole(non_alpha)]
        )
        return self._known_ids.take(cache_indices[:-1])

    def _in_bulk(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode alphabetic words in batches, then split the IDs at end-of-word tokens."""
        data, offsets = ragged.to_byte_buffer(words)
        ids = self._whole(
            ragged.to_binary_array(
                data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data))
            )
        ).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return (
            ragged.to_list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._whole(words)
        )


def _separate_punctuation(texts: pa.Array) -> pa.BinaryArray:
    """Insert a space before punctuation or a digit that follows a lowercase letter, so each part is cached separately."""
    data, offsets = ragged.to_byte_buffer(texts)
    candidates = np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A")))
    positions = (
        candidates[(data[candidates] >= ord("a")) & (data[candidates] <= ord("z"))] + 1
    )
    return ragged.to_binary_array(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )
