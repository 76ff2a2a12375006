"""Encode text with a SentencePiece vocabulary using batched Viterbi search, and decode ids back to text.

For a unigram model the encoder finds the segmentation with the highest sum of piece scores (Kudo, 2018).
In a BPE model the scores are merge priorities, so the same search instead disallows transitions between
pieces that BPE merging would not leave adjacent. Both produce the same ids as the SentencePiece library.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wearline.llm import ragged
from wearline.llm.dataflow import add_columns
from wearline.llm.merge_order import MergeOrder

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_CODE_BITS = 21
_PAIR_BITS = 20
# Reserved trie nodes: the dead state (no match) and the root (empty string).
_DEAD, _EMPTY = 0, 1
# Sample text for detecting whitespace, character width or ligature normalization.
_NORMALIZER_TEST_TEXT = "A  Ａ\tﬁ "
# Words of at least _LONG_WORD characters are batched only if at least _FEW_WORDS have the same length.
_LONG_WORD, _FEW_WORDS = 64, 16
_CHARS_PER_BATCH = 1 << 14


class PieceModel:
    """The vocabulary of a serialized SentencePiece model, indexed for vectorized search.

    Every prefix of a piece is a node in a trie, stored as a sorted key array. Keys are collision-free:
    each packs the parent node's index with the code point of the prefix's last character.
    Supports unigram and BPE models; user-defined symbols are treated as ordinary pieces.
    """

    def __init__(self, proto: bytes):
        processor = SentencePieceProcessor(model_proto=proto)
        vocab = processor.id_to_piece(list(range(len(processor))))
        self._unknown_id = processor.unk_id()
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        unchanged = (self._prefix + _NORMALIZER_TEST_TEXT).replace(" ", _SPACE_MARK)
        self._normalizer = (
            None
            if processor.normalize(_NORMALIZER_TEST_TEXT) == unchanged
            else processor
        )

        pieces, surfaces = {}, []
        self._byte_ids = np.full(256, self._unknown_id, dtype=np.int32)
        for piece_id, token in enumerate(vocab):
            if processor.is_byte(piece_id):
                self._byte_ids[int(token[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(token[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(token.replace(_SPACE_MARK, " ").encode())
                if not processor.is_unused(piece_id):
                    pieces[token.replace(_SPACE_MARK, " ")] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())

        nodes = self._index(pieces)
        scores = processor.get_score(list(range(len(vocab))))
        if _is_unigram(processor):
            self._merge_order = None
            self._scores = np.where(
                self._ids >= 0, np.array(scores)[self._ids], -np.inf
            )
            self._unknown_score = (
                min(scores[piece_id] for piece_id in pieces.values()) - _UNKNOWN_PENALTY
            )
        else:
            self._merge_order = MergeOrder(
                {piece: scores[piece_id] for piece, piece_id in pieces.items()}, nodes
            )
            self._scores = np.where(self._merge_order.is_reachable, 0.0, -np.inf)
            self._unknown_score = 0.0

    def _index(self, pieces: dict[str, int]) -> dict[str, int]:
        """Build the trie and return the node index of every piece prefix and character."""
        self._longest = max(map(len, pieces))
        nodes = {"": _EMPTY}
        keys = [-2, -1]
        ids = [-1, -1]
        tokens = {*pieces, *"".join(pieces)}
        for length in range(1, self._longest + 1):
            prefixes = {token[:length] for token in tokens if len(token) >= length}
            for key, prefix in sorted(
                (nodes[p[:-1]] << _CODE_BITS | ord(p[-1]), p) for p in prefixes
            ):
                nodes[prefix] = len(keys)
                keys.append(key)
                ids.append(pieces.get(prefix, -1))
        self._keys, self._ids = np.array(keys), np.array(ids, dtype=np.int32)
        code_points, offsets = ragged.to_code_points(list(pieces))
        self._joinable = np.zeros(1 << _PAIR_BITS, dtype=bool)
        self._joinable[np.delete(_hash_char_pairs(code_points), offsets[1:-1] - 1)] = (
            True
        )
        return nodes

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the piece ids of each text, encoding each distinct word in the batch only once.

        Texts are split into words at boundaries that no piece can span, so splitting does not affect the result.
        """
        code_points, text_offsets = ragged.to_code_points(
            [self._normalized(text) for text in texts]
        )
        is_boundary = np.ones(len(code_points) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._joinable[_hash_char_pairs(code_points)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, word_indices = ragged.distinct(
            ragged.to_binary_array(code_points, boundaries)
        )
        data, offsets = ragged.to_byte_buffer(words)
        encoded = self._encode_words(data.view(np.uint32), offsets // 4).take(
            word_indices
        )
        ids = ragged.flat(encoded)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        repeats = (
            np.flatnonzero(
                (ids[1:] == self._unknown_id) & (ids[:-1] == self._unknown_id)
            )
            + 1
        )
        repeats = np.setdiff1d(repeats, offsets)
        return ragged.to_list_array(
            np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, treating null or out-of-range ids as unknown."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        data, byte_offsets = ragged.to_byte_buffer(self._surfaces.take(flat_ids))
        texts = ragged.to_binary_array(
            data, byte_offsets[ragged.lengths_to_offsets(ragged.list_lengths(ids))]
        )
        return [
            text.removeprefix(self._prefix) for text in ragged.to_python_strings(texts)
        ]

    def _normalized(self, text: str) -> str:
        if self._normalizer is not None:
            return self._normalizer.normalize(text).replace(_SPACE_MARK, " ")
        return text and self._prefix + text

    def _encode_words(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        ids_by_end = np.empty(len(code_points), dtype=np.int32)
        for indices in _group_indices_by_length(offsets):
            length, n_words = indices.shape
            if length < _LONG_WORD or n_words >= _FEW_WORDS:
                ids_by_end[indices] = self._viterbi(code_points[indices])
            else:
                ids_by_end[indices] = np.apply_along_axis(
                    self._viterbi_alone, 0, code_points[indices]
                )
        unknown = np.flatnonzero(ids_by_end == self._unknown_id)
        utf8_bytes, utf8_offsets = ragged.to_byte_buffer(
            pa.array(map(chr, code_points[unknown].tolist()), pa.string())
        )
        n_ids = (ids_by_end >= 0).astype(np.int64)
        n_ids[unknown] = np.diff(utf8_offsets)
        ids = np.repeat(ids_by_end, n_ids)
        starts = ragged.lengths_to_offsets(n_ids)
        ids[ragged.ranges(starts[unknown], n_ids[unknown])] = self._byte_ids[utf8_bytes]
        return ragged.to_list_array(ids, starts[offsets])

    def _viterbi(self, code_points: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character, or -1, for input of shape (length, n_words)."""
        length, n_words = code_points.shape
        words = np.arange(n_words)
        best = np.zeros((length + 1, n_words))
        # Backpointers: the width and trie node of the last piece on the best path to each position.
        widths = np.zeros(best.shape, dtype=np.int16)
        last_nodes = np.full(best.shape, _DEAD, dtype=np.int32)
        # Trie nodes of the substrings that end at the current character, longest first.
        nodes = np.empty((0, n_words), dtype=np.int64)
        for end in range(1, length + 1):
            while len(nodes) and not nodes[0].any():
                nodes = nodes[1:]
            nodes = self._extended(
                np.vstack([nodes, np.full(n_words, _EMPTY)]), code_points[end - 1]
            )
            starts = slice(end - len(nodes), end)
            scores = self._piece_scores(nodes) + best[starts]
            if self._merge_order is not None:
                is_candidate = scores > -np.inf
                allowed = self._merge_order.which_stay_apart(
                    last_nodes[starts][is_candidate], nodes[is_candidate]
                )
                scores[is_candidate] += np.where(allowed, 0.0, -np.inf)
            choice = scores.argmax(axis=0)
            best[end], widths[end], last_nodes[end] = (
                scores[choice, words],
                len(nodes) - choice,
                nodes[choice, words],
            )

        is_end = np.zeros(best.shape, dtype=bool)
        ends = np.full(n_words, length)
        while len(words):
            is_end[ends, words] = True
            ends = ends - widths[ends, words]
            words, ends = words[ends > 0], ends[ends > 0]
        return self._ids_at(is_end, last_nodes)

    def _viterbi_alone(self, code_points: np.ndarray) -> np.ndarray:
        """Run scalar Viterbi search on one long word, where each step is too small to benefit from vectorization."""
        best = array("d", [0.0]) + array("d", [-np.inf]) * len(code_points)
        widths = array("h", [0]) * len(best)
        last_nodes = array("i", [_DEAD]) * len(best)
        is_valid_pair = self._merge_order and lru_cache(1 << 16)(
            self._merge_order.stay_apart
        )
        for end, width, node, score in self._pieces_within(code_points):
            total = best[end - width] + score
            if total > best[end] and (
                is_valid_pair is None or is_valid_pair(last_nodes[end - width], node)
            ):
                best[end], widths[end], last_nodes[end] = total, width, node

        is_end = np.zeros(len(best), dtype=bool)
        end = len(code_points)
        while end:
            is_end[end] = True
            end -= widths[end]
        return self._ids_at(is_end, np.asarray(last_nodes))

    def _pieces_within(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (end, width, node, score) for each candidate piece in a word, ordered by end, then longest first."""
        for chunk_start in range(0, len(code_points), _CHARS_PER_BATCH):
            overlap = min(chunk_start, self._longest)
            chunk = code_points[chunk_start - overlap : chunk_start + _CHARS_PER_BATCH]
            nodes_by_width = [self._extended(np.full(len(chunk), _EMPTY), chunk)]
            while nodes_by_width[-1].any():
                nodes_by_width.append(
                    self._extended(np.append(_DEAD, nodes_by_width[-1][:-1]), chunk)
                )
            nodes = np.stack(nodes_by_width[::-1])[:, overlap:]
            scores = self._piece_scores(nodes)
            positions, rows = np.nonzero(scores.T > -np.inf)
            columns = (
                chunk_start + positions + 1,
                len(nodes) - rows,
                nodes[rows, positions],
                scores[rows, positions],
            )
            yield from zip(*(column.tolist() for column in columns), strict=True)

    def _piece_scores(self, nodes: np.ndarray) -> np.ndarray:
        """Return substring scores, longest first. A single character is always a candidate, even if unknown."""
        scores = self._scores[nodes]
        np.maximum(scores[-1], self._unknown_score, out=scores[-1])
        return scores

    def _ids_at(self, is_end: np.ndarray, last_nodes: np.ndarray) -> np.ndarray:
        ids = self._ids[last_nodes[1:]]
        return np.where(is_end[1:], np.where(ids < 0, self._unknown_id, ids), -1)

    def _extended(self, nodes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each trie node by one character in place and return the updated nodes."""
        is_active = nodes != _DEAD
        keys = (nodes << _CODE_BITS | code_points)[is_active]
        indices = np.searchsorted(self._keys, keys, side="right") - 1
        nodes[is_active] = np.where(self._keys[indices] == keys, indices, _DEAD)
        return nodes


def encode_pieces(
    df: DataFrame, model: PieceModel, text: str = "text", ids: str = "piece_ids"
) -> DataFrame:
    """Encode the `text` column as piece ids in the `ids` column, replacing that column if it exists.

    Nulls are preserved, empty strings produce empty arrays, and an empty DataFrame returns no rows.
    Out-of-vocabulary characters use byte fallback if the model supports it. So does the whitespace marker
    U+2581, which SentencePiece would convert to a space. Ties between segmentations are broken in favor of
    the longer last piece. Each text is held in memory on a single worker, regardless of its length.
    """

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            _propagate_nulls(batch[0], model.encode(ragged.to_python_strings(batch[0])))
        ]

    return add_columns(df, {"text": F.col(text)}, encode, f"`{ids}` array<int>")


def decode_pieces(
    df: DataFrame, model: PieceModel, ids: str = "piece_ids", text: str = "text"
) -> DataFrame:
    """Decode the `ids` column into the `text` column, replacing that column if it exists. Nulls are preserved.

    This is the exact inverse of `encode_pieces` if the model has byte fallback and does not normalize. An empty
    DataFrame returns no rows. Each text is held in memory on a single worker, regardless of its length.
    """

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            _propagate_nulls(batch[0], pa.array(model.decode(batch[0]), pa.string()))
        ]

    return add_columns(df, {"ids": F.col(ids)}, decode, f"`{text}` string")


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model via n-best encoding (unigram-only), as SentencePiece does not expose the model type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _propagate_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    if not inputs.null_count:
        return results
    return results.take(
        pa.array(
            np.arange(len(inputs)), mask=inputs.is_null().to_numpy(zero_copy_only=False)
        )
    )


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters to `_PAIR_BITS` bits."""
    return (code_points[:-1] * np.uint32(1021) + code_points[1:]) & np.uint32(
        (1 << _PAIR_BITS) - 1
    )


def _group_indices_by_length(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Group rows by length and yield each group's element indices with shape (length, n_rows)."""
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        yield offsets[:-1][lengths == length] + np.arange(length)[:, None]
