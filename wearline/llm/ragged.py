"""NumPy helpers for ragged arrays, stored as a flat values array plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearline.functions.arrays import mix64

_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE_BYTE = 0x20
# A gather needs an 8-byte index per output byte, so run it in chunks of this size to limit memory use.
_GATHER_BYTES = 1 << 16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each of `positions`."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def min_per_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge those that share at least `overlap` positions."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), dtype=bool)
    is_new_span[1:] = max_ends[:-1] - starts[1:] < overlap
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside the spans, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each row of `data`, which may have any numeric dtype."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def as_binary(texts: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
    """Convert a string or binary column to a single binary array, replacing nulls with empty bytes."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return texts.cast(pa.binary()).fill_null(b"")


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and row offsets of a string or binary column."""
    texts = as_binary(texts)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_binary(texts).to_pylist()]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and row offsets of `texts`."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, texts)))


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each row's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


class SpanHasher:
    """Computes 64-bit polynomial hashes of arbitrary spans in a sequence of up to `size` unsigned integers."""

    def __init__(self, size: int):
        self._powers = np.cumprod(np.full(size, _HASH_BASE, dtype=np.uint64))
        self._inverses = np.cumprod(
            np.full(size + 1, pow(_HASH_BASE, -1, 1 << 64), dtype=np.uint64)
        )

    def __call__(
        self, codes: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        prefix_sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=prefix_sums[1:])
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])


class Bytes:
    """A batch of texts tokenized into bytes. Token indices are global to the batch."""

    TYPICAL_BYTES = 1

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = to_byte_buffer(texts)

    def codes(self) -> np.ndarray:
        """Return an unsigned integer code per token. Equal tokens have equal codes."""
        return self.data

    def place(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the given tokens in `data`."""
        return token_indices

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each token span. Equal token sequences produce equal bytes."""
        byte_starts = self.place(starts)
        sizes = self.place(ends) - byte_starts
        offsets = lengths_to_offsets(sizes)
        split_points = np.searchsorted(
            offsets, np.arange(_GATHER_BYTES, offsets[-1], _GATHER_BYTES)
        )
        index_chunks = map(
            ranges, np.split(byte_starts, split_points), np.split(sizes, split_points)
        )
        return to_binary_array(
            np.concatenate([self.data.take(indices) for indices in index_chunks]),
            offsets,
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the texts with the given token spans removed. Spans must be sorted and disjoint."""
        return _remove_byte_spans(self.data, self.offsets, starts, ends)


class WordBatch(Bytes):
    """A batch of texts tokenized into words by splitting on ASCII whitespace.

    In `data` each word is followed by exactly one space.
    """

    TYPICAL_BYTES = 5

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self._texts = as_binary(texts)
        padded, byte_offsets = to_byte_buffer(
            pc.binary_join_element_wise(self._texts, b"", b" ")
        )
        is_space = (padded == _SPACE_BYTE) | ((padded >= 0x09) & (padded <= 0x0D))
        follows_space = np.roll(is_space, 1)
        self._padded_starts = np.flatnonzero(follows_space & ~is_space)
        self.offsets = np.searchsorted(self._padded_starts, byte_offsets)
        keep_mask = ~(is_space & follows_space)
        self.data = padded[keep_mask]
        self._edges = np.concatenate([[0], np.flatnonzero(is_space[keep_mask]) + 1])
        self.data[self._edges[1:] - 1] = _SPACE_BYTE

    def array(self) -> pa.BinaryArray:
        """Return all words, each with its trailing space."""
        return to_binary_array(self.data, self._edges)

    def codes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        prefixes = np.ndarray(len(self.data), "<u8", padded, strides=1)[
            self._edges[:-1]
        ]
        sizes = np.diff(self._edges).astype(np.uint64)
        return mix64((prefixes << (64 - 8 * np.minimum(sizes, 8))) + sizes)

    def place(self, token_indices: np.ndarray) -> np.ndarray:
        return self._edges[token_indices]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the original texts with the given word spans and their trailing whitespace removed."""
        data, byte_offsets = to_byte_buffer(self._texts)
        rows = find_row_indices(self.offsets, starts)
        word_starts = np.append(self._padded_starts, len(data) + len(byte_offsets))
        return _remove_byte_spans(
            data,
            byte_offsets,
            word_starts[starts] - rows,
            np.minimum(word_starts[ends] - rows, byte_offsets[rows + 1]),
        )


def _remove_byte_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(
        data[~spans_to_mask(starts, ends, len(data))], offsets - removed_before
    )
