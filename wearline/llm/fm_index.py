"""A compressed FM-index (Ferragina and Manzini, 2000) over one shard, with vectorized batch queries."""

from __future__ import annotations

import numpy as np

from wearline.llm import ragged


class WaveletTree:
    """A sequence of integers below `2 ** depth`, stored as one bit vector per level in wavelet matrix layout.

    Ranges are arrays of shape (2, n), with start offsets in the first row and end offsets in the second.
    """

    def __init__(self, values: np.ndarray, depth: int):
        self._levels = []
        for shift in reversed(range(depth)):
            bits = (values >> shift & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.pad(packed, (0, 8 - len(packed) % 8 + 8)).view("<u8")
            block_ranks = ragged.lengths_to_offsets(np.bitwise_count(words)).astype(
                np.int32
            )
            self._levels.append(
                (shift, words, block_ranks, len(values) - int(block_ranks[-1]))
            )
            values = values[np.argsort(bits, kind="stable")]
        # Start offset of each value's occurrences at the leaf level.
        self._origins = np.zeros(1 << depth, dtype=np.int32)
        self._origins[:] = self.rank(
            np.arange(1 << depth), np.zeros((1, 1 << depth), dtype=np.int64)
        )[0]

    @property
    def n_bytes(self) -> int:
        return self._origins.nbytes + sum(
            words.nbytes + ranks.nbytes for _, words, ranks, _ in self._levels
        )

    def rank(self, values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before the start and before the end of its range."""
        for shift, words, block_ranks, n_zeros in self._levels:
            ones = _count_ones(words, block_ranks, ranges)
            ranges = (
                ranges - ones + (values >> shift & 1) * (n_zeros + 2 * ones - ranges)
            )
        return ranges - self._origins[values]

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range. Ranges must be non-empty."""
        min_values = np.zeros(ranges.shape[1], dtype=np.int64)
        for _, words, block_ranks, n_zeros in self._levels:
            ones = _count_ones(words, block_ranks, ranges)
            zeros = ranges - ones
            has_no_zero = zeros[0] == zeros[1]
            min_values = 2 * min_values + has_no_zero
            ranges = zeros + has_no_zero * (n_zeros + ones - zeros)
        return min_values


class FmIndex:
    """An index over texts of zero-based symbol IDs, where each text belongs to a document ID.

    The Burrows-Wheeler transform (BWT) is compressed to near its entropy by alphabet partitioning (Barbay
    et al., 2010): symbols are recoded by frequency, one wavelet tree stores the bit length of each code,
    and one tree per bit length stores the remaining bits. A final tree stores each suffix's document ID.
    Neither the texts nor their suffix array are stored.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, documents: np.ndarray):
        frequencies = np.bincount(symbols)
        # Code 1 is the end-of-text sentinel, and the most frequent symbol gets code 2.
        self._codes = np.empty(len(frequencies), dtype=np.int32)
        self._codes[np.argsort(-frequencies, kind="stable")] = np.arange(
            2, len(frequencies) + 2
        )
        text = np.insert(self._codes[symbols], offsets[1:], 1)
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._first_rows = ragged.lengths_to_offsets(np.bincount(text)).astype(np.int32)

        bwt = text[suffix_array - 1]
        widths = _floor_log2(bwt)
        max_width = int(widths.max())
        self._widths = WaveletTree(widths, max_width.bit_length())
        self._tails = [
            WaveletTree(bwt[widths == n] - (1 << n), n) for n in range(max_width + 1)
        ]
        doc_ids = np.repeat(documents, np.diff(offsets) + 1).astype(np.int32)
        self._documents = WaveletTree(
            doc_ids[suffix_array], int(documents.max()).bit_length()
        )

    @property
    def transform_bytes(self) -> int:
        """The size of the compressed BWT in bytes."""
        return self._widths.n_bytes + sum(tail.n_bytes for tail in self._tails)

    def match_lengths(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of each span's longest suffix that occurs in a document with ID below `doc_limits`.

        Backward search runs on all spans in lockstep, and stops for a span once its BWT range has no such document.
        `symbols` must use the same symbol IDs as the index.
        """
        lengths = np.zeros(len(starts), dtype=np.int64)
        active = np.flatnonzero(ends > starts)
        ranges = np.tile([[0], [self._size]], len(active))
        while len(active):
            ranges = self._prepend(
                self._codes[symbols[ends[active] - lengths[active] - 1]], ranges
            )
            found = (ranges[0] < ranges[1]) & (
                self._documents.minimum(ranges) < doc_limits[active]
            )
            lengths[active[found]] += 1
            still_active = found & (lengths[active] < ends[active] - starts[active])
            active = active[still_active]
            ranges = np.compress(still_active, ranges, axis=1)
        return lengths

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_limits: np.ndarray,
        skip: int = 0,
    ) -> np.ndarray:
        """Return the longest match length ending at each position of each span, excluding the first `skip`."""
        counts = ends - starts - skip
        span_ids = ragged.lengths_to_row_indices(counts)
        prefix_ends = ragged.ranges(starts + skip + 1, counts)
        lengths = prefix_ends - starts[span_ids]
        # If a span matches in full, so do all of its prefixes, and they need no separate search.
        needs_search = (
            self.match_lengths(symbols, starts, ends, doc_limits) < ends - starts
        )[span_ids]
        span_ids = span_ids[needs_search]
        lengths[needs_search] = self.match_lengths(
            symbols, starts[span_ids], prefix_ends[needs_search], doc_limits[span_ids]
        )
        return lengths

    def _prepend(self, codes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the BWT range of each pattern with its code prepended."""
        widths = _floor_log2(codes)
        ranges = self._widths.rank(widths, ranges)
        for width in np.flatnonzero(np.bincount(widths)):
            indices = np.flatnonzero(widths == width)
            ranges[:, indices] = self._tails[width].rank(
                codes[indices] - (1 << width), ranges.take(indices, axis=1)
            )
        return ranges + self._first_rows[codes]


def _count_ones(
    words: np.ndarray, block_ranks: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    blocks = positions >> 6
    low_bits_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
    return block_ranks.take(blocks) + np.bitwise_count(
        words.take(blocks) & low_bits_mask
    )


def _floor_log2(codes: np.ndarray) -> np.ndarray:
    """Return floor(log2) of each positive integer, which is the number of bits after its leading one."""
    return np.frexp(codes)[1] - 1


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Sentinels (code 1) rank by position, so comparisons never cross texts."""
    is_sentinel = text == 1
    ranks = np.where(is_sentinel, np.cumsum(is_sentinel), text + is_sentinel.sum())
    prefix_length = 1
    while True:
        base = int(ranks.max()) + 1
        ranks_per_key = max(2, 62 // base.bit_length())
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys * base + np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)
        if ranks[order[-1]] == len(text):
            return order
