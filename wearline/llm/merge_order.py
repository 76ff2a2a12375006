"""BPE merge order expressed as a compatibility check on adjacent pieces.

BPE repeatedly merges the adjacent pair whose concatenation has the highest score, breaking ties leftmost first.
The result is the unique segmentation in which every adjacent pair is compatible: running BPE on just the pair's
characters yields the same two pieces. It can therefore be found by a left-to-right search that checks each new
piece against the previous one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from wearline.functions.arrays import mix64

_CACHE_SLOTS = 1 << 21


class MergeOrder:
    """Determines which pieces in `scores` can be adjacent, and which are reachable through BPE merges.

    `numbers` maps pieces and their characters to ids. Any other id represents a symbol that never merges,
    such as a start-of-word marker.
    """

    def __init__(self, scores: Mapping[str, float], numbers: Mapping[str, int]):
        self._scores = scores
        self._size = max(numbers.values()) + 1
        self._names = {
            piece_id: piece
            for piece, piece_id in numbers.items()
            if piece in scores or len(piece) == 1
        }
        self.is_reachable = np.zeros(self._size, dtype=bool)
        # Each step in a piece's merge sequence is (first part id, last part id, score of the next merge).
        steps = [(0, 0, -math.inf)]
        self._first_step = np.zeros(self._size, dtype=np.int32)
        for piece_id, piece in self._names.items():
            self._first_step[piece_id] = len(steps)
            steps += [
                (numbers[parts[0]], numbers[parts[-1]], score)
                for parts, score in self._merging(piece)
            ]
            self.is_reachable[piece_id] = steps[-1][0] == piece_id
        self._first_parts, self._last_parts, self._next_scores = map(
            np.array, zip(*steps, strict=True)
        )

        merges = [
            (numbers[piece[:split]] * self._size + numbers[piece[split:]], score)
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if numbers.get(piece[:split]) in self._names
            and numbers.get(piece[split:]) in self._names
        ]
        self._pairs, self._union_scores = map(
            np.array, zip((-1, -math.inf), *sorted(merges), strict=True)
        )

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two reachable pieces can be adjacent in a BPE segmentation."""
        pieces = [
            self._names[piece_id]
            for piece_id in (left, right)
            if piece_id in self._names
        ]
        *_, (parts, _) = self._merging("".join(pieces))
        return parts == pieces

    def which_stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of `stay_apart`. Recent results are stored in a fixed-size cache."""
        pair_keys = left.astype(np.int64) * self._size + right
        cache_slots = mix64(pair_keys.view(np.uint64)).view(np.int64) & (
            _CACHE_SLOTS - 1
        )
        entries = self._memory[cache_slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                unique_keys << 1 | self._replay(*np.divmod(unique_keys, self._size))
            )[inverse]
            self._memory[cache_slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    @cached_property
    def _memory(self) -> np.ndarray:
        return np.full(_CACHE_SLOTS, -1, dtype=np.int64)

    def _merging(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Run BPE on a short text, yielding (parts, next merge score) before each merge and after the last."""
        parts = list(text)
        while True:
            pair_scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(parts)
            ]
            best_score = max(pair_scores, default=-math.inf)
            yield parts, best_score
            if best_score == -math.inf:
                return
            idx = pair_scores.index(best_score)
            parts = [*parts[:idx], parts[idx] + parts[idx + 1], *parts[idx + 2 :]]

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces in each pair, checking that no cross-boundary merge takes priority."""
        is_compatible = np.ones(len(left), dtype=bool)
        active_pairs = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(active_pairs):
            boundary_keys = (
                self._last_parts[left] * self._size + self._first_parts[right]
            )
            merge_idx = np.searchsorted(self._pairs, boundary_keys, side="right") - 1
            boundary_score = np.where(
                self._pairs[merge_idx] == boundary_keys,
                self._union_scores[merge_idx],
                -np.inf,
            )
            left_score = self._next_scores[left]
            right_score = self._next_scores[right]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[active_pairs[merges_across]] = False
            active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
            active_pairs = active_pairs[active]
        return is_compatible
