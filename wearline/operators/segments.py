"""Array operations over entire series, executed one segment at a time.

A `SegmentBatch` is a task's view of a `Series`. Its methods operate on matrices with one row per cycle
and one column per channel, and return series-wide results even though the task holds only part of a series.
To support this, `Series.map_segments` first runs a summary pass over the long series to record each
segment's contribution, propagates those across segments with a window function, and feeds the resulting
carries to the main pass. The input to a sum or fill therefore must not depend on another sum or fill.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearline.functions.arrays import (
    lists_to_matrix,
    get_group_indices,
    find_group_starts,
    append_columns,
)
from wearline.operators.running import WindowFrame, RunningAggregate

SEGMENT = "_segment"
IS_CONTEXT = "_context"
# Pack each row's values into one array, because Spark's Arrow writer has per-column overhead on every row.
VALUES = "_values"

# Side inputs are passed to a segment as extra rows with a topic, a null position and a (slot, number) pair.
SUMMARY_FIELDS = "_topic string, _slot bigint, _number double"

# How each kind of contribution is aggregated across the segments of a series.
CARRY_AGGREGATES = {
    "sum": RunningAggregate("sum", "_number", WindowFrame.BEFORE),
    "forward": RunningAggregate("nearest", "_number", WindowFrame.BEFORE),
    "backward": RunningAggregate("nearest", "_number", WindowFrame.AFTER),
    "max": RunningAggregate("max", "_number", WindowFrame.WHOLE),
}


class SegmentBatch:
    """A batch of complete segments, each sorted and deduplicated by position. NaN represents null.

    A segment may begin with context rows copied from earlier in the series; `is_own` is false for these.
    In the summary pass (`is_rehearsal`), only contributions are kept, so a computation may skip any work
    they do not depend on.
    """

    def __init__(
        self,
        batch: pa.RecordBatch,
        keys: Sequence[str],
        order: str,
        columns: Sequence[str],
        is_rehearsal: bool = False,
    ):
        segment_indices = get_group_indices(
            find_group_starts(batch, [*keys, SEGMENT]), batch.num_rows
        )
        is_side_input = batch.column(order).is_null().to_numpy(zero_copy_only=False)
        self._notes = batch.filter(is_side_input)
        self._note_segments = segment_indices[is_side_input]

        # Deduplicate by position, keeping the latest version, which is sorted first.
        data_indices = np.flatnonzero(~is_side_input)
        dedup_keys = pa.record_batch(
            {
                "a": segment_indices[data_indices],
                "b": batch.column(order).take(data_indices),
            }
        )
        latest_indices = data_indices[find_group_starts(dedup_keys, ["a", "b"])]

        self.keys = list(keys)
        self.order = order
        self.is_rehearsal = is_rehearsal
        self.rows = batch.take(latest_indices)
        self.segment = segment_indices[latest_indices]
        self.starts = np.flatnonzero(np.diff(self.segment, prepend=-1))
        self.ends = np.append(self.starts[1:], len(latest_indices))
        self.rows_before = np.arange(len(latest_indices)) - self.starts[self.segment]
        self.is_own = ~self.rows.column(IS_CONTEXT).to_numpy(zero_copy_only=False)
        self.positions = self.rows.column(order).to_numpy()
        self._columns = list(columns)
        self._values = lists_to_matrix(self.rows.column(VALUES), len(columns))
        self.contributions: dict[str, np.ndarray] = {}
        self.n_given = 0

    def __len__(self) -> int:
        return self.rows.num_rows

    def column(self, name: str) -> np.ndarray:
        return self._values[:, self._columns.index(name)]

    def matrix(self, columns: Sequence[str]) -> np.ndarray:
        """Return a copy of `columns` with shape (n_rows, n_columns)."""
        return self._values.take(
            [self._columns.index(name) for name in columns], axis=1
        )

    def own_parts(self, values: np.ndarray) -> list[np.ndarray]:
        """Split `values` into one array per segment, excluding context rows."""
        segment_sizes = np.bincount(self.segment[self.is_own])
        return np.split(values[self.is_own], np.cumsum(segment_sizes)[:-1])

    def lag(self, values: np.ndarray, offset: int = 1) -> np.ndarray:
        """Lag `values` by `offset` rows. The batch's lookback must be at least `offset`."""
        shifted = np.roll(values, offset, axis=0)
        shifted[self.rows_before < offset] = np.nan
        return shifted

    def running_sum(self, values: np.ndarray) -> np.ndarray:
        """Return the cumulative sum over each series, ignoring NaN."""
        sums = np.where(self.is_own[:, None] & ~np.isnan(values), values, 0.0)
        for start, end in zip(self.starts, self.ends, strict=True):
            np.cumsum(sums[start:end], axis=0, out=sums[start:end])
        carries = self._carry("sum", sums[self.ends - 1])
        return sums + np.where(np.isnan(carries), 0, carries)[self.segment]

    def series_max(self, values: np.ndarray) -> np.ndarray:
        """Return the series-wide maximum for each row."""
        segment_max = np.fmax.reduceat(
            np.where(self.is_own[:, None], values, np.nan), self.starts
        )
        return np.fmax(segment_max, self._carry("max", segment_max))[self.segment]

    def series_min(self, values: np.ndarray) -> np.ndarray:
        return -self.series_max(-values)

    def fill_forward(self, values: np.ndarray) -> np.ndarray:
        """Replace each NaN with the previous non-NaN value in the series, with no limit on gap size."""
        return self._fill(values, "forward", self.starts, self.ends - 1)

    def fill_backward(self, values: np.ndarray) -> np.ndarray:
        """Replace each NaN with the next non-NaN value in the series, with no limit on gap size."""
        return self._fill(values, "backward", self.ends - 1, self.starts)

    def given(self, topic: str, defaults: np.ndarray) -> np.ndarray:
        """Return each segment's side input values for `topic`, falling back to `defaults`."""
        result = np.array(defaults, dtype=np.float64, order="C")
        self.n_given += result.size
        if self._notes.num_rows:
            topic_mask = pc.equal(self._notes.column("_topic"), topic).to_numpy(
                zero_copy_only=False
            )
            slots, values = lists_to_matrix(self._notes.column(VALUES), 2)[topic_mask].T
            result.reshape(len(result), -1)[
                self._note_segments[topic_mask], slots.astype(int)
            ] = values
        return result

    def per_row(self, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        """Build a batch of keys, positions and `columns` for non-context rows. Input arrays must cover all rows."""
        output_indices = np.flatnonzero(self.is_own)
        if len(output_indices) < len(self):
            columns = {name: values[output_indices] for name, values in columns.items()}
        return self.at(output_indices, columns)

    def at(
        self, row_indices: np.ndarray, columns: dict[str, np.ndarray]
    ) -> pa.RecordBatch:
        """Build a batch of keys, positions and `columns` for `row_indices`. Input arrays must match its length."""
        return append_columns(
            self.rows.select([*self.keys, self.order]).take(row_indices), columns
        )

    def contributions_as_notes(self) -> list[pa.RecordBatch]:
        segment_keys = self.rows.select([*self.keys, SEGMENT]).take(self.starts)
        summary_batches = []
        for topic, values in self.contributions.items():
            segment_indices, slots = np.divmod(np.arange(values.size), values[0].size)
            batch = segment_keys.take(segment_indices).append_column(
                "_topic", pa.repeat(topic, len(slots))
            )
            summary_batches.append(
                append_columns(batch, {"_slot": slots, "_number": values.ravel()})
            )
        return summary_batches

    def _carry(self, kind: str, contribution: np.ndarray) -> np.ndarray:
        """Record each segment's contribution and return its carry from the other segments."""
        topic = f"{kind}:{len(self.contributions)}"
        self.contributions[topic] = contribution
        return self.given(topic, np.full(contribution.shape, np.nan))

    def _fill(
        self,
        values: np.ndarray,
        direction: str,
        first_indices: np.ndarray,
        last_indices: np.ndarray,
    ) -> np.ndarray:
        """Fill NaNs in `direction`. Values along an optional third axis are assumed to be missing together."""
        filled = np.atleast_3d(np.array(values, dtype=np.float64, order="C"))
        filled[~self.is_own] = np.nan
        is_missing = np.isnan(filled[..., 0])
        is_missing[first_indices] = False
        row_indices = np.arange(len(self), dtype=np.int32)[:, None]
        if direction == "forward":
            source_indices = np.maximum.accumulate(np.where(is_missing, 0, row_indices))
        else:
            source_indices = np.minimum.accumulate(
                np.where(is_missing, len(self), row_indices)[::-1]
            )[::-1]
        carries = self._carry(
            direction, filled[source_indices[last_indices], np.arange(filled.shape[1])]
        )
        if self.is_rehearsal:
            return filled.reshape(values.shape)
        rows, columns = np.nonzero(np.isnan(filled[..., 0]))
        filled[rows, columns] = local_fill_values = filled[
            source_indices[rows, columns], columns
        ]
        needs_carry = np.isnan(local_fill_values[:, 0])
        filled[rows[needs_carry], columns[needs_carry]] = carries[
            self.segment[rows[needs_carry]], columns[needs_carry]
        ]
        return filled.reshape(values.shape)
