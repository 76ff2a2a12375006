"""Sliding windows over any series as table rows, for storage or external training.

A window is `length` consecutive rows of one series, regardless of gaps in its order column, and is
labeled by the next row. Fitting and scoring within this library use `models.window_set` instead,
which avoids duplicating each value `length` times.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.columns import INPUT_COLUMNS, WINDOW_LENGTH
from wearline.functions.arrays import stack_windows
from wearline.operators.segments import SegmentBatch
from wearline.operators.series import Series


def _minmax_scale_per_series(batch: SegmentBatch, values: np.ndarray) -> np.ndarray:
    low = batch.series_min(values)
    high = batch.series_max(values)
    return (values - low) / np.where(high > low, high - low, 1.0)


def build_sliding_windows(
    series: Series,
    length: int = WINDOW_LENGTH,
    stride: int = 1,
    self_scaled: bool = False,
    numbered: bool = False,
    inputs: Sequence[str] = tuple(INPUT_COLUMNS),
    label: str = "rul",
) -> DataFrame:
    """Return one row per window, keyed by the row that follows it.

    `window_values` holds the `inputs` of each row, oldest first, with nulls preserved.
    `y_true` is the next row's label, and `last_label` is the label of the window's last row. If
    `numbered` is set, `start_row` holds the window's start index in its series. If `self_scaled`
    is set, each input is min-max scaled per series.
    """
    if length < 1 or stride < 1:
        raise ValueError("The window length and the stride must be at least 1")

    def extract_windows(batch: SegmentBatch) -> pa.RecordBatch:
        values = batch.matrix(inputs)
        labels = batch.column(label)
        label_indices = np.flatnonzero(batch.is_own & (batch.rows_before >= length))
        columns = {}
        if stride > 1 or numbered:
            row_numbers = batch.running_sum(np.ones((len(batch), 1)))[:, 0]
            start_rows = row_numbers.astype(np.int64) - 1 - length
            label_indices = label_indices[start_rows[label_indices] % stride == 0]
            columns = {"start_row": start_rows[label_indices]} if numbered else {}
        if self_scaled:
            values = _minmax_scale_per_series(batch, values)
        windows = stack_windows(values, label_indices - length, length)
        columns |= {
            "y_true": labels[label_indices],
            "last_label": labels[label_indices - 1],
            "window_values": windows,
        }
        return batch.at(label_indices, columns)

    return series.map_segments(extract_windows, [*inputs, label], lookback=length)
