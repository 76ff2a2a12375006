"""Outlier detection, gap filling and interpolation for sensor time series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.columns import CHANNEL_COLUMNS, SENSOR_COLUMNS
from wearline.functions.arrays import safe_divide, append_columns
from wearline.operators.segments import SegmentBatch
from wearline.operators.series import Series
from wearline.operators.summaries import Summary

Z_LIMIT = 3.0
IQR_MULTIPLIER = 1.5
# Tolerance for threshold comparisons, so that floating-point error does not flag false outliers.
_MARGIN = 1e-9


def flag_outliers(
    series: Series,
    sensors: Sequence[str] = SENSOR_COLUMNS,
    z_limit: float = Z_LIMIT,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return the readings that are outliers within their own series.

    `by_z` flags an absolute z-score above `z_limit`, and `by_iqr` flags a value more than `iqr_multiplier`
    interquartile ranges outside the quartiles. Constant series have no outliers.
    """
    summary = Summary(series.keys, sensors, (25, 75))

    def flag_batch(batch: SegmentBatch) -> pa.RecordBatch:
        values = batch.matrix(sensors)
        statistics = summary.of(batch)
        mean, std, q1, q3 = (
            statistics[name][batch.segment] for name in ("mean", "std", "p25", "p75")
        )
        z_scores = safe_divide(values - mean, std)
        is_z_outlier = np.abs(z_scores) - z_limit > _MARGIN
        is_iqr_outlier = (
            np.maximum(q1 - values, values - q3) - iqr_multiplier * (q3 - q1) > _MARGIN
        )
        row_idx, sensor_idx = np.nonzero(is_z_outlier | is_iqr_outlier)
        columns = {
            "reading": values,
            "z_score": z_scores,
            "by_z": is_z_outlier,
            "by_iqr": is_iqr_outlier,
        }
        flagged = batch.at(row_idx, {}).append_column(
            "channel", pa.array(sensors).take(sensor_idx)
        )
        return append_columns(
            flagged, {name: x[row_idx, sensor_idx] for name, x in columns.items()}
        )

    return series.map_segments(flag_batch, sensors, given=[summary.of_long_series])


def align_cycles(
    series: Series,
    channels: Sequence[str] = CHANNEL_COLUMNS,
    label_col: str = "rul",
    max_gap: int = 25,
) -> DataFrame:
    """Insert rows for gaps of up to `max_gap` positions and forward-fill missing channel values.

    Longer gaps are treated as outages and left unfilled. Labels are never imputed.
    """

    def align_batch(batch: SegmentBatch) -> pa.RecordBatch:
        values = batch.matrix(channels)
        positions = batch.positions
        last_known = batch.fill_forward(batch.lag(values))
        gaps = np.diff(positions, prepend=positions[0]) - 1
        n_inserted = np.where(
            (batch.rows_before > 0) & (0 < gaps) & (gaps <= max_gap), gaps, 0
        )

        # Add one copy of each row for every position to insert immediately before it.
        n_copies = (n_inserted + 1) * batch.is_own
        row_idx = np.repeat(np.arange(len(batch)), n_copies)
        offsets = np.cumsum(n_copies)[row_idx] - 1 - np.arange(len(row_idx))
        is_inserted = offsets > 0
        filled = np.where(
            is_inserted[:, None] | np.isnan(values[row_idx]),
            last_known[row_idx],
            values[row_idx],
        )
        columns = {
            batch.order: (positions[row_idx] - offsets).astype(positions.dtype),
            "is_inserted": is_inserted,
            **dict(zip(channels, filled.T, strict=True)),
            label_col: np.where(is_inserted, np.nan, batch.column(label_col)[row_idx]),
        }
        return append_columns(batch.rows.select(batch.keys).take(row_idx), columns)

    return series.map_segments(align_batch, [*channels, label_col], lookback=1)


def despike_and_interpolate(
    series: Series,
    channels: Sequence[str] = CHANNEL_COLUMNS,
    despike_channels: Sequence[str] = SENSOR_COLUMNS,
    label_col: str = "rul",
    z_limit: float = Z_LIMIT,
) -> DataFrame:
    """Mask z-score outliers in `despike_channels`, then interpolate all missing values.

    Values are linearly interpolated between their nearest valid neighbors, or copied if only one
    side has a valid neighbor. `repaired` counts the channels filled in each row.
    """
    summary = Summary(series.keys, channels)

    def interpolate_batch(batch: SegmentBatch) -> pa.RecordBatch:
        values = batch.matrix(channels)
        statistics = summary.of(batch)
        z_scores = safe_divide(
            values - statistics["mean"][batch.segment], statistics["std"][batch.segment]
        )
        values[
            (np.abs(z_scores) - z_limit > _MARGIN) & np.isin(channels, despike_channels)
        ] = np.nan

        position = batch.positions[:, None].astype(float)
        points = np.hstack([values, np.where(np.isnan(values), np.nan, position)])
        left, left_pos = np.hsplit(batch.fill_forward(points), 2)
        right, right_pos = np.hsplit(batch.fill_backward(points), 2)
        interpolated = left + (right - left) * safe_divide(
            position - left_pos, right_pos - left_pos
        )
        filled = np.where(np.isnan(interpolated), np.fmax(left, right), interpolated)
        n_repaired = (np.isnan(values) & ~np.isnan(filled)).sum(axis=1, dtype=np.int32)
        columns = dict(zip(channels, filled.T, strict=True))
        return batch.per_row(
            {**columns, label_col: batch.column(label_col), "repaired": n_repaired}
        )

    return series.map_segments(
        interpolate_batch, [*channels, label_col], given=[summary.of_long_series]
    )
