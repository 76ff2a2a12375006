"""Arrow and NumPy helpers that run on executors. Arrow nulls map to NaN."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a matrix of shape (rows, columns)."""
    vectors = [batch.column(name).to_numpy(zero_copy_only=False) for name in columns]
    return np.stack(vectors, axis=1, dtype=np.float64)


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert a column of lists, each of length `width`, to a matrix of shape (rows, width)."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to a primitive Arrow array, or an N-D array to one flattened list per row."""
    flat_values = values.ravel()
    flat_array = pa.array(flat_values)
    if flat_values.dtype.kind == "f":
        # Building the validity bitmap directly is several times faster than Arrow's NaN detection.
        validity_bitmap = pa.py_buffer(
            np.packbits(~np.isnan(flat_values), bitorder="little")
        )
        flat_array = pa.Array.from_buffers(
            flat_array.type, len(flat_array), [validity_bitmap, flat_array.buffers()[1]]
        )
    if values.ndim == 1:
        return flat_array
    width = int(np.prod(values.shape[1:]))
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * width, flat_array
    )


def append_columns(
    batch: pa.RecordBatch, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Return `batch` with each array appended as a new column."""
    for name, values in columns.items():
        batch = batch.append_column(name, to_arrow(values))
    return batch


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning NaN where the denominator is zero."""
    return numerator / np.where(denominator == 0, np.nan, denominator)


def divide_unchecked(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise without warnings. A nonzero value divided by zero is infinite."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return numerator / denominator


def nan_to_zero(values: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), 0.0, values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that similar inputs hash far apart."""
    values = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 29)


def split_batches_by_weight(
    batches: Iterable[pa.RecordBatch], weight_col: str, target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices in which `weight_col` sums to about `target_weight`, dropping rows without a positive weight."""
    for batch in batches:
        batch = batch.filter(batch.column(weight_col).to_numpy() > 0)
        slice_ids = np.cumsum(batch.column(weight_col).to_numpy()) // target_weight
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal `keys`, which must be non-null."""
    is_start = np.zeros(batch.num_rows, dtype=bool)
    is_start[:1] = True
    for key in keys:
        column = batch.column(key)
        is_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input to about `size` rows per batch without splitting a group across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in (
        source.slice(offset, size)
        for source in batches
        for offset in range(0, len(source), size)
    ):
        last_start = find_group_starts(batch, keys)[-1]
        if last_start > 0 or (
            pending and pending[0].select(keys)[:1] != batch.select(keys)[:1]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)


def get_group_indices(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the group index of each row, given the start offset of each group."""
    return np.repeat(np.arange(len(starts)), np.diff(starts, append=n_rows))


def stack_windows(rows: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a window of `length` rows from each start offset, with shape (windows, length, columns)."""
    return np.take(rows, starts[:, None] + np.arange(length), axis=0)
