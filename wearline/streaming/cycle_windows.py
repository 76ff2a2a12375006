"""A stateful operator that emits each window of consecutive cycles once all its cycles have arrived.

Messages may be arbitrarily late, and only the first arrival of a cycle is used, so state cannot be
expired with a watermark. It is kept small instead. State is keyed by engine and block of 1,024 cycles,
which also mitigates skew by spreading a high-volume engine over many tasks. It holds one bit per cycle
plus the messages near a missing cycle, since only those can still become part of a new window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wearline.columns import CHANNEL_COLUMNS
from wearline.functions.arrays import (
    split_batches_by_weight,
    find_group_starts,
    stack_windows,
    to_matrix,
    append_columns,
)
from wearline.session import limit_arrow_batches
from wearline.sources.tables import HAS_CYCLE_KEY

LIVE_ENGINE_KEY = ["dataset_id", "engine_id"]
# Sort columns that define arrival order; `arrived` is the arrival time in microseconds.
ARRIVAL_ORDER = ["arrived", "message_id"]

_BLOCK_BITS = 10
_BLOCK_KEY = [*LIVE_ENGINE_KEY, "block"]
_ENGINE_FIELDS = "dataset_id bigint, engine_id bigint"
_WINDOW_FIELDS = f"{_ENGINE_FIELDS}, cycle_no bigint, arrived bigint, message_id bigint"
_BATCH_WINDOWS = 2048
_MESSAGE_DTYPE = np.dtype(
    [(name, "i8") for name in ("cycle_no", *ARRIVAL_ORDER)]
    + [("channels", "f8", len(CHANNEL_COLUMNS))]
)


def emit_completed_windows(
    messages: DataFrame,
    length: int,
    window_fn: Callable[[np.ndarray], dict[str, np.ndarray]],
    result_schema: str,
) -> DataFrame:
    """Emit one row, exactly once, for each complete window of `length` consecutive cycles.

    Each row has the engine key, the last `cycle_no`, the `ARRIVAL_ORDER` columns of the message that completed the
    window, and the `result_schema` columns that `window_fn` computes from model inputs shaped (window, step, input).
    """
    if not 1 <= length <= 1 << _BLOCK_BITS:
        raise ValueError(f"The window length must lie from 1 to {1 << _BLOCK_BITS}")
    limit_arrow_batches(messages.sparkSession)

    def expand_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_weight(batches, "n_windows", _BATCH_WINDOWS):
            packed_blocks = zip(
                batch["messages"].to_pylist(), batch["starts"].to_pylist(), strict=True
            )
            windows = np.concatenate(
                [
                    stack_windows(
                        _decode(blob), np.frombuffer(starts, np.int64), length
                    )
                    for blob, starts in packed_blocks
                ]
            )
            last_arrival_idx = np.lexsort((windows["message_id"], windows["arrived"]))[
                :, -1
            ]
            last_arrivals = windows[np.arange(len(windows)), last_arrival_idx]
            metadata = {
                "cycle_no": windows["cycle_no"][:, -1],
                **{name: last_arrivals[name] for name in ARRIVAL_ORDER},
            }
            inputs = np.concatenate(
                [windows["cycle_no"][..., None], windows["channels"]], axis=2
            )
            engine_keys = batch.select(LIVE_ENGINE_KEY).take(
                np.arange(len(batch)).repeat(batch["n_windows"])
            )
            yield append_columns(engine_keys, metadata | window_fn(inputs))

    blocks_expr = (
        f"sequence(shiftright(cycle_no, {_BLOCK_BITS}),"
        f" shiftright(coalesce(try_add(cycle_no, {length - 1}), cycle_no), {_BLOCK_BITS}))"
    )
    return (
        messages.where(HAS_CYCLE_KEY)
        .selectExpr(
            *LIVE_ENGINE_KEY,
            f"explode({blocks_expr}) AS block",
            "cycle_no",
            "unix_micros(arrival_time) AS arrived",
            "message_id",
            *CHANNEL_COLUMNS,
        )
        .mapInArrow(_pack_by_block, f"{_ENGINE_FIELDS}, block bigint, messages binary")
        .groupBy(_BLOCK_KEY)
        .applyInPandasWithState(
            _BlockTracker(length).update,
            f"{_ENGINE_FIELDS}, n_windows bigint, messages binary, starts binary",
            "seen binary, waiting binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(expand_windows, f"{_WINDOW_FIELDS}, {result_schema}")
    )


def _decode(blob: bytes) -> np.ndarray:
    return np.frombuffer(blob, _MESSAGE_DTYPE)


def _pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate messages and pack them into one row per block before the shuffle."""
    for batch in filter(len, batches):
        batch = batch.sort_by(
            [(key, "ascending") for key in (*_BLOCK_KEY, "cycle_no", *ARRIVAL_ORDER)]
        )
        batch = batch.take(find_group_starts(batch, [*_BLOCK_KEY, "cycle_no"]))
        messages = np.empty(batch.num_rows, _MESSAGE_DTYPE)
        for name in ("cycle_no", *ARRIVAL_ORDER):
            messages[name] = batch.column(name).to_numpy()
        messages["channels"] = to_matrix(batch, CHANNEL_COLUMNS)
        starts = find_group_starts(batch, _BLOCK_KEY)
        blobs = [group.tobytes() for group in np.split(messages, starts[1:])]
        yield batch.select(_BLOCK_KEY).take(starts).append_column(
            "messages", pa.array(blobs)
        )


def deduplicate_messages(messages: np.ndarray) -> np.ndarray:
    """Return the first message to arrive for each cycle, sorted by cycle."""
    ordered = messages[
        np.lexsort([messages[name] for name in ("message_id", "arrived", "cycle_no")])
    ]
    return ordered[np.unique(ordered["cycle_no"], return_index=True)[1]]


@dataclass(frozen=True)
class _BlockTracker:
    """Tracks the windows that end in one block, so its state also covers the preceding `length - 1` cycles."""

    length: int

    def update(
        self,
        key: tuple[int, int, int],
        frames: Iterator[pd.DataFrame],
        state: GroupState,
    ) -> Iterator[pd.DataFrame]:
        """Update the block's state and yield its buffered messages with the start indices of newly completed windows."""
        *engine_key, block = key
        lookback = self.length - 1
        first_cycle = (int(block) << _BLOCK_BITS) - lookback
        n_cycles = (1 << _BLOCK_BITS) + lookback
        seen_bitmap, pending_blob = (
            state.get if state.exists else (bytes(n_cycles), b"")
        )
        was_seen = np.unpackbits(
            np.frombuffer(seen_bitmap, np.uint8), count=n_cycles
        ).astype(bool)

        buffered = _decode(pending_blob)
        for frame in frames:
            incoming = _decode(b"".join(frame["messages"]))
            unseen = incoming[~was_seen[incoming["cycle_no"] - first_cycle]]
            buffered = deduplicate_messages(np.concatenate([buffered, unseen]))
        offsets = buffered["cycle_no"] - first_cycle
        is_seen = was_seen.copy()
        is_seen[offsets] = True

        kernel = np.ones(self.length)
        was_complete, is_complete = (
            np.convolve(seen, kernel, "valid") == self.length
            for seen in (was_seen, is_seen)
        )
        is_needed = np.convolve(~is_complete, kernel) > 0
        state.update(
            (np.packbits(is_seen).tobytes(), buffered[is_needed[offsets]].tobytes())
        )

        starts = np.searchsorted(offsets, np.flatnonzero(is_complete & ~was_complete))
        if len(starts):
            yield pd.DataFrame(
                [(*engine_key, len(starts), buffered.tobytes(), starts.tobytes())],
                columns=[*LIVE_ENGINE_KEY, "n_windows", "messages", "starts"],
            )
