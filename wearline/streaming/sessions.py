"""A stateful operator that sessionizes each engine's messages by event time.

Event time cannot drive the watermark: one engine with a fast clock would advance it past the valid messages
of all others. The watermark tracks arrival time instead, which bounds event time through the maximum allowed
delay. Once arrival time passes a session's last event by the gap plus that delay, no more messages can join it.
A timeout then closes the session and evicts its state, even if the engine never sends again.

An open session stores its cycles as contiguous ranges, and only the messages that can still be in its last window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wearline.functions.arrays import lists_to_matrix, find_group_starts
from wearline.functions.scalar import all_not_null, array, quoted
from wearline.models.base import ArrayModel
from wearline.streaming.cycle_windows import (
    ARRIVAL_ORDER,
    LIVE_ENGINE_KEY,
    deduplicate_messages,
)

OPEN = "open"
SILENT = "silent"
ABSORBED = "absorbed"

_MICROS_PER_HOUR = 3600 * 10**6
_INTEGER_COLUMNS = ("event", "cycle_no", *ARRIVAL_ORDER)
_ENGINE_FIELDS = "dataset_id bigint, engine_id bigint"
_SESSION_COLUMN_TYPES = {
    "status": "string",
    "first_event": "bigint",
    "last_event": "bigint",
    "cycles": "bigint",
    "last_cycle": "bigint",
    "y_pred": "double",
}
_STATE_SCHEMA = "first_events array<bigint>, last_events array<bigint>, runs array<binary>, messages array<binary>"


@dataclass(frozen=True)
class SessionConfig:
    """Inactivity longer than `gap_hours` ends a session. A message delayed by more than `max_delay_hours` is late."""

    gap_hours: float = 8
    max_delay_hours: float = 24

    def __post_init__(self) -> None:
        if min(self.gap_hours, self.max_delay_hours) < 0:
            raise ValueError("The gap and the delay must not be negative")

    @property
    def gap(self) -> int:
        """The session gap in microseconds, the unit used for timestamps in this module."""
        return round(self.gap_hours * _MICROS_PER_HOUR)

    @property
    def silence(self) -> int:
        """The session timeout: how far arrival time may pass the last event before the session becomes SILENT."""
        return self.gap + round(self.max_delay_hours * _MICROS_PER_HOUR)

    @property
    def reason(self) -> str:
        """SQL expression for a staged message's rejection reason, or null if it is accepted.

        A message is `backdated` if it arrived on time but its file landed so late that its session may have closed.
        """
        deadline_expr = f"unix_micros(event_time) + {self.silence - self.gap}"
        return f"""
            CASE WHEN NOT ({all_not_null(["engine_id", "cycle_no", "event_time"])}) THEN 'unusable'
                 WHEN unix_micros(arrival_time) > {deadline_expr} THEN 'late'
                 WHEN unix_micros(taken_at) > {deadline_expr} THEN 'backdated' END"""


def sessionize(
    messages: DataFrame, model: ArrayModel, config: SessionConfig
) -> DataFrame:
    """Sessionize staged telemetry. Each batch emits one row per session for engines with new messages or a timeout.

    A session is identified by its engine and `first_event`. Its `status` is OPEN, SILENT (emitted exactly once),
    or ABSORBED when it has been merged into a session that starts earlier.
    """
    tracker = _SessionTracker(model, config)
    flagged = messages.selectExpr(
        *LIVE_ENGINE_KEY,
        "unix_micros(event_time) AS event",
        "cycle_no",
        "unix_micros(taken_at) AS arrived",
        "message_id",
        f"{array(f'double({quoted(name)})' for name in model.shape.inputs)} AS inputs",
        f"({config.reason}) IS NULL AS is_accepted",
    )
    output_schema = ", ".join(
        [_ENGINE_FIELDS, *map(" ".join, _SESSION_COLUMN_TYPES.items())]
    )
    return (
        flagged.mapInArrow(
            tracker.bundle, f"{_ENGINE_FIELDS}, messages binary, clock bigint"
        )
        # Spark drops rows at the watermark, which starts at zero, so keep `clock` just ahead of it.
        .withColumn("clock", F.expr("timestamp_micros(greatest(clock, 1000))"))
        .withWatermark("clock", "1 millisecond")
        .groupBy(LIVE_ENGINE_KEY)
        .applyInPandasWithState(
            tracker.update,
            output_schema,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumns(
            {name: F.timestamp_micros(name) for name in ("first_event", "last_event")}
        )
    )


class _Session(NamedTuple):
    """The state of one session.

    `runs` holds the first and last cycle of each contiguous range. `messages` holds the first message to
    arrive for each cycle, sorted by cycle.
    """

    first_event: int
    last_event: int
    runs: np.ndarray
    messages: np.ndarray

    @classmethod
    def joined(cls, sessions: list[_Session]) -> _Session:
        runs = np.concatenate([session.runs for session in sessions])
        run_starts, run_ends = np.sort(runs, axis=0).T
        gap_indices = np.flatnonzero(run_starts[1:] - 1 > run_ends[:-1])
        runs = np.column_stack(
            [
                run_starts[np.append(0, gap_indices + 1)],
                run_ends[np.append(gap_indices, -1)],
            ]
        )
        messages = deduplicate_messages(
            np.concatenate([session.messages for session in sessions])
        )
        return cls(
            sessions[0].first_event,
            max(session.last_event for session in sessions),
            runs,
            messages,
        )

    @property
    def is_complete(self) -> np.ndarray:
        return ~np.isnan(self.messages["inputs"]).any(axis=1)

    def last_window(self, length: int, is_valid: np.ndarray) -> int | None:
        """Return the start index in `messages` of the last window of `length` consecutive valid cycles, if any."""
        valid_indices = np.flatnonzero(is_valid)
        cycles = self.messages["cycle_no"][valid_indices]
        end_cycles = cycles[length - 1 :]
        starts = np.flatnonzero(end_cycles - cycles[: len(end_cycles)] == length - 1)
        return valid_indices[starts[-1]] if len(starts) else None


@dataclass(frozen=True)
class _SessionTracker:
    model: ArrayModel
    rules: SessionConfig

    @property
    def _message(self) -> np.dtype:
        return np.dtype(
            [
                *((name, "i8") for name in _INTEGER_COLUMNS),
                ("inputs", "f8", (len(self.model.shape.inputs),)),
            ]
        )

    def bundle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack messages into one row per engine before the shuffle. Rejected messages still advance `clock`."""
        for raw_batch in filter(len, batches):
            batch = raw_batch.filter(raw_batch["is_accepted"]).sort_by(
                [(key, "ascending") for key in LIVE_ENGINE_KEY]
            )
            messages, starts = np.empty(len(batch), self._message), find_group_starts(
                batch, LIVE_ENGINE_KEY
            )
            for name in _INTEGER_COLUMNS:
                messages[name] = batch[name].to_numpy()
            messages["inputs"] = lists_to_matrix(
                batch["inputs"], len(self.model.shape.inputs)
            )
            blobs = [group.tobytes() for group in np.split(messages, starts[1:])]
            engine_keys = {
                key: batch[key].take(starts) if len(batch) else [0]
                for key in LIVE_ENGINE_KEY
            }
            max_arrival = pa.repeat(pc.max(raw_batch["arrived"]), len(blobs))
            yield pa.record_batch(
                {**engine_keys, "messages": blobs, "clock": max_arrival}
            )

    def update(
        self, key: tuple[int, int], frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            [self._decoded(*fields) for fields in zip(*state.get, strict=True)]
            if state.exists
            else []
        )
        blobs = (
            blob
            for frame in frames
            for blob in frame["messages"]
            if not state.hasTimedOut
        )
        incoming = np.frombuffer(b"".join(blobs), self._message)
        sessions = self._merged([*previous, *self._sessions_of(incoming)])

        watermark_ms = state.getCurrentWatermarkMs()
        now = incoming["arrived"].max(
            initial=(
                (watermark_ms + 1) * 1000 if watermark_ms else np.iinfo(np.int64).min
            )
        )
        open_sessions = [
            session
            for session in sessions
            if now <= session.last_event + self.rules.silence
        ]
        if open_sessions:
            serialized = (
                self._encoded(session) for session in self._trimmed(open_sessions)
            )
            state.update(tuple(map(list, zip(*serialized, strict=True))))
            state.setTimeoutTimestamp(
                max((open_sessions[0].last_event + self.rules.silence) // 1000 - 1, 1)
            )
        elif state.exists:
            state.remove()

        statuses = [SILENT] * (len(sessions) - len(open_sessions)) + [OPEN] * len(
            open_sessions
        )
        rows = [
            (*key, status, *self._described(session))
            for status, session in zip(statuses, sessions, strict=True)
        ]
        absorbed_starts = {session.first_event for session in previous} - {
            session.first_event for session in sessions
        }
        rows += [
            (*key, ABSORBED, first_event, None, None, None, None)
            for first_event in absorbed_starts
        ]
        if rows:
            yield pd.DataFrame(
                rows, columns=[*LIVE_ENGINE_KEY, *_SESSION_COLUMN_TYPES], dtype=object
            )

    def _sessions_of(self, messages: np.ndarray) -> Iterator[_Session]:
        ordered = messages[np.argsort(messages["event"])]
        for group in filter(
            len,
            np.split(
                ordered, np.flatnonzero(np.diff(ordered["event"]) > self.rules.gap) + 1
            ),
        ):
            yield _Session(
                int(group["event"][0]),
                int(group["event"][-1]),
                np.column_stack([group["cycle_no"]] * 2),
                group,
            )

    def _merged(self, sessions: Iterable[_Session]) -> list[_Session]:
        """Merge partial sessions and return them in event-time order. A new message may bridge two sessions."""
        groups, group_end = [], None
        for session in sorted(sessions, key=lambda session: session.first_event):
            if group_end is None or session.first_event > group_end + self.rules.gap:
                groups.append([])
                group_end = session.last_event
            groups[-1].append(session)
            group_end = max(group_end, session.last_event)
        return list(map(_Session.joined, groups))

    def _trimmed(self, sessions: list[_Session]) -> Iterator[_Session]:
        """Drop each session's messages that precede the last window guaranteed to stay complete.

        A message is never replaced by a later arrival, only by an earlier one when two sessions merge. A window
        is therefore guaranteed unless an open session holds one of its cycles with a missing input.
        """
        incomplete_cycles = np.concatenate(
            [session.messages["cycle_no"][~session.is_complete] for session in sessions]
        )
        for session in sessions:
            start = session.last_window(
                self.model.shape.length,
                ~np.isin(session.messages["cycle_no"], incomplete_cycles),
            )
            yield session._replace(messages=session.messages[start:])

    def _described(self, session: _Session) -> tuple:
        length = self.model.shape.length
        n_cycles = int((np.diff(session.runs) + 1).sum())
        if (start := session.last_window(length, session.is_complete)) is None:
            return session.first_event, session.last_event, n_cycles, None, None
        window = session.messages[start : start + length]
        prediction = float(self.model.predict(window["inputs"][None])[0])
        return (
            session.first_event,
            session.last_event,
            n_cycles,
            int(window["cycle_no"][-1]),
            prediction,
        )

    def _encoded(self, session: _Session) -> tuple:
        return (
            session.first_event,
            session.last_event,
            session.runs.tobytes(),
            session.messages.tobytes(),
        )

    def _decoded(
        self, first_event: int, last_event: int, runs: bytes, messages: bytes
    ) -> _Session:
        return _Session(
            first_event,
            last_event,
            np.frombuffer(runs, "i8").reshape(-1, 2),
            np.frombuffer(messages, self._message),
        )
