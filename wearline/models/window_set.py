"""Sliding windows over a fleet, in the format used for model training and scoring.

Adjacent windows share all but one row, so storing or shuffling them in full would multiply the
data by the window length. A `WindowSet` holds packs instead: consecutive rows of one engine, stored
once, with the list of the windows they label. Tasks unpack the windows on demand.
"""

from __future__ import annotations

import math
import pickle
import re
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS, ENGINE_KEYS, INPUT_COLUMNS, WINDOW_LENGTH
from wearline.functions.arrays import (
    nan_to_zero,
    split_batches_by_weight,
    find_group_starts,
    mix64,
    stack_windows,
    append_columns,
)
from wearline.functions.scalar import listed, quoted, seeded_hash
from wearline.operators.groups import join_groups, latest_per_key
from wearline.operators.scaling import Scaler
from wearline.operators.segments import SegmentBatch
from wearline.operators.series import Lag, Series
from wearline.session import limit_arrow_batches, materialize, new_shared_path

KEY_FIELDS = (
    "dataset_id bigint, split string, engine_id bigint, cycle_no bigint, fold int"
)

_PACK_ROWS = 256
# Caps the number of window values that a task materializes at once, regardless of window length and width.
_BATCH_CELLS = 2048 * WINDOW_LENGTH * len(INPUT_COLUMNS)
_BATCH_WINDOWS = 2048
# Number of partial results merged by one task, or by the driver in the final step.
_FAN_IN = 16
# Larger than any file written by `WindowSet.dealt`, so that each is one row group and is read by one task.
_ROW_GROUP_BYTES = (1 << 31) - 1
_RANGES_SCHEMA = "_fold int, slot int, n bigint, low double, high double"
_DIFF_NAME_PATTERN = re.compile(r"(?P<column>.+)_diff_(?P<rows>[1-9][0-9]*)")


def diff_input_name(column: str, lag: int) -> str:
    """Return the input name for a column's difference over `lag` rows, or the column name if `lag` is 0."""
    return f"{column}_diff_{lag}" if lag else column


@dataclass(frozen=True)
class WindowShape:
    """A model's features and target: the `inputs` of `length` consecutive rows, and a `label` column.

    An input is a fleet column or a lagged difference of one (see `diff_input_name`), which is 0 where undefined.
    """

    length: int = WINDOW_LENGTH
    inputs: tuple[str, ...] = tuple(INPUT_COLUMNS)
    label: str = "rul"

    def __post_init__(self) -> None:
        if self.length < 1 or not self.inputs or self.label in self.inputs:
            raise ValueError(
                "A window needs at least one step and one input, and the label is never an input"
            )

    @property
    def n_cells(self) -> int:
        return self.length * len(self.inputs)

    def sources(self, columns: Collection[str]) -> list[tuple[str, int]]:
        """Resolve each input to its source in `columns` and its difference lag, which is 0 for a plain column."""
        matches = (
            (name, name not in columns and _DIFF_NAME_PATTERN.fullmatch(name))
            for name in self.inputs
        )
        return [
            (match["column"], int(match["rows"])) if match else (name, 0)
            for name, match in matches
        ]


@dataclass(frozen=True)
class WindowBatch:
    """A batch of windows within a task, each with a key, a label and a start offset into `rows`."""

    keys: pa.RecordBatch
    labels: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    length: int

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def values(self) -> np.ndarray:
        """The unscaled inputs, with shape (window, step, input); step 0 is the oldest."""
        return stack_windows(self.rows, self.starts, self.length)

    def take(self, indices: np.ndarray) -> WindowBatch:
        return replace(
            self,
            keys=self.keys.take(indices),
            labels=self.labels[indices],
            starts=self.starts[indices],
        )

    def seeds(self, seed: int) -> np.ndarray:
        """Derive a deterministic random seed from each window's key, independent of partitioning."""
        splits = self.keys.column("split").dictionary_encode()
        split_codes = np.array(
            [zlib.crc32(name.encode()) for name in splits.dictionary.to_pylist()],
            np.uint64,
        )
        seeds = mix64(split_codes[splits.indices.to_numpy()] + np.uint64(seed))
        for name in ("dataset_id", "engine_id", "cycle_no"):
            seeds = mix64(seeds + self.keys.column(name).to_numpy().view(np.uint64))
        return seeds

    def split_by(self, key: str) -> Iterator[tuple[int, WindowBatch]]:
        """Group the windows by an integer key column and yield (value, batch) pairs."""
        column = self.keys.column(key).to_numpy()
        for value in np.unique(column):
            yield int(value), self.take(np.flatnonzero(column == value))

    @staticmethod
    def concat(batches: list[WindowBatch]) -> WindowBatch:
        offsets = np.cumsum([0, *(len(batch.rows) for batch in batches[:-1])])
        return WindowBatch(
            pa.concat_batches([batch.keys for batch in batches]),
            np.concatenate([batch.labels for batch in batches]),
            np.concatenate(
                [
                    batch.starts + offset
                    for batch, offset in zip(batches, offsets, strict=True)
                ]
            ),
            np.concatenate([batch.rows for batch in batches]),
            batches[0].length,
        )


@dataclass(frozen=True)
class WindowSet:
    """Windows of consecutive rows of an engine, each in a `fold` (0 unless assigned)."""

    packs: DataFrame
    shape: WindowShape

    @classmethod
    def cut(
        cls,
        fleet: Series,
        shape: WindowShape = WindowShape(),
        *,
        label_offset: int = 1,
        need_inputs: bool = True,
        need_label: bool = True,
        fold: str = "0",
        in_key_order: bool = False,
    ) -> WindowSet:
        """Build the sliding windows of `fleet`, by default only those with a label and no missing inputs.

        A window takes its `cycle_no`, its label and the SQL expression `fold` from the row
        `label_offset` rows after its last. `opening_fold` is the fold of its first row. With `in_key_order`,
        engines are range-partitioned, so each task covers only a few datasets and splits.
        """
        limit_arrow_batches(fleet.spark)
        columns, lags = zip(*shape.sources(fleet.rows.columns), strict=True)
        aliases = [f"_input{columns.index(name)}" for name in columns]
        temp_columns = {
            **{
                alias: F.col(quoted(name))
                for alias, name in zip(aliases, columns, strict=True)
            },
            "_label": F.col(quoted(shape.label)),
            "_fold": F.expr(fold),
        }
        packer = _Packer(
            aliases, lags, shape.length, label_offset, need_inputs, need_label
        )
        series = fleet.transform(lambda df: df.withColumns(temp_columns))
        lookback = shape.length - 1 + label_offset + max(lags)
        return cls(
            series.map_segments(
                packer.pack, list(temp_columns), lookback, in_key_order=in_key_order
            ),
            shape,
        )

    @classmethod
    def ending_at_each_row(cls, fleet: Series, shape: WindowShape) -> WindowSet:
        """Build all complete windows, keyed by their last cycle and labeled from the next row if there is one."""
        sources = shape.sources(fleet.rows.columns)
        aliases = {
            name: f"_value{index}"
            for index, name in enumerate([*dict(sources), shape.label])
        }
        exprs = [
            *CYCLE_KEYS,
            *filter(None, [fleet.version]),
            *(f"{quoted(name)} AS {aliases[name]}" for name in aliases),
        ]
        descending = Series(
            fleet.rows.selectExpr(*exprs, "~cycle_no AS _countdown"),
            ENGINE_KEYS,
            "_countdown",
            fleet.version,
        )
        labeled_df = materialize(descending.scan({"_next": Lag(aliases[shape.label])}))
        temp_shape = WindowShape(
            shape.length,
            tuple(diff_input_name(aliases[name], lag) for name, lag in sources),
            "_next",
        )
        windows = cls.cut(
            Series(labeled_df, ENGINE_KEYS, "cycle_no"),
            temp_shape,
            label_offset=0,
            need_label=False,
        )
        return replace(windows, shape=shape)

    def materialized(self) -> WindowSet:
        """Materialize the packs so that repeated passes do not recompute them."""
        return replace(self, packs=materialize(self.packs))

    def spread(self) -> WindowSet:
        """Repartition to use all cores. Packs are small but compute-heavy, so Spark gives them too few tasks."""
        parallelism = self.packs.sparkSession.sparkContext.defaultParallelism
        if self.packs.rdd.getNumPartitions() >= parallelism:
            return self
        return replace(self, packs=self.packs.repartition(parallelism, *CYCLE_KEYS))

    def where(self, condition: str) -> WindowSet:
        """Filter the windows by a SQL condition on the engine keys, `fold` and `opening_fold`."""
        return replace(self, packs=self.packs.where(condition))

    def keys(self) -> DataFrame:
        """Return each window's key, the `pack` that contains it and its index in that pack (`place`)."""
        return self.packs.selectExpr(
            *ENGINE_KEYS, "cycle_no AS pack", "posexplode(cycles) AS (place, cycle_no)"
        )

    def at(self, keys: DataFrame) -> WindowSet:
        """Keep only the windows whose key is in `keys`."""
        matched_df = join_groups(
            self.keys(), keys.select(CYCLE_KEYS).distinct(), CYCLE_KEYS, "left_semi"
        )
        return self._single(
            join_groups(
                self.packs,
                matched_df.selectExpr(*ENGINE_KEYS, "pack AS cycle_no", "place"),
                CYCLE_KEYS,
            )
        )

    def newest(self) -> WindowSet:
        """Keep only the latest window of each engine."""
        latest_packs_df = latest_per_key(
            self.packs.where("n_windows > 0"), ENGINE_KEYS, "cycle_no"
        )
        return self._single(
            latest_packs_df.selectExpr("*", "int(n_windows - 1) AS place")
        )

    def _single(self, packs_df: DataFrame) -> WindowSet:
        sliced_columns = {
            name: F.slice(name, F.col("place") + 1, 1)
            for name in ("starts", "cycles", "labels")
        }
        scalar_columns = {
            "cycle_no": F.expr("cycles[place]"),
            "n_windows": F.expr("1L"),
        }
        return replace(
            self,
            packs=packs_df.withColumns(sliced_columns | scalar_columns).drop("place"),
        )

    def in_folds(self, folds: Iterable[int]) -> WindowSet:
        return replace(
            self, packs=self.packs.where(F.col("fold").isin(sorted(set(folds))))
        )

    def with_fold(self, fold: str) -> WindowSet:
        """Assign each engine's windows to the fold given by a SQL expression on its key."""
        fold_columns = dict.fromkeys(("fold", "opening_fold"), F.expr(f"int({fold})"))
        return replace(self, packs=self.packs.withColumns(fold_columns))

    def with_engine_folds(self, engines_df: DataFrame) -> WindowSet:
        """Assign each engine's windows to its `fold` in `engines_df`."""
        joined_df = join_groups(
            self.packs.drop("fold"),
            engines_df.select(*ENGINE_KEYS, "fold"),
            ENGINE_KEYS,
        )
        return replace(self, packs=joined_df).with_fold("fold")

    def relabeled(self, label_fn: Callable[[WindowBatch], np.ndarray]) -> WindowSet:
        """Replace the labels with the output of `label_fn`, such as a model's residuals."""
        shape = self.shape

        def relabel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for packs in _rebatch_packs(batches, shape):
                offsets = np.append(0, np.cumsum(packs["n_windows"])).astype(np.int32)
                labels = pa.ListArray.from_arrays(
                    offsets, label_fn(_packs_to_windows(packs, shape))
                )
                yield packs.set_column(
                    packs.schema.get_field_index("labels"), "labels", labels
                )

        return replace(self, packs=self.packs.mapInArrow(relabel, self.packs.schema))

    def engines(self) -> DataFrame:
        """Return the distinct engines that have at least one window."""
        return self.packs.where("n_windows > 0").select(ENGINE_KEYS).distinct()

    def count(self) -> int:
        return self.packs.selectExpr("coalesce(sum(n_windows), 0)").first()[0]

    def fold_sizes(self) -> dict[int, int]:
        """Count the windows in each non-empty fold."""
        return dict(
            self.packs.where("n_windows > 0").groupBy("fold").sum("n_windows").collect()
        )

    def _rows(self) -> DataFrame:
        """Return the fold and inputs of every fleet row, including rows outside any window."""
        names = ["_fold", *self.shape.inputs]
        schema = listed(
            ["_fold int", *(f"{quoted(name)} double" for name in self.shape.inputs)]
        )
        return self.packs.select("fold", "n_rows", "input_rows").mapInArrow(
            partial(_iter_rows_without_overlap, names=names), schema
        )

    def fit_scalers(
        self, kind: str, fold_sets: Iterable[Iterable[int]]
    ) -> list[Scaler]:
        """Fit one input scaler per set of folds on all rows of those folds, in a single pass."""
        return self._fit_scalers(
            kind, [f"_fold IN ({listed(map(str, folds))})" for folds in fold_sets]
        )

    def fit_scaler(self, kind: str = "minmax") -> Scaler:
        return self._fit_scalers(kind, ["true"])[0]

    def _fit_scalers(self, kind: str, conditions: list[str]) -> list[Scaler]:
        """Fit one scaler per condition. Min-max scaling needs only ranges, so it skips exploding packs into rows."""
        scaler = Scaler(kind, self.shape.inputs)
        if kind != "minmax":
            return scaler.fit_each(self._rows(), conditions)
        compute_ranges = partial(_compute_input_ranges, n_inputs=len(self.shape.inputs))
        ranges_df = self.packs.select("fold", "n_rows", "input_rows").mapInArrow(
            compute_ranges, _RANGES_SCHEMA
        )
        return scaler.fit_ranges(ranges_df, conditions)

    def map(
        self, func: Callable[[WindowBatch], dict[str, np.ndarray]], fields: str
    ) -> DataFrame:
        """Return one row per window with its key, `y_true` and the `fields` computed by `func`."""

        def process_batch(batch: WindowBatch) -> list[pa.RecordBatch]:
            return [append_columns(batch.keys, {"y_true": batch.labels, **func(batch)})]

        return self.flat_map(process_batch, f"{KEY_FIELDS}, y_true double, {fields}")

    def scaled(self, scaler: Scaler) -> DataFrame:
        """Return one row per window with its scaled `window_values`, oldest step first."""
        centers, scales = scaler.arrays()
        return self.map(
            lambda batch: {"window_values": (batch.values - centers) / scales},
            "window_values array<double>",
        )

    def flat_map(
        self, func: Callable[[WindowBatch], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `func` to each batch of windows and return all resulting rows."""
        shape = self.shape
        return self.packs.mapInArrow(
            lambda packs: (
                result
                for batch in unpack_windows(packs, shape)
                for result in func(batch)
            ),
            schema,
        )

    def aggregate(
        self,
        summarize: Callable[[Iterator[WindowBatch]], Iterable[tuple[Any, Any]]],
        merge: Callable[[Any, Any], Any] = np.add,
        n_keys: int = 1,
    ) -> dict[Any, Any]:
        """Apply `summarize` to each partition's batches and reduce the resulting (key, value) pairs by key.

        Intended for statistics whose size depends on the model, not on the data. A tree reduction ensures
        that no process receives more than a few partial results; `n_keys` is the number of large values
        that each task emits.
        """
        shape = self.shape
        return aggregate_batches(
            self.packs,
            lambda packs: summarize(unpack_windows(packs, shape)),
            merge,
            n_keys,
        )

    def dealt(self, n_hands: int, n_shares: int, n_lots: int) -> list[WindowSet]:
        """Hash-partition the packs into `n_hands` buckets, each with `n_shares` shards of `n_lots` chunks.

        They are written once to shared storage, one file per shard, so that each bucket can be read independently.
        See `regroup_into_chunks`.
        """
        spark = self.packs.sparkSession
        hash_expr = f"pmod({seeded_hash(0, CYCLE_KEYS)}, {n_hands * n_shares * n_lots})"
        path = new_shared_path(spark, "windows")
        bucketed_df = (
            self.packs.where("n_windows > 0")
            .selectExpr(
                "*",
                f"int({hash_expr} % {n_hands}) AS hand",
                f"{hash_expr} div {n_hands} AS lot",
            )
            .repartitionById(
                n_hands * n_shares, F.expr(f"int(lot div {n_lots} * {n_hands} + hand)")
            )
            .sortWithinPartitions("hand", "lot", *CYCLE_KEYS)
        )
        bucketed_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            "hand"
        ).parquet(path)
        stored_df = spark.read.schema(bucketed_df.schema).parquet(path)
        return [
            replace(self, packs=stored_df.where(f"hand = {bucket}").drop("hand"))
            for bucket in range(n_hands)
        ]


def aggregate_batches(
    df: DataFrame,
    summarize: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple[Any, Any]]],
    merge: Callable[[Any, Any], Any] = np.add,
    n_keys: int = 1,
) -> dict[Any, Any]:
    """Run the tree reduction of `WindowSet.aggregate` on the Arrow batches of any DataFrame."""

    def reduce_by_key(pairs: Iterable[tuple[Any, Any]]) -> dict[Any, Any]:
        acc: dict[Any, Any] = {}
        for key, value in pairs:
            acc[key] = merge(acc[key], value) if key in acc else value
        return acc

    def reduce_and_serialize(
        pairs: Iterable[tuple[Any, Any]],
    ) -> Iterator[pa.RecordBatch]:
        for pair in reduce_by_key(pairs).items():
            yield pa.record_batch(
                {"key": [repr(pair[0])], "pair": [pickle.dumps(pair)]}
            )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Any, Any]]:
        return (
            pickle.loads(pair.as_py()) for batch in batches for pair in batch["pair"]
        )

    schema = "key string, pair binary"
    partials_df = df.mapInArrow(
        lambda batches: reduce_and_serialize(summarize(batches)), schema
    )
    partials_per_key = df.rdd.getNumPartitions()
    while partials_per_key > 1 and partials_per_key * n_keys > _FAN_IN:
        partials_per_key = math.ceil(partials_per_key / _FAN_IN)
        branch = F.spark_partition_id() % partials_per_key
        shuffled_df = partials_df.withColumn("branch", branch).repartition(
            partials_per_key * n_keys, "key", "branch"
        )
        partials_df = shuffled_df.mapInArrow(
            lambda batches: reduce_and_serialize(deserialize(batches)), schema
        )
    return reduce_by_key(deserialize(partials_df.toArrow().to_batches()))


def regroup_into_chunks(
    batches: Iterable[WindowBatch],
) -> Iterator[tuple[int, WindowBatch]]:
    """Regroup a task's batches from `WindowSet.dealt` into whole chunks, each with its index in the bucket (`lot`)."""

    def split_by_chunk() -> Iterator[WindowBatch]:
        for batch in batches:
            yield from map(
                batch.take,
                np.split(
                    np.arange(len(batch)), find_group_starts(batch.keys, ["lot"])[1:]
                ),
            )

    for chunk_id, parts in groupby(
        split_by_chunk(), key=lambda part: part.keys["lot"][0].as_py()
    ):
        yield chunk_id, WindowBatch.concat(list(parts))


@dataclass(frozen=True)
class _Packer:
    inputs: list[str]
    lags: tuple[int, ...]
    length: int
    label_offset: int
    need_inputs: bool
    need_label: bool

    def pack(self, batch: SegmentBatch) -> pa.RecordBatch:
        """Split the batch's non-overlap rows into packs, each prefixed with the lookback rows its windows need."""
        inputs = batch.matrix(self.inputs)
        for index in np.flatnonzero(self.lags):
            inputs[:, index] = nan_to_zero(
                inputs[:, index] - batch.lag(inputs[:, index], self.lags[index])
            )
        cycles = batch.positions
        folds = batch.column("_fold").astype(np.int32)
        labels = batch.column("_label")
        lookback = self.length - 1 + self.label_offset
        starts = np.arange(len(batch)) - np.minimum(batch.rows_before, lookback)

        has_window = batch.rows_before >= lookback
        if self.need_label:
            has_window &= ~np.isnan(labels)
        if self.need_inputs:
            missing_cumsum = np.append(0, np.cumsum(np.isnan(inputs).any(axis=1)))
            has_window &= (
                missing_cumsum.take(starts + self.length, mode="clip")
                == missing_cumsum[starts]
            )

        row_indices = np.flatnonzero(batch.is_own)
        pack_keys = np.stack(
            [batch.segment, batch.rows_before // _PACK_ROWS, folds, folds[starts]]
        )
        packs = np.split(
            row_indices,
            np.flatnonzero(np.diff(pack_keys[:, row_indices]).any(axis=0)) + 1,
        )
        first_rows = np.array([pack[0] for pack in packs])
        label_rows = row_indices[has_window[row_indices]]
        offsets = np.append(np.searchsorted(label_rows, first_rows), len(label_rows))

        def group_by_pack(values: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

        return pa.record_batch(
            {
                **{
                    name: batch.rows.column(name).take(first_rows)
                    for name in CYCLE_KEYS
                },
                "fold": folds[first_rows],
                "opening_fold": folds[starts[first_rows]],
                "n_rows": list(map(len, packs)),
                "n_windows": np.diff(offsets),
                "starts": group_by_pack(
                    starts[label_rows] - np.repeat(starts[first_rows], np.diff(offsets))
                ),
                "cycles": group_by_pack(cycles[label_rows]),
                "labels": group_by_pack(labels[label_rows]),
                "input_rows": [
                    inputs[starts[pack[0]] : pack[-1] + 1].tobytes() for pack in packs
                ],
            }
        )


def unpack_windows(
    batches: Iterable[pa.RecordBatch], shape: WindowShape
) -> Iterator[WindowBatch]:
    """Unpack batches of packs into windows, a few thousand at a time, or fewer if the windows are large."""
    return (_packs_to_windows(packs, shape) for packs in _rebatch_packs(batches, shape))


def _rebatch_packs(
    batches: Iterable[pa.RecordBatch], shape: WindowShape
) -> Iterator[pa.RecordBatch]:
    return split_batches_by_weight(
        batches,
        "n_windows",
        min(_BATCH_WINDOWS, math.ceil(_BATCH_CELLS / shape.n_cells)),
    )


def _decode_input_rows(packs: pa.RecordBatch, n_inputs: int) -> list[np.ndarray]:
    return [
        np.frombuffer(blob).reshape(-1, n_inputs)
        for blob in packs["input_rows"].to_pylist()
    ]


def _packs_to_windows(packs: pa.RecordBatch, shape: WindowShape) -> WindowBatch:
    rows = _decode_input_rows(packs, len(shape.inputs))
    row_offsets = np.cumsum([0, *map(len, rows)])
    pack_indices = np.repeat(
        np.arange(packs.num_rows), packs.column("n_windows").to_numpy()
    )
    keys = packs.select(
        [name for name in (*ENGINE_KEYS, "fold", "lot") if name in packs.schema.names]
    )
    return WindowBatch(
        keys.take(pack_indices).add_column(
            len(ENGINE_KEYS), "cycle_no", packs["cycles"].flatten()
        ),
        packs["labels"].flatten().to_numpy(),
        packs["starts"].flatten().to_numpy() + row_offsets[pack_indices],
        np.concatenate(rows),
        shape.length,
    )


def _inputs_without_overlap(packs: pa.RecordBatch, n_inputs: int) -> np.ndarray:
    """Return the packs' input rows, excluding each pack's leading lookback rows."""
    sizes = packs["n_rows"].to_numpy()
    return np.concatenate(
        [
            rows[-size:]
            for rows, size in zip(
                _decode_input_rows(packs, n_inputs), sizes, strict=True
            )
        ]
    )


def _iter_rows_without_overlap(
    batches: Iterable[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    fold_column, *inputs = names
    for packs in filter(len, batches):
        folds = pa.record_batch(
            {
                fold_column: np.repeat(
                    packs["fold"].to_numpy(), packs["n_rows"].to_numpy()
                )
            }
        )
        yield append_columns(
            folds,
            dict(
                zip(inputs, _inputs_without_overlap(packs, len(inputs)).T, strict=True)
            ),
        )


def _compute_input_ranges(
    batches: Iterable[pa.RecordBatch], n_inputs: int
) -> Iterator[pa.RecordBatch]:
    for packs in batches:
        folds = packs["fold"].to_numpy()
        for fold in np.unique(folds):
            rows = _inputs_without_overlap(packs.filter(folds == fold), n_inputs)
            keys = pa.record_batch(
                {
                    "_fold": np.full(n_inputs, fold),
                    "slot": np.arange(n_inputs, dtype=np.int32),
                }
            )
            counts = (~np.isnan(rows)).sum(axis=0)
            yield append_columns(
                keys,
                {
                    "n": counts,
                    "low": np.fmin.reduce(rows),
                    "high": np.fmax.reduce(rows),
                },
            )
