"""Permutation importance: a model's error when one input's values are permuted across all cells.

A cell is one step of one window. Cells are indexed across the whole fleet, and each repeat maps those
indices through a pseudo-random bijection, which any task can compute for its own cells. The result is treated
as a rank among the input's values and looked up in their exact cumulative counts. Every value is therefore
assigned exactly as often as it occurs, as in a full permutation, without moving any rows.

Sensors have a finite resolution, so the count tables stop growing with the fleet and are broadcast. For a
high-cardinality input, the counts stay distributed and each block of windows is sent the values at its
ranks. That gives the same result, at the cost of shuffling eight bytes per cell and repeat.

A `pyspark.ml` model gets the same permutations as rows, which are scored and summed in the task that made them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS
from wearline.functions.arrays import mix64, append_columns
from wearline.functions.scalar import column_names_literal
from wearline.models.base import ArrayModel, Model
from wearline.models.spark_ml import SparkMlModel
from wearline.models.window_set import (
    WindowBatch,
    WindowSet,
    WindowShape,
    unpack_windows,
)
from wearline.operators.groups import join_groups, materialize_with_stats
from wearline.operators.ranking import with_running_aggregates
from wearline.operators.running import RunningAggregate
from wearline.session import BROADCAST_BYTES, run_concurrently

BLOCK_WINDOWS = 4096
_BLOCKS_PER_TASK = 64
_WINDOWS_PER_BATCH = 256
_FEISTEL_ROUNDS = 4
_BYTES_PER_COUNT = 16
_EXCHANGE_SCHEMA = "block bigint, repeat bigint, source bigint, values binary"
_ERRORS_SCHEMA = "repeat bigint, n bigint, base double, squares array<double>"
_PERMUTED_ROWS_SCHEMA = (
    "y_true double, window_values array<double>, dealt_values array<double>"
)

# Maps each input to its distinct values in ascending order and their cumulative cell counts.
_ValueCounts = dict[int, tuple[np.ndarray, np.ndarray]]


def compute_permutation_importance(
    windows: WindowSet,
    model: Model,
    repeats: int = 10,
    seed: int = 42,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """For each input, return the baseline RMSE, the mean RMSE with that input permuted, and their difference."""
    spark = windows.packs.sparkSession
    packs = materialize_with_stats(
        windows.packs.where("n_windows > 0"), n_windows="sum(n_windows)"
    )

    def index_packs() -> DataFrame:
        sizes = packs.rows.selectExpr(*CYCLE_KEYS, "n_windows AS n")
        return join_groups(
            packs.rows,
            with_running_aggregates(
                sizes, [], CYCLE_KEYS, {"through": RunningAggregate("sum", "n")}
            ),
            CYCLE_KEYS,
        )

    indexed_packs, (local_counts, distributed_counts) = run_concurrently(
        spark, index_packs, lambda: _value_counts(replace(windows, packs=packs.rows))
    )
    broadcast_counts = spark.sparkContext.broadcast(local_counts)
    permuter = _BlockPermuter(
        model.shape, broadcast_counts, packs["n_windows"], block_windows, repeats, seed
    )
    if isinstance(model, ArrayModel):
        process_block, schema = partial(permuter.score, model), _ERRORS_SCHEMA
    else:
        permuter = replace(
            permuter, block_windows=min(block_windows, _WINDOWS_PER_BATCH)
        )
        process_block, schema = permuter.deal, _PERMUTED_ROWS_SCHEMA
    # Blocks are small but expensive to process, so base the task count on the block count rather than data size.
    n_blocks = math.ceil(packs["n_windows"] / permuter.block_windows)
    n_tasks = max(
        1,
        min(spark.sparkContext.defaultParallelism, n_blocks),
        n_blocks // _BLOCKS_PER_TASK,
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return (
            df.withColumn("block", F.col("block").cast("int"))
            .repartitionById(n_tasks, "block")
            .groupBy("block")
        )

    def explode_into_blocks(df: DataFrame, block_size: int) -> GroupedData:
        block_ids_expr = (
            f"sequence((through - n) div {block_size}, (through - 1) div {block_size})"
        )
        return group_by_block(df.selectExpr("*", f"explode({block_ids_expr}) AS block"))

    blocks = explode_into_blocks(indexed_packs, permuter.block_windows)
    if distributed_counts is None:
        results = blocks.applyInArrow(
            lambda key, group: process_block(key[0].as_py(), group), schema
        )
    else:
        rank_ranges = explode_into_blocks(distributed_counts, permuter.block_cells)
        exchange_df = rank_ranges.applyInArrow(
            lambda key, group: permuter.send(key[0].as_py(), group), _EXCHANGE_SCHEMA
        )
        cogrouped = blocks.cogroup(group_by_block(exchange_df))
        results = cogrouped.applyInArrow(
            lambda key, group, messages: process_block(key[0].as_py(), group, messages),
            schema,
        )
    errors = (
        results
        if isinstance(model, ArrayModel)
        else _score_permuted_rows(results, model, repeats)
    )
    return (
        errors.selectExpr("*", "posexplode(squares) AS (slot, total)")
        .groupBy("slot", "repeat")
        .agg(
            F.expr("sqrt(sum(base) / sum(n)) AS base"),
            F.expr("sqrt(sum(total) / sum(n)) AS rmse"),
        )
        .groupBy(F.expr(f"{column_names_literal(model.shape.inputs)}[slot] AS feature"))
        .agg(F.max("base").alias("baseline_rmse"), F.avg("rmse").alias("permuted_rmse"))
        .selectExpr("*", "permuted_rmse - baseline_rmse AS importance")
    )


def permuted(
    indices: np.ndarray, size: int, seed: list[int], backwards: bool = False
) -> np.ndarray:
    """Map `indices` through a seeded permutation of `range(size)`, or through its inverse if `backwards`.

    Implemented as a Feistel network with cycle walking (Black and Rogaway 2002).
    """
    radix = np.uint64(math.isqrt(size - 1) + 1)
    round_keys = np.random.default_rng(seed).integers(
        1 << 64, size=_FEISTEL_ROUNDS, dtype=np.uint64
    )
    order = slice(None, None, -1 if backwards else 1)
    high, low = np.divmod(indices.astype(np.uint64), radix)[order]
    for key in round_keys[order]:
        offset = (mix64(mix64(low + key)) >> 32) * radix >> 32
        mixed = high + (radix - offset if backwards else offset)
        high, low = low, np.minimum(mixed, mixed - radix)
    high, low = (high, low)[order]
    positions = (high * radix + low).view(np.int64)
    if (out_of_range := positions >= size).any():
        positions[out_of_range] = permuted(
            positions[out_of_range], size, seed, backwards
        )
    return positions


def _score_permuted_rows(
    permuted_df: DataFrame, model: SparkMlModel, repeats: int
) -> DataFrame:
    """Compute the `_BlockPermuter.score` result from `_BlockPermuter.deal` rows. Slot -1 is the unpermuted baseline."""
    n_cells = model.shape.n_cells
    last_slot = len(model.shape.inputs) - 1
    exploded_df = (
        permuted_df.selectExpr("*", f"explode(sequence(0, {repeats - 1})) AS repeat")
        .withColumn(
            "other_values",
            F.slice("dealt_values", F.col("repeat") * n_cells + 1, n_cells),
        )
        .selectExpr(
            "* EXCEPT (dealt_values)", f"explode(sequence(-1, {last_slot})) AS slot"
        )
    )
    return (
        model.score_mixtures(exploded_df, keeps="input != slot")
        .groupBy("repeat", "slot")
        .agg(F.count("*").alias("n"), F.expr("sum(pow(y_true - y_pred, 2)) AS total"))
        .groupBy("repeat", "n")
        .agg(F.expr("sort_array(collect_list(struct(slot, total))).total AS totals"))
        .selectExpr(
            "repeat",
            "n",
            "totals[0] AS base",
            f"slice(totals, 2, {last_slot + 1}) AS squares",
        )
    )


def _value_counts(windows: WindowSet) -> tuple[_ValueCounts, DataFrame | None]:
    """Collect value counts for the inputs that fit in a broadcast; return any others as `slot, value, n, through`."""

    def count_values(batch: WindowBatch) -> Iterator[pa.RecordBatch]:
        windows_per_row = np.convolve(
            np.bincount(batch.starts), np.ones(batch.length, dtype=np.int64)
        )
        row_indices = np.flatnonzero(windows_per_row)
        for slot, column in enumerate(batch.rows[row_indices].T):
            values, inverse = np.unique(column, return_inverse=True)
            n = np.bincount(inverse, windows_per_row[row_indices]).astype(np.int64)
            yield pa.record_batch(
                {"slot": np.full(len(values), slot), "value": values, "n": n}
            )

    slots = range(len(windows.shape.inputs))
    batch_counts = windows.flat_map(count_values, "slot bigint, value double, n bigint")
    cardinality_exprs = {f"slot_{slot}": f"count_if(slot = {slot})" for slot in slots}
    counts = materialize_with_stats(
        batch_counts.groupBy("slot", "value").agg(F.sum("n").alias("n")),
        **cardinality_exprs,
    )
    sizes = _BYTES_PER_COUNT * np.array([counts[name] for name in cardinality_exprs])
    broadcast_slots = np.argsort(sizes)[
        np.cumsum(np.sort(sizes)) <= BROADCAST_BYTES.of(windows.packs.sparkSession)
    ]
    is_broadcast = F.col("slot").isin(broadcast_slots.tolist())
    local_counts = {
        slot: (values, np.cumsum(n))
        for slot, values, n in _iter_counts_by_slot(
            counts.rows.where(is_broadcast).toArrow(), "n"
        )
    }
    if len(broadcast_slots) == len(slots):
        return local_counts, None
    return local_counts, with_running_aggregates(
        counts.rows.where(~is_broadcast),
        ["slot"],
        ["value"],
        {"through": RunningAggregate("sum", "n")},
    )


def _iter_counts_by_slot(
    counts: pa.Table, column: str
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each input's slot, values and `column` counts, sorted by value."""
    for slot in sorted(counts["slot"].unique().to_pylist()):
        slot_counts = counts.filter(pc.equal(counts["slot"], slot)).sort_by("value")
        yield slot, slot_counts["value"].to_numpy(), slot_counts[column].to_numpy()


def _values_at_ranks(
    values: np.ndarray, cumulative_counts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the values at ascending `ranks`. Binary-searches the longer array, so fleet size adds little cost."""
    if len(cumulative_counts) > len(ranks):
        return values.take(cumulative_counts.searchsorted(ranks, side="right"))
    return np.repeat(
        values, np.diff(np.searchsorted(ranks, cumulative_counts), prepend=0)
    )


@dataclass(frozen=True)
class _BlockPermuter:
    shape: WindowShape
    held: Broadcast[_ValueCounts]
    n_windows: int
    block_windows: int
    repeats: int
    seed: int

    @property
    def block_cells(self) -> int:
        return self.block_windows * self.shape.length

    def send(self, rank_range: int, counts: pa.Table) -> pa.Table:
        """Build a message per repeat and target block with the values it needs from this range, in rank order."""
        ranks, messages = self._numbers(rank_range), []
        rows = np.column_stack(
            [
                _values_at_ranks(*slot_counts, ranks)
                for _, *slot_counts in _iter_counts_by_slot(counts, "through")
            ]
        )
        for repeat in range(self.repeats):
            target_blocks = (
                self._permuted(ranks, repeat, backwards=True) // self.block_cells
            )
            order = np.argsort(target_blocks, kind="stable")
            blocks, offsets = np.unique(target_blocks[order], return_index=True)
            messages += [
                {
                    "block": block,
                    "repeat": repeat,
                    "source": rank_range,
                    "values": block_rows.tobytes(),
                }
                for block, block_rows in zip(
                    blocks.tolist(), np.split(rows[order], offsets[1:]), strict=True
                )
            ]
        return pa.Table.from_pylist(messages)

    def score(
        self,
        model: ArrayModel,
        block: int,
        packs: pa.Table,
        messages: pa.Table | None = None,
    ) -> pa.Table:
        """Return the block's sum of squared errors per repeat, at baseline and with each input permuted."""
        windows = self._windows(block, packs)
        n_inputs = len(self.shape.inputs)
        permuted_sse = np.zeros((self.repeats, n_inputs))
        keep_masks = ~np.eye(n_inputs, dtype=bool)
        for repeat, repeat_sse in enumerate(permuted_sse):
            rows, row_indices = self._drawn(block, repeat, messages)
            for start in range(0, len(windows), _WINDOWS_PER_BATCH):
                batch = slice(start, start + _WINDOWS_PER_BATCH)
                predictions = model.predict_mixed(
                    windows.values[batch],
                    rows.take(row_indices[batch], axis=0),
                    keep_masks,
                )
                repeat_sse += ((predictions - windows.labels[batch, None]) ** 2).sum(
                    axis=0
                )
        baseline_sse = ((model.predict(windows.values) - windows.labels) ** 2).sum()
        columns = {
            "repeat": range(self.repeats),
            "n": [len(windows)] * self.repeats,
            "base": [baseline_sse] * self.repeats,
        }
        return pa.table(
            append_columns(pa.record_batch(columns), {"squares": permuted_sse})
        )

    def deal(
        self, block: int, packs: pa.Table, messages: pa.Table | None = None
    ) -> pa.Table:
        """Return each window in the block with its permuted values, concatenated across repeats."""
        windows = self._windows(block, packs)
        permutations = (
            self._drawn(block, repeat, messages) for repeat in range(self.repeats)
        )
        columns = {
            "window_values": windows.values,
            "dealt_values": np.hstack(
                [rows[row_indices] for rows, row_indices in permutations]
            ),
        }
        return pa.table(
            append_columns(pa.record_batch({"y_true": windows.labels}), columns)
        )

    def _drawn(
        self, block: int, repeat: int, messages: pa.Table | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return rows of replacement values for all inputs, and each cell's row index, shaped (window, step)."""
        ranks, row_indices = np.unique(
            self._permuted(self._numbers(block), repeat), return_inverse=True
        )
        return self._rows_at(ranks, repeat, messages), row_indices.reshape(
            -1, self.shape.length
        )

    def _rows_at(
        self, ranks: np.ndarray, repeat: int, messages: pa.Table | None
    ) -> np.ndarray:
        """Return every input's values at a block's ascending `ranks`, shaped (rank, input)."""
        columns = {
            slot: _values_at_ranks(*counts, ranks)
            for slot, counts in self.held.value.items()
        }
        slots = range(len(self.shape.inputs))
        if messages is not None:
            payloads = messages.filter(pc.equal(messages["repeat"], repeat)).sort_by(
                "source"
            )["values"]
            received = np.frombuffer(b"".join(payloads.to_pylist())).reshape(
                len(ranks), -1
            )
            columns |= zip(
                [slot for slot in slots if slot not in columns], received.T, strict=True
            )
        return np.stack([columns[slot] for slot in slots]).T.copy()

    def _numbers(self, block: int) -> np.ndarray:
        """Return the cell indices of a block, or the ranks in a rank range."""
        n_cells = self.n_windows * self.shape.length
        return np.arange(
            block * self.block_cells, min((block + 1) * self.block_cells, n_cells)
        )

    def _permuted(
        self, indices: np.ndarray, repeat: int, backwards: bool = False
    ) -> np.ndarray:
        return permuted(
            indices, self.n_windows * self.shape.length, [self.seed, repeat], backwards
        )

    def _windows(self, block: int, packs: pa.Table) -> WindowBatch:
        """Return only this block's windows, in order. Its first and last packs may overlap other blocks."""
        packs = packs.sort_by("through")
        windows = WindowBatch.concat(
            list(unpack_windows(packs.to_batches(), self.shape))
        )
        indices = np.arange(-len(windows), 0) + packs["through"][-1].as_py()
        return windows.take(np.flatnonzero(indices // self.block_windows == block))
