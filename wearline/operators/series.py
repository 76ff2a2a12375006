"""Ordered operations on series of any length, such as an engine's cycles or a run's epochs.

The data is skewed (one endurance rig can hold a third of a fleet's rows), so no operator sorts a
whole series in one task. Each series is split into fixed-width segments by its order column, and a
single shuffle by segment serves both deduplication and all ordered computations. Two kinds of data
cross segment boundaries:

* context: copies of the rows just before a segment, for lags and sliding windows;
* carries: partial aggregates of the other segments, for running sums, fills and whole-series values.

Most series fit in one segment and need neither. Long (multi-segment) series are detected by a
lightweight scan of the key columns, and only their rows incur the extra work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from wearline.functions.arrays import rebatch_by_group
from wearline.functions.scalar import array, listed
from wearline.operators.bundles import MAX_BUNDLED_ROWS, map_buckets
from wearline.operators.groups import (
    MeasuredFrame,
    join_groups,
    latest_per_key,
    materialize_with_stats,
)
from wearline.operators.ranking import with_running_aggregates
from wearline.operators.running import GROUP_SIZE, RunningAggregate, merge_carries
from wearline.operators.segments import (
    CARRY_AGGREGATES,
    IS_CONTEXT,
    SUMMARY_FIELDS,
    SEGMENT,
    VALUES,
    SegmentBatch,
)
from wearline.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    SEGMENT_BITS,
    run_concurrently,
    materialize,
)

# Number of trailing positions in a segment that normally supply context. Fits in one bigint bitmap.
_TAIL = 64
# Output can be many times wider than the input, so keep batches small regardless of Spark's batch size.
_BATCH_ROWS = 5000

_Kernel = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Lag:
    """The SQL expression `value`, evaluated `offset` rows earlier in the series."""

    value: str
    offset: int = 1


@dataclass(frozen=True)
class LongSeries:
    """The deduplicated `rows` of all multi-segment series, and whether each is within the hot-key threshold."""

    rows: DataFrame
    each_fits_one_task: bool


@dataclass(frozen=True)
class _SegmentLayout:
    """Metadata for segments that need special handling: those in long series, and those where
    duplicates push the row count above twice the segment width.

    Each segment lists the later segments within `reach` rows of it.
    """

    notable: MeasuredFrame
    reach: int

    @property
    def has_long_series(self) -> bool:
        return self.notable["n_long"] > 0

    @property
    def has_hot_copies(self) -> bool:
        return self.notable["n_overfull"] > 0

    @property
    def long_segments(self) -> DataFrame:
        """The segments of long series, ready to join: broadcast if small, otherwise joined on bounded-size keys."""
        return self.notable.for_join().where("_is_long")


class Series:
    """Rows grouped by `keys` and ordered within each group by the integer column `order`.

    The key and order columns must not be null; `order` may have gaps. If several rows can share a
    position, `version` names the column used to deduplicate them, keeping the highest value.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        version: str | None = None,
    ):
        self.rows = rows
        self.keys = list(keys)
        self.order = order
        self.version = version
        self.spark = rows.sparkSession
        self._segment_keys = [*self.keys, SEGMENT]
        self._bits = SEGMENT_BITS.of(self.spark)
        self._known_layout: _SegmentLayout | None = None
        self._layout_lock = Lock()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a projection or filter. `func` must keep or drop all versions of a position together."""
        return Series(func(self.rows), self.keys, self.order, self.version)

    def where(self, condition: str) -> Series:
        """Filter series or positions by a SQL condition on their key columns."""
        return self.transform(lambda df: df.where(condition))

    def current(self) -> DataFrame:
        """Return the latest row for each position, with no guaranteed order or partitioning."""
        if self.version is None:
            return self.rows
        return latest_per_key(self.rows, [*self.keys, self.order], self.version).drop(
            self.version
        )

    def lengths(self) -> DataFrame:
        """Count the distinct positions in each series as `length`.

        Positions are aggregated into 64-bit bitmaps on the map side, which gives a distinct count
        without shuffling the rows.
        """
        return (
            self.rows.groupBy(*self.keys, F.shiftright(self.order, 6))
            .agg(F.expr(f"bit_count(bit_or({self._position_bit})) AS length"))
            .groupBy(self.keys)
            .agg(F.sum("length").alias("length"))
        )

    def scan(self, specs: Mapping[str, Lag | RunningAggregate]) -> DataFrame:
        """Deduplicate by position and add a column for each entry in `specs`, using SQL window functions."""
        lags = {name: spec for name, spec in specs.items() if isinstance(spec, Lag)}
        aggregates = {
            name: spec
            for name, spec in specs.items()
            if isinstance(spec, RunningAggregate)
        }
        lookback = max((lag.offset for lag in lags.values()), default=0)
        window_spec = f"PARTITION BY {listed(self._segment_keys)} ORDER BY {self.order}"
        df = self._with_context(self._tagged(), lookback)
        if self.version:
            is_duplicate = f"lag({self.order}) OVER ({window_spec}, {self.version} DESC) <=> {self.order}"
            df = df.selectExpr("*", f"{is_duplicate} AS _superseded").where(
                "NOT _superseded"
            )
            df = df.drop("_superseded", self.version)
        df = df.selectExpr(
            "*",
            *(
                f"lag({lag.value}, {lag.offset}) OVER ({window_spec}) AS {name}"
                for name, lag in lags.items()
            ),
            *(
                f"{agg.over(self._segment_keys, self.order, f'NOT {IS_CONTEXT}')} AS {name}"
                for name, agg in aggregates.items()
            ),
        )
        if aggregates and self._layout().has_long_series:
            long_series_df = self._current_long_rows(self._tagged())
            df = merge_carries(
                df,
                long_series_df,
                self._segment_keys,
                self.order,
                aggregates,
                self._scan_segments,
            )
        return df.where(f"NOT {IS_CONTEXT}").drop(SEGMENT, IS_CONTEXT)

    def map_segments(
        self,
        func: Callable[[SegmentBatch], pa.RecordBatch],
        columns: Sequence[str],
        lookback: int = 0,
        given: Sequence[Callable[[LongSeries], DataFrame]] = (),
        in_key_order: bool = False,
        bundled: bool = False,
    ) -> DataFrame:
        """Apply `func` to batches of segments with the numeric `columns` and `lookback` rows of context.

        Use this to process many channels at once, where window functions would need hundreds of frames
        and generate more code than the JVM will compile.

        The functions in `given` supply statistics of a long series that `func` cannot compute from one
        segment, such as percentiles. Each maps the long series to rows with the series keys, a `slot`
        and one numeric column per topic. `func` reads these values through `SegmentBatch.given`.

        If `in_key_order` is set, rows are range-partitioned so the result is sorted without another shuffle.
        Otherwise, `bundled` counts the rows and then shuffles them in compressed bundles, which use far less disk.
        """
        layout = self._layout(lookback)
        id_columns = [*self._segment_keys, self.order, *filter(None, [self.version])]
        selected_df = self._tagged().selectExpr(*dict.fromkeys([*id_columns, *columns]))
        packed_df = selected_df.selectExpr(
            *id_columns, f"{array(f'double({c})' for c in columns)} AS {VALUES}"
        )
        to_segment_batch = partial(
            SegmentBatch, keys=self.keys, order=self.order, columns=columns
        )
        with_context_df = self._with_context(packed_df, lookback)

        # Do a dry run on a placeholder row to infer the output schema and detect whether carries are needed.
        placeholder = to_segment_batch(
            _make_placeholder_row(with_context_df, len(columns))
        )
        schema = from_arrow_schema(func(placeholder).schema).toDDL()

        def compute_partials(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
            segments = to_segment_batch(batch, is_rehearsal=True)
            func(segments)
            return segments.contributions_as_notes()

        run = self._run
        if bundled and (n_rows := self.rows.count()) <= MAX_BUNDLED_ROWS:
            run = partial(self._run_bundled, shape=(n_rows, len(columns)))

        summaries: list[DataFrame] = []
        if layout.has_long_series:
            if given:
                fits_one_task = layout.notable[
                    "most_segments"
                ] << self._bits <= HOT_KEY_ROWS.of(self.spark)
                latest_df = self._current_long_rows(selected_df)
                long_series = LongSeries(
                    latest_df if fits_one_task else materialize(latest_df),
                    fits_one_task,
                )
                stats_jobs = (
                    partial(self._hand_out, stats_fn, long_series, placeholder.n_given)
                    for stats_fn in given
                )
                summaries = run_concurrently(self.spark, *stats_jobs)
            if placeholder.contributions:
                long_series_df = self._with_context(packed_df, lookback, only_long=True)
                summary_schema = f"{long_series_df.select(self._segment_keys).schema.toDDL()}, {SUMMARY_FIELDS}"
                summaries.append(
                    self._carried_notes(
                        run(long_series_df, summaries, compute_partials, summary_schema)
                    )
                )
        if in_key_order:
            run = partial(self._run, in_key_order=True)
        return run(
            with_context_df,
            summaries,
            lambda batch: [func(to_segment_batch(batch))],
            schema,
        )

    def _run(
        self,
        df: DataFrame,
        summaries: Sequence[DataFrame],
        kernel: _Kernel,
        schema: str,
        in_key_order: bool = False,
    ) -> DataFrame:
        """Shuffle by segment and apply `kernel`. Summaries are unioned with the data to avoid a join."""
        for summary_df in summaries:
            df = df.unionByName(self._as_rows(summary_df), allowMissingColumns=True)
        keys = self._segment_keys
        version_order = [F.desc(self.version)] if self.version else []
        partitioned_df = (
            df.repartitionByRange(*keys) if in_key_order else df.repartition(*keys)
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *keys, self.order, *version_order
        )
        return sorted_df.mapInArrow(
            lambda batches: chain.from_iterable(
                map(kernel, rebatch_by_group(batches, keys, _BATCH_ROWS))
            ),
            schema,
        )

    def _run_bundled(
        self,
        df: DataFrame,
        summaries: Sequence[DataFrame],
        kernel: _Kernel,
        schema: str,
        shape: tuple[int, int],
    ) -> DataFrame:
        """Like `_run`, but shuffle through `map_buckets`. Rows are sorted only after the bundles are unpacked."""
        keys = self._segment_keys
        version_order = [(self.version, "descending")] if self.version else []
        sort_keys = [
            *((name, "ascending") for name in (*keys, self.order)),
            *version_order,
        ]

        def process_bucket(bucket: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
            return chain.from_iterable(
                map(
                    kernel,
                    rebatch_by_group([bucket.sort_by(sort_keys)], keys, _BATCH_ROWS),
                )
            )

        return map_buckets(
            df, list(map(self._as_rows, summaries)), keys, shape, process_bucket, schema
        )

    def _as_rows(self, summary_df: DataFrame) -> DataFrame:
        return summary_df.selectExpr(
            *self._segment_keys, "_topic", f"array(_slot, _number) AS {VALUES}"
        )

    def _carried_notes(self, partials_df: DataFrame) -> DataFrame:
        carries_df = self._scan_segments(
            partials_df, CARRY_AGGREGATES, "_topic", "_slot"
        )
        when_clauses = " ".join(
            f"WHEN '{kind}' THEN {kind}" for kind in CARRY_AGGREGATES
        )
        value_expr = f"CASE split_part(_topic, ':', 1) {when_clauses} END AS _number"
        return carries_df.selectExpr(*self._segment_keys, "_topic", "_slot", value_expr)

    def _scan_segments(
        self,
        df: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
        *extra_keys: str,
    ) -> DataFrame:
        """Compute running aggregates over a series' segments, which may themselves be too many for one task."""
        return with_running_aggregates(
            df, [*self.keys, *extra_keys], [SEGMENT], aggregates
        )

    def _hand_out(
        self,
        stats_fn: Callable[[LongSeries], DataFrame],
        series: LongSeries,
        max_values: int,
    ) -> DataFrame:
        """Replicate each long series' statistics (at most `max_values`) to all its segments as summary rows."""
        stats_df = stats_fn(series)
        segment_metadata = self._layout().notable
        topics = stats_df.drop(*self.keys, "slot").columns
        stack_args = listed(f"'{topic}', double({topic})" for topic in topics)
        segments_df = segment_metadata.rows.select(self._segment_keys)
        # A layout row is larger than one value plus its key, so with a small layout we can broadcast
        # the statistics without measuring their size.
        if segment_metadata["n_bytes"] * max_values <= BROADCAST_BYTES.of(self.spark):
            joined_df = segments_df.join(F.broadcast(stats_df), self.keys)
        else:
            joined_df = join_groups(
                segments_df.repartition(*self._segment_keys), stats_df, self.keys
            )
        return joined_df.selectExpr(
            *self._segment_keys,
            "bigint(slot) AS _slot",
            f"stack({len(topics)}, {stack_args}) AS (_topic, _number)",
        )

    @property
    def _position_bit(self) -> str:
        return f"shiftleft(1L, int({self.order} & 63))"

    @property
    def _is_in_tail(self) -> str:
        width = 1 << self._bits
        return f"({self.order} & {width - 1}) >= {width - _TAIL}"

    def _tagged(self) -> DataFrame:
        """Add the segment column. Heavily duplicated input is deduplicated first to avoid a skewed shuffle."""
        df = self.rows
        if self.version and self._layout().has_hot_copies:
            df = latest_per_key(df, [*self.keys, self.order], self.version)
        return df.selectExpr(
            "*", f"shiftright({self.order}, {self._bits}) AS {SEGMENT}"
        )

    def _current_long_rows(self, segmented_df: DataFrame) -> DataFrame:
        long_series_df = segmented_df.join(
            self._layout().long_segments, self._segment_keys, "left_semi"
        )
        return Series(long_series_df, self.keys, self.order, self.version).current()

    def _with_context(
        self, df: DataFrame, lookback: int, only_long: bool = False
    ) -> DataFrame:
        """Replicate each segment's tail to the later segments that need it for their lookback.

        Gaps can leave a tail or a segment with too few rows. In that case the whole segment is
        replicated, across as many segments as the lookback requires.
        """
        layout = self._layout(lookback)
        if not (layout.has_long_series and (lookback or only_long)):
            return df.selectExpr("*", f"false AS {IS_CONTEXT}")
        targets_df = layout.long_segments.selectExpr(
            *self._segment_keys,
            f"_tail_rows < {lookback} AS _copy_all",
            f"array_append(filter(_later, s -> s.rows_between < {lookback}).segment, {SEGMENT})"
            " AS _targets",
        )
        should_replicate = f"_targets IS NOT NULL AND (_copy_all OR {self._is_in_tail})"
        return (
            df.join(targets_df, self._segment_keys, "inner" if only_long else "left")
            .selectExpr(
                "*",
                f"explode_outer(if({should_replicate}, _targets, array({SEGMENT}))) AS _target",
            )
            .selectExpr(
                *df.drop(SEGMENT).columns,
                f"_target != {SEGMENT} AS {IS_CONTEXT}",
                f"_target AS {SEGMENT}",
            )
        )

    def _layout(self, lookback: int = 0) -> _SegmentLayout:
        with self._layout_lock:
            if self._known_layout is None or self._known_layout.reach < lookback:
                self._known_layout = self._measure_layout(max(lookback, _TAIL))
            return self._known_layout

    def _measure_layout(self, max_lookback: int) -> _SegmentLayout:
        """Compute the layout from the key columns. Position bitmaps give lower bounds on deduplicated row counts."""
        segments_df = self.rows.groupBy(
            *self.keys, F.expr(f"shiftright({self.order}, {self._bits}) AS {SEGMENT}")
        ).agg(
            F.expr(f"bit_count(bit_or({self._position_bit})) AS _rows"),
            F.expr(
                f"bit_count(bit_or(if({self._is_in_tail}, {self._position_bit}, 0))) AS _tail_rows"
            ),
            F.expr(f"count(*) > {2 << self._bits} AS _is_overfull"),
        )
        flagged_df = (
            self._scan_segments(
                segments_df,
                {"_through": RunningAggregate("sum", "_rows"), "_segments": GROUP_SIZE},
            )
            .selectExpr("*", "_through - _rows AS _offset", "_segments > 1 AS _is_long")
            .where("_is_long OR _is_overfull")
        )
        stat_exprs = {
            "n_long": "count_if(_is_long)",
            "n_overfull": "count_if(_is_overfull)",
            "most_segments": "max(_segments)",
        }
        return _SegmentLayout(
            materialize_with_stats(
                self._with_later_segments(flagged_df, max_lookback), **stat_exprs
            ),
            max_lookback,
        )

    def _with_later_segments(
        self, segments_df: DataFrame, max_lookback: int
    ) -> DataFrame:
        """Add `_later`, the following segments in lookback range. They fall in the same offset bucket or the next."""
        bucket_width = _TAIL + max_lookback
        bucket_expr = f"_offset div {bucket_width}"
        following_expr = (
            f"collect_list(struct({SEGMENT}, _offset)) OVER (PARTITION BY {listed(self.keys)}, _stretch "
            f"ORDER BY _offset RANGE BETWEEN 1 FOLLOWING AND {bucket_width} FOLLOWING)"
        )
        distance_expr = (
            f"s -> struct(s.{SEGMENT} AS segment, s._offset - _through AS rows_between)"
        )
        return (
            segments_df.selectExpr(
                "*", f"explode(array({bucket_expr}, {bucket_expr} - 1)) AS _stretch"
            )
            .selectExpr("*", f"transform({following_expr}, {distance_expr}) AS _later")
            .where(f"_stretch = {bucket_expr}")
        )


def _make_placeholder_row(df: DataFrame, n_values: int) -> pa.RecordBatch:
    fields = to_arrow_schema(df.drop(VALUES).schema)
    zeros = {field.name: pa.array([0]).cast(field.type) for field in fields}
    return pa.record_batch({**zeros, VALUES: [[0.0] * n_values]})
