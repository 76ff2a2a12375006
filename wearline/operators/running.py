"""Running aggregates over groups split into ordered segments.

A standard window function sorts an entire group in one task. Here the window runs within each segment.
For multi-segment groups, each segment is also aggregated to one summary row. A window over the summaries
computes each segment's carry (the other segments' contribution), which is merged into its local results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.scalar import listed


class WindowFrame(Enum):
    """A window frame relative to the current row, defined as (sort direction, frame end)."""

    UP_TO = ("ASC", "CURRENT ROW")
    BEFORE = ("ASC", "1 PRECEDING")
    FROM = ("DESC", "CURRENT ROW")
    AFTER = ("DESC", "1 PRECEDING")
    WHOLE = ("ASC", "UNBOUNDED FOLLOWING")

    def over(self, partition_keys: Sequence[str], order: str) -> str:
        direction, frame_end = self.value
        partition_clause = (
            f"PARTITION BY {listed(partition_keys)} " if partition_keys else ""
        )
        frame_clause = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"OVER ({partition_clause}ORDER BY {order} {direction} {frame_clause})"

    @property
    def looks_ahead(self) -> bool:
        return self in (WindowFrame.FROM, WindowFrame.AFTER)

    @property
    def over_segments(self) -> WindowFrame:
        """The frame over segment summaries used to compute a segment's carry."""
        if self is WindowFrame.WHOLE:
            return self
        return WindowFrame.AFTER if self.looks_ahead else WindowFrame.BEFORE


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression `value` over the window frame `reach`, ignoring nulls.

    `nearest` selects the non-null value closest to the current row, giving a forward or backward fill.
    """

    function: Literal["count", "sum", "min", "max", "nearest"]
    value: str
    reach: WindowFrame = WindowFrame.UP_TO

    def over(
        self, partition_keys: Sequence[str], order: str, condition: str | None = None
    ) -> str:
        """Build the SQL window expression for this aggregate."""
        value_sql = f"if({condition}, {self.value}, NULL)" if condition else self.value
        aggregate_sql = (
            f"last({value_sql}, true)"
            if self.function == "nearest"
            else f"{self.function}({value_sql})"
        )
        return f"{aggregate_sql} {self.reach.over(partition_keys, order)}"

    def summary(self, order: str) -> str:
        if self.function != "nearest":
            return f"{self.function}({self.value})"
        function = "min_by" if self.reach.looks_ahead else "max_by"
        return f"{function}({self.value}, if(({self.value}) IS NULL, NULL, {order}))"

    def across_segments(self, summary_column: str) -> RunningAggregate:
        """Return the aggregate over `summary_column` that computes each segment's carry."""
        function = "sum" if self.function == "count" else self.function
        return RunningAggregate(function, summary_column, self.reach.over_segments)

    def merge(self, local_column: str, carry_column: str) -> str:
        if self.reach is WindowFrame.WHOLE:
            return f"coalesce({carry_column}, {local_column})"
        if self.function in ("count", "sum"):
            return f"coalesce({carry_column} + {local_column}, {local_column}, {carry_column})"
        merge_function = {"min": "least", "max": "greatest", "nearest": "coalesce"}[
            self.function
        ]
        return f"{merge_function}({local_column}, {carry_column})"


# A row's zero-based position in its group, and the size of that group.
POSITION = RunningAggregate("count", "1", WindowFrame.BEFORE)
GROUP_SIZE = RunningAggregate("count", "1", WindowFrame.WHOLE)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add `aggregates` using standard window functions. Intended for groups of bounded size."""
    return df.selectExpr(
        "*", *(f"{agg.over(keys, order)} AS {name}" for name, agg in aggregates.items())
    )


def merge_carries(
    local_df: DataFrame,
    segmented_df: DataFrame,
    segment_keys: list[str],
    order: str,
    aggregates: Mapping[str, RunningAggregate],
    scan_summaries: Callable[[DataFrame, Mapping[str, RunningAggregate]], DataFrame],
) -> DataFrame:
    """Merge carries into the per-segment aggregates in `local_df` to get group-wide results.

    `segmented_df` contains the rows of multi-segment groups. `scan_summaries` adds running
    aggregates to their segment summaries, partitioned by group and ordered by segment.
    """
    summaries_df = segmented_df.groupBy(segment_keys).agg(
        *(F.expr(f"{agg.summary(order)} AS {name}") for name, agg in aggregates.items())
    )
    carry_aggregates = {
        f"_carried_{name}": agg.across_segments(name)
        for name, agg in aggregates.items()
    }
    carries_df = scan_summaries(summaries_df, carry_aggregates).drop(*aggregates)
    merged_columns = {
        name: F.expr(agg.merge(name, f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        local_df.join(carries_df, segment_keys, "left")
        .withColumns(merged_columns)
        .select(local_df.columns)
    )
