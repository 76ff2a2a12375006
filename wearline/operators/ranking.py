"""Exact row numbers, percentiles and rank correlation within groups of any size.

Groups that fit in a single task are ranked locally. Hot keys use a range-partitioned
sort instead, which distributes each group across as many tasks as its size requires.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.arrays import (
    get_group_indices,
    find_group_starts,
    rebatch_by_group,
    append_columns,
)
from wearline.functions.scalar import listed
from wearline.functions.statistics import correlation, quantile, is_non_constant
from wearline.operators.groups import (
    dispatch_by_group_size,
    join_groups,
    materialize_with_stats,
)
from wearline.operators.running import (
    GROUP_SIZE,
    POSITION,
    WindowFrame,
    RunningAggregate,
    merge_carries,
    with_window_aggregates,
)

_PARTITION_ID = "_partition"
_ROW_ID = "_serial"
_BATCH_ROWS = 10_000
# Number of log-scale bins spanning a factor of e.
_BINS_PER_LOG_UNIT = 256


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates within each group. `order` can be any sort order without ties."""

    def aggregate_small_groups(rows: DataFrame) -> DataFrame:
        if len(order) == 1 and isinstance(order[0], str):
            return with_window_aggregates(rows, keys, order[0], aggregates)
        numbered_df = rows.withColumn(
            _ROW_ID, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return with_window_aggregates(numbered_df, keys, _ROW_ID, aggregates).drop(
            _ROW_ID
        )

    return dispatch_by_group_size(
        rows,
        keys,
        aggregate_small_groups,
        lambda hot_df: with_running_aggregates_for_hot_keys(
            hot_df, keys, order, aggregates
        ),
    )


def with_running_aggregates_for_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates to groups too large for one task, using range partitions as segments.

    Range boundaries are resampled each time a plan runs, so the sort is materialized before it is
    read twice. At most two groups per partition cross its boundaries, which bounds the broadcast size.
    """
    id_exprs = (
        f"spark_partition_id() AS {_PARTITION_ID}",
        f"monotonically_increasing_id() AS {_ROW_ID}",
    )
    materialized = materialize_with_stats(
        rows.orderBy(*keys, *order).selectExpr("*", *id_exprs),
        last=f"max({_PARTITION_ID})",
    )
    partitioned_df = materialized.rows.repartitionById(
        materialized["last"] + 1, _PARTITION_ID
    )
    local_df = with_window_aggregates(
        partitioned_df, [*keys, _PARTITION_ID], _ROW_ID, aggregates
    )

    def scan_summaries(
        summaries_df: DataFrame, carry_aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        carries_df = with_window_aggregates(
            summaries_df,
            keys,
            _PARTITION_ID,
            {**carry_aggregates, "_partitions": GROUP_SIZE},
        )
        return F.broadcast(carries_df.where("_partitions > 1"))

    merged_df = merge_carries(
        local_df,
        materialized.rows,
        [*keys, _PARTITION_ID],
        _ROW_ID,
        aggregates,
        scan_summaries,
    )
    return merged_df.drop(_PARTITION_ID, _ROW_ID)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add a `place` column with the one-based row number within each group."""
    numbered_df = with_running_aggregates(rows, keys, order, {"place": POSITION})
    return numbered_df.selectExpr(*rows.columns, "place + 1 AS place")


def compute_distribution(
    rows: DataFrame, keys: Sequence[str], value_column: str, *extra_aggregates: str
) -> DataFrame:
    """Return one row per group and distinct non-null value of `value_column`, with its exact rank.

    `n_equal` counts rows with that value, `n_below` rows with a smaller value, and `n` all non-null values
    in the group. `extra_aggregates` are aliased SQL aggregates over the tied rows. Ties are aggregated
    before sorting, so a constant column contributes only one row per group to the sort.
    """
    counts_df = (
        rows.dropna(subset=value_column)
        .groupBy(*keys, value_column)
        .agg(*map(F.expr, ("count(*) AS n_equal", *extra_aggregates)))
    )
    rank_aggregates = {
        "n_up_to": RunningAggregate("sum", "n_equal"),
        "n": RunningAggregate("sum", "n_equal", WindowFrame.WHOLE),
    }
    ranked_df = with_running_aggregates(
        counts_df, keys, [value_column], rank_aggregates
    )
    return ranked_df.selectExpr(*counts_df.columns, "n_up_to - n_equal AS n_below", "n")


def compute_distribution_near_quartiles(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the subset of `compute_distribution` needed for quartiles, avoiding a full sort.

    Values are first counted in narrow log-scale bins, and only bins containing quartile ranks are sorted.
    """
    binned_df = rows.selectExpr(
        *keys,
        value_column,
        f"signum({value_column}) * rint({_BINS_PER_LOG_UNIT} * log1p(abs({value_column}))) AS _band",
    )
    contains_quartile_sql = " OR ".join(
        f"(n - 1) * {quartile} div 4 BETWEEN n_below - 1 AND n_below + n_equal"
        for quartile in (1, 2, 3)
    )
    quartile_bins_df = compute_distribution(binned_df, keys, "_band").where(
        contains_quartile_sql
    )
    candidates_df = join_groups(
        binned_df,
        quartile_bins_df.selectExpr(*keys, "_band", "n_below AS _skipped", "n AS _n"),
        [*keys, "_band"],
    )
    ranked_df = compute_distribution(
        candidates_df, [*keys, "_skipped", "_n"], value_column
    )
    return ranked_df.selectExpr(
        *keys, value_column, "n_equal", "_skipped + n_below AS n_below", "_n AS n"
    )


def distribution_quantile_sql(
    value_column: str,
    numerator: int,
    denominator: int = 100,
    n_below_sql: str = "n_below",
) -> str:
    """Build the SQL aggregate for a quantile of `compute_distribution` output, grouped by its keys and `n`."""
    return quantile(
        lambda rank: f"max(if({n_below_sql} <= {rank}, {value_column}, NULL))",
        "n",
        numerator,
        denominator,
    )


def compute_percentiles(
    rows: DataFrame, keys: Sequence[str], value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's count `n` and exact, linearly interpolated percentiles, named like `p25`."""
    percentile_exprs = (
        F.expr(f"{distribution_quantile_sql(value_column, p)} AS p{p}")
        for p in percentiles
    )
    return (
        compute_distribution(rows, keys, value_column)
        .groupBy(*keys, "n")
        .agg(*percentile_exprs)
    )


def rank_in_task(
    rows: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Rank several non-null double columns at once, for groups that fit in a single task.

    Each row gets its group size `n`, its `position` in `order`, and for each column x in `value_columns`:
    `x_previous` (the lagged value), `x_below` (the count of smaller values) and `x_rank` (averaged over
    ties). Window functions would re-sort the rows for each column, which takes five times as long.
    """

    def rank_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        group_starts = find_group_starts(batch, keys)
        group_indices = get_group_indices(group_starts, len(batch))
        positions = np.arange(len(batch)) - group_starts[group_indices]
        columns = {
            "n": np.bincount(group_indices)[group_indices],
            "position": positions,
        }
        for name in value_columns:
            x = batch.column(name).to_numpy()
            sort_keys = group_indices * len(x) + np.unique(x, return_inverse=True)[1]
            _, tie_indices, n_equal = np.unique(
                sort_keys, return_inverse=True, return_counts=True
            )
            n_below = (np.cumsum(n_equal) - n_equal)[tie_indices] - group_starts[
                group_indices
            ]
            columns[f"{name}_previous"] = np.where(positions > 0, np.roll(x, 1), np.nan)
            columns[f"{name}_below"], columns[f"{name}_rank"] = (
                n_below,
                n_below + (n_equal[tie_indices] - 1) / 2,
            )
        return append_columns(batch, columns)

    sorted_df = (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .select(*keys, *value_columns)
    )
    rank_fields = (
        f"{x}_previous double, {x}_below bigint, {x}_rank double" for x in value_columns
    )
    return sorted_df.mapInArrow(
        lambda batches: map(rank_batch, rebatch_by_group(batches, keys, _BATCH_ROWS)),
        listed([sorted_df.schema.toDDL(), "n bigint, position bigint", *rank_fields]),
    )


def compute_spearman_correlation(
    rows: DataFrame, keys: Sequence[str], x: str, y: str, name: str
) -> DataFrame:
    """Return the Spearman correlation of two non-null columns per group, or null if either is constant."""

    def correlate_small_groups(rows: DataFrame) -> DataFrame:
        spearman_expr = F.expr(correlation(f"{x}_rank", f"{y}_rank")).alias(name)
        return rank_in_task(rows, keys, [x, y]).groupBy(*keys).agg(spearman_expr)

    return dispatch_by_group_size(
        rows,
        keys,
        correlate_small_groups,
        lambda hot_df: hot_rank_correlation(hot_df, keys, x, y, name),
    )


def hot_rank_correlation(
    rows: DataFrame, keys: Sequence[str], x: str, y: str, name: str
) -> DataFrame:
    """Compute the Spearman correlation for groups too large for one task.

    Only the ranks of `x` are joined back to the rows, so `x` should be the lower-cardinality
    column. The ranks are then summed per value of `y`, which is sufficient for the correlation.
    """
    centered_rank_sql = "(n_below + (n_equal - n) / 2)"
    x_ranks_df = compute_distribution(rows, keys, x).selectExpr(
        *keys, x, f"{centered_rank_sql} AS x_rank"
    )
    y_distribution_df = compute_distribution(
        join_groups(rows, x_ranks_df, [*keys, x]),
        keys,
        y,
        "sum(x_rank) AS x_ranks",
        "sum(x_rank * x_rank) AS x_squares",
    )
    sum_products_sql = f"sum(x_ranks * {centered_rank_sql})"
    sum_squares_product_sql = (
        f"sum(x_squares) * sum(n_equal * pow({centered_rank_sql}, 2))"
    )
    correlation_sql = f"if({is_non_constant(y)}, try_divide({sum_products_sql}, sqrt({sum_squares_product_sql})), NULL)"
    return y_distribution_df.groupBy(*keys).agg(F.expr(f"{correlation_sql} AS {name}"))
