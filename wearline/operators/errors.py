"""Per-group prediction error analysis and source tables for the error charts.

Every function takes rows with non-null `y_true` and `y_pred`; error = y_true - y_pred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.scalar import INFINITY
from wearline.functions.statistics import (
    population_std,
    sample_kurtosis,
    sample_skew,
    is_non_constant,
)
from wearline.operators.groups import join_groups
from wearline.operators.metrics import with_error
from wearline.operators.ranking import compute_distribution, distribution_quantile_sql


def _with_group_range(
    df: DataFrame, keys: Sequence[str], low_expr: str, high_expr: str
) -> DataFrame:
    """Add `low` and `high` columns, computed per group from the given SQL aggregate expressions."""
    ranges = df.groupBy(*keys).agg(
        F.expr(f"{low_expr} AS low"), F.expr(f"{high_expr} AS high")
    )
    return join_groups(df, ranges, keys)


def _bin_number_sql(column: str, n_bins: int) -> str:
    return f"int(least(1 + floor(try_divide({column} - low, high - low) * {n_bins}), {n_bins})) AS bin_no"


def _bin_edges_sql(n_bins: int) -> list[str]:
    return [
        f"low + (bin_no - 1) * (high - low) / {n_bins} AS range_low",
        f"low + bin_no * (high - low) / {n_bins} AS range_high",
    ]


def add_residuals(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's `residual` and the endpoints of its group's identity line."""
    df = _with_group_range(
        predictions, keys, "min(least(y_true, y_pred))", "max(greatest(y_true, y_pred))"
    )
    return df.selectExpr(
        *predictions.columns,
        "y_true - y_pred AS residual",
        "low AS line_low",
        "high AS line_high",
    )


def compute_error_histogram(
    predictions: DataFrame, keys: Sequence[str], n_bins: int = 50
) -> DataFrame:
    """Count each group's errors in equal-width bins, keeping empty bins. The last bin includes its upper edge.

    If all errors are equal, the range is padded by half a cycle on each side.
    """
    padding = f"if({is_non_constant('error')}, 0D, 0.5D)"
    df = _with_group_range(
        with_error(predictions),
        keys,
        f"min(error) - {padding}",
        f"max(error) + {padding}",
    )
    return (
        df.groupBy(*keys, "low", "high", F.expr(_bin_number_sql("error", n_bins)))
        .count()
        .groupBy(*keys, "low", "high")
        .agg(F.expr("map_from_entries(collect_list(struct(bin_no, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(1, {n_bins})) AS bin_no")
        .selectExpr(
            *keys,
            "bin_no",
            *_bin_edges_sql(n_bins),
            "coalesce(counts[bin_no], 0) AS frequency",
        )
    )


def compute_calibration(
    predictions: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute error statistics over equal-width bins of each group's predictions.

    The bins are half-open, so the maximum prediction is excluded and a constant model produces no bins.
    """
    df = _with_group_range(with_error(predictions), keys, "min(y_pred)", "max(y_pred)")
    return (
        df.where("y_pred < high")
        .groupBy(*keys, "low", "high", F.expr(_bin_number_sql("y_pred", n_bins)))
        .agg(
            F.count("*").alias("n_samples"),
            F.avg("error").alias("mean_error"),
            F.expr(population_std("error")).alias("std_error"),
        )
        .selectExpr(
            *keys,
            "bin_no",
            *_bin_edges_sql(n_bins),
            "n_samples",
            "mean_error",
            "std_error",
        )
    )


def summarize_error_behavior(
    predictions: DataFrame, keys: Sequence[str], calibration_bins: DataFrame
) -> DataFrame:
    """Summarize each group's bias and error distribution, and score the output of `compute_calibration`.

    The score is the mean absolute bias across bins, or infinity if there are no bins. A group is well
    calibrated if its score is below half the standard deviation of its errors.
    """
    error_stats = (
        with_error(predictions)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg("error").alias("prediction_bias"),
            F.expr("avg(abs(error)) AS mean_abs_error"),
            F.expr(population_std("error")).alias("std_error"),
            F.expr(sample_skew("error")).alias("skew"),
            F.expr(sample_kurtosis("error")).alias("kurtosis"),
        )
    )
    scores = calibration_bins.groupBy(*keys).agg(
        F.expr("avg(abs(mean_error)) AS bin_bias")
    )
    return error_stats.join(scores, list(keys), "left").selectExpr(
        *error_stats.columns,
        f"coalesce(bin_bias, {INFINITY}) AS calibration_score",
        "calibration_score < std_error / 2 AS is_well_calibrated",
    )


def find_large_errors(
    predictions: DataFrame, keys: Sequence[str], percentile: int = 90
) -> DataFrame:
    """Summarize the absolute errors strictly above each group's `percentile`, omitting groups with none."""
    distribution = compute_distribution(
        predictions.selectExpr(
            *keys, "abs(y_true - y_pred) AS magnitude", "y_true < y_pred AS is_over"
        ),
        keys,
        "magnitude",
        "count_if(is_over) AS n_over",
    )
    tail_filter = f"FILTER (WHERE n_below * 100 > (n - 1) * {percentile})"
    return (
        distribution.groupBy(*keys, "n")
        .agg(
            F.expr(
                f"{distribution_quantile_sql('magnitude', percentile)} AS error_p{percentile}"
            ),
            F.expr(f"sum(n_equal) {tail_filter} AS large_errors"),
            F.expr(
                f"sum(n_over) {tail_filter} / sum(n_equal) {tail_filter} AS over_prediction_ratio"
            ),
            F.expr(
                f"sum(magnitude * n_equal) {tail_filter} / sum(n_equal) {tail_filter} AS avg_error_magnitude"
            ),
        )
        .where("large_errors > 0")
        .drop("n")
    )


def sketched_quantiles(
    predictions: DataFrame, keys: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Approximate the error quartiles and p90 absolute error, with relative rank error at most 1 / `accuracy`."""
    return (
        with_error(predictions)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("error", [0.25, 0.5, 0.75], accuracy).alias(
                "quartiles"
            ),
            F.percentile_approx(F.abs("error"), 0.9, accuracy).alias("abs_error_p90"),
        )
        .selectExpr(
            *keys,
            "n",
            "quartiles[0] AS error_p25",
            "quartiles[1] AS error_p50",
            "quartiles[2] AS error_p75",
            "quartiles[2] - quartiles[0] AS error_iqr",
            "abs_error_p90",
        )
    )
