"""Compute 22 regression, error, prognostic and statistical metrics over arbitrary grouping keys.

Throughout, error = y_true - y_pred. A negative error means that remaining useful life was overestimated,
which is the unsafe direction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS
from wearline.functions.scalar import INFINITY, array, is_finite, listed
from wearline.functions.statistics import (
    correlation,
    normality_pvalue,
    population_std,
    is_non_constant,
)
from wearline.operators.groups import dispatch_by_group_size
from wearline.operators.ranking import (
    compute_distribution_near_quartiles,
    distribution_quantile_sql,
    hot_rank_correlation,
    rank_in_task,
    with_running_aggregates_for_hot_keys,
)
from wearline.operators.running import POSITION, WindowFrame, RunningAggregate
from wearline.session import run_concurrently

ALL_METRICS = (
    "rmse",
    "mse",
    "mae",
    "mape",
    "r2",
    "max_error",
    "explained_variance",
    "mean_error",
    "std_error",
    "median_error",
    "error_skewness",
    "error_kurtosis",
    "error_iqr",
    "early_prediction_score",
    "conservative_score",
    "degradation_tracking_score",
    "prognostic_horizon",
    "alpha_lambda",
    "normality_pvalue",
    "pearson_correlation",
    "spearman_correlation",
    "error_autocorrelation",
)
HEADLINE_METRICS = ("rmse", "mae", "mape", "r2")

# Prognostic score parameters: error scale in cycles, relative error tolerance, and an epsilon for zero labels.
_ERROR_SCALE = 10
_ACCURACY_TOLERANCE = 0.1
_LABEL_EPSILON = "1e-8"

_SKEWNESS = f"if({is_non_constant('error')}, skewness(error), NULL)"
_KURTOSIS = f"if({is_non_constant('error')}, kurtosis(error), NULL)"
_TRUE_STEP = "(y_true - y_true_previous)"
_PRED_STEP = "(y_pred - y_pred_previous)"

# Metrics computed with plain aggregations.
_SIMPLE_METRIC_EXPRS = {
    "rmse": "sqrt(avg(error * error))",
    "mse": "avg(error * error)",
    "mae": "avg(abs(error))",
    "mape": f"coalesce(100 * avg(abs(try_divide(error, y_true))), {INFINITY})",
    "r2": (
        f"if({is_non_constant('y_true')}, 1 - try_divide(avg(error * error), var_pop(y_true)),"
        " double(max(abs(error)) = 0))"
    ),
    "max_error": "max(abs(error))",
    "explained_variance": (
        f"if({is_non_constant('y_true')}, 1 - try_divide(var_pop(error), var_pop(y_true)), NULL)"
    ),
    "mean_error": "avg(error)",
    "std_error": population_std("error"),
    "error_skewness": _SKEWNESS,
    "error_kurtosis": _KURTOSIS,
    "early_prediction_score": f"coalesce(avg(if(error < 0, exp(error / {_ERROR_SCALE}), NULL)), 1D)",
    "conservative_score": f"coalesce(avg(if(error > 0, tanh(error / {_ERROR_SCALE}), NULL)), 0D)",
    "alpha_lambda": (
        f"if(bool_or(y_true + {_LABEL_EPSILON} = 0), NULL,"
        f" try_divide(1, 1 + avg(try_divide(abs(error), y_true + {_LABEL_EPSILON}))))"
    ),
    "normality_pvalue": normality_pvalue("count(*)", _SKEWNESS, _KURTOSIS),
    "pearson_correlation": correlation("y_true", "y_pred"),
}

# Metrics that also require each row's position and the previous row's values.
_SEQUENCE_METRIC_EXPRS = {
    "degradation_tracking_score": (
        f"if({is_non_constant(_TRUE_STEP)} OR {is_non_constant(_PRED_STEP)},"
        f" greatest({correlation(_TRUE_STEP, _PRED_STEP)}, 0D), double(count(*) > 1))"
    ),
    "prognostic_horizon": (
        f"coalesce(min(if(try_divide(abs(error), y_true) < {_ACCURACY_TOLERANCE}D, position, NULL)), 0)"
        " / count(*)"
    ),
    "error_autocorrelation": "coalesce({}, 0D)".format(
        correlation(
            "(y_true_previous - y_pred_previous)", "if(position > 0, error, NULL)"
        )
    ),
}

# Metrics that require each error's rank.
_Q1, _MEDIAN, _Q3 = (
    distribution_quantile_sql("error", quartile, 4, "error_below")
    for quartile in (1, 2, 3)
)
_QUANTILE_METRIC_EXPRS = {"median_error": _MEDIAN, "error_iqr": f"{_Q3} - {_Q1}"}
_SPEARMAN = "spearman_correlation"
_SEQUENCE_AGGREGATES = {
    "position": POSITION,
    "y_true_previous": RunningAggregate("nearest", "y_true", WindowFrame.BEFORE),
    "y_pred_previous": RunningAggregate("nearest", "y_pred", WindowFrame.BEFORE),
}


def with_error(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("error", F.expr("y_true - y_pred"))


def metric_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Return aggregate columns for `n` and the given metrics, which must not require ordering or ranks."""
    return [
        F.expr("count(*) AS n"),
        *(F.expr(f"{_SIMPLE_METRIC_EXPRS[name]} AS {name}") for name in metrics),
    ]


def evaluate(
    predictions: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = ALL_METRICS,
    order: Sequence[str] = CYCLE_KEYS,
) -> DataFrame:
    """Return one row per group of `keys` with the row count `n` and exact values for `metrics`.

    `predictions` must have non-null keys, `y_true` and `y_pred`. Sequence metrics sort by the `order` columns.
    A metric that is undefined for a group is null, unless its definition specifies a fallback.
    """
    unknown = set(metrics) - set(ALL_METRICS)
    if unknown:
        raise ValueError(f"Unknown metrics: {', '.join(sorted(unknown))}")
    if _SIMPLE_METRIC_EXPRS.keys() >= set(metrics):
        return with_error(predictions).groupBy(*keys).agg(*metric_aggregates(metrics))
    order = [column for column in order if column not in keys]
    options = {"keys": list(keys), "metrics": metrics, "order": order}
    return dispatch_by_group_size(
        predictions.select(*keys, *order, "y_true", "y_pred"),
        keys,
        partial(_evaluate_in_task, **options),
        partial(_evaluate_hot_keys, **options),
    ).selectExpr(*keys, "n", *metrics)


def summarize_folds(
    fold_metrics: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the per-fold rows plus a `mean` and a `std` row for each group, identified by `fold_label`.

    Folds are weighted equally. `std` is the population standard deviation, or null if any value is infinite.
    """

    def summary_struct_sql(label: str, agg_sql: Callable[[str], str]) -> str:
        return f"struct('{label}' AS fold_label, {listed(f'{agg_sql(m)} AS {m}' for m in metrics)})"

    def std_sql(metric: str) -> str:
        return f"if({is_finite(f'avg({metric})')}, {population_std(metric)}, NULL)"

    summary_expr = array(
        [
            summary_struct_sql("mean", "avg({})".format),
            summary_struct_sql("std", std_sql),
        ]
    )
    summary = fold_metrics.groupBy(*keys).agg(F.expr(f"{summary_expr} AS summary"))
    folds = fold_metrics.selectExpr(*keys, "string(fold) AS fold_label", *metrics)
    return folds.unionByName(summary.selectExpr(*keys, "inline(summary)"))


def _build_metric_columns(
    exprs: Mapping[str, str], metrics: Sequence[str]
) -> list[Column]:
    return [F.expr(f"{exprs[name]} AS {name}") for name in metrics if name in exprs]


def _evaluate_in_task(
    rows: DataFrame, keys: list[str], metrics: Sequence[str], order: list[str]
) -> DataFrame:
    ranked = rank_in_task(with_error(rows), keys, ["y_true", "y_pred", "error"], order)
    spearman = {_SPEARMAN: correlation("y_true_rank", "y_pred_rank")}
    return ranked.groupBy(*keys, "n").agg(
        *_build_metric_columns(
            _SIMPLE_METRIC_EXPRS
            | _SEQUENCE_METRIC_EXPRS
            | _QUANTILE_METRIC_EXPRS
            | spearman,
            metrics,
        )
    )


def _evaluate_hot_keys(
    rows: DataFrame, keys: list[str], metrics: Sequence[str], order: list[str]
) -> DataFrame:
    """Compute metrics for hot keys, running one distributed sort per required ordering concurrently."""

    def compute_simple_and_sequence_metrics() -> DataFrame:
        df = (
            with_running_aggregates_for_hot_keys(
                rows, keys, order, _SEQUENCE_AGGREGATES
            )
            if _SEQUENCE_METRIC_EXPRS.keys() & metrics
            else rows
        )
        metric_cols = _build_metric_columns(
            _SIMPLE_METRIC_EXPRS | _SEQUENCE_METRIC_EXPRS, metrics
        )
        return with_error(df).groupBy(keys).agg(F.count("*").alias("n"), *metric_cols)

    def compute_quantile_metrics() -> DataFrame:
        distribution = compute_distribution_near_quartiles(
            with_error(rows), keys, "error"
        ).withColumnRenamed("n_below", "error_below")
        return (
            distribution.groupBy(*keys, "n")
            .agg(*_build_metric_columns(_QUANTILE_METRIC_EXPRS, metrics))
            .drop("n")
        )

    jobs = [compute_simple_and_sequence_metrics]
    if _QUANTILE_METRIC_EXPRS.keys() & metrics:
        jobs.append(compute_quantile_metrics)
    if _SPEARMAN in metrics:
        jobs.append(
            partial(hot_rank_correlation, rows, keys, "y_true", "y_pred", _SPEARMAN)
        )
    return reduce(
        lambda left, right: left.join(right, keys),
        run_concurrently(rows.sparkSession, *jobs),
    )
