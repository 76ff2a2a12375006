"""Aggregate Spark SQL snippets for moments, correlation and percentiles.

Merging partial variances introduces floating-point error on a constant column, so constant columns
are always detected by comparing the minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Callable


def is_non_constant(value: str) -> str:
    """Test whether a group has at least two distinct non-null values. The result is never null."""
    return f"(NOT min({value}) <=> max({value}))"


def _zero_if_constant(value: str, statistic: str, min_count: int) -> str:
    return f"if(count({value}) < {min_count}, NULL, if({is_non_constant(value)}, {statistic}, 0D))"


def population_std(value: str) -> str:
    return _zero_if_constant(value, f"stddev_pop({value})", 1)


def sample_skew(value: str) -> str:
    """Return bias-corrected skewness: null for fewer than three values, 0 for a constant column."""
    n = f"double(count({value}))"
    corrected = f"skewness({value}) * try_divide(sqrt({n} * ({n} - 1)), {n} - 2)"
    return _zero_if_constant(value, corrected, 3)


def sample_kurtosis(value: str) -> str:
    """Return bias-corrected excess kurtosis: null for fewer than four values, 0 for a constant column."""
    n = f"double(count({value}))"
    corrected = f"(({n} + 1) * kurtosis({value}) + 6) * try_divide({n} - 1, ({n} - 2) * ({n} - 3))"
    return _zero_if_constant(value, corrected, 4)


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation of two columns, or null if either is constant.

    The columns must be null in the same rows. Spark's built-in `corr` raises on a constant column in ANSI mode.
    """
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if({is_non_constant(x)} AND {is_non_constant(y)}, {ratio}, NULL)"


def quantile(
    value_at: Callable[[str], str], n: str, numerator: int, denominator: int = 100
) -> str:
    """Return the linearly interpolated `numerator / denominator` quantile of `n` values.

    `value_at` returns the SQL for the value at a zero-based rank. Ranks use integer arithmetic,
    so a quantile that falls on a data point returns exactly that value.
    """
    scaled_rank = f"(bigint({n}) - 1) * {numerator}"
    lower = value_at(f"{scaled_rank} div {denominator}")
    upper = value_at(f"{scaled_rank} div {denominator} + 1")
    fraction = f"({scaled_rank} % {denominator} / {denominator})"
    return f"if({fraction} = 0, {lower}, {lower} + ({upper} - {lower}) * {fraction})"


def quantile_of_sorted(values: str, numerator: int, denominator: int = 100) -> str:
    """Return the exact quantile of a sorted array without nulls, or null if the array is empty."""
    return quantile(
        lambda rank: f"get({values}, int({rank}))",
        f"size({values})",
        numerator,
        denominator,
    )


def normality_pvalue(count: str, skewness: str, kurtosis: str) -> str:
    """Return the p-value of the D'Agostino-Pearson K-squared test, or null for fewer than eight values.

    The arguments are columns holding the sample size, population skewness and population excess
    kurtosis. Each moment is transformed to a z-score (D'Agostino 1970; Anscombe and Glynn
    1983), and the sum of their squares is chi-squared with two degrees of freedom.
    """
    n = f"double({count})"

    scaled_skew = f"{skewness} * sqrt(try_divide(({n} + 1) * ({n} + 3), 6 * ({n} - 2)))"
    beta2 = (
        f"try_divide(3 * ({n} * {n} + 27 * {n} - 70) * ({n} + 1) * ({n} + 3),"
        f" ({n} - 2) * ({n} + 5) * ({n} + 7) * ({n} + 9))"
    )
    w_squared = f"(sqrt(2 * ({beta2} - 1)) - 1)"
    z_skew = f"try_divide(asinh({scaled_skew} * sqrt(({w_squared} - 1) / 2)), sqrt(ln({w_squared}) / 2))"

    kurtosis_variance = (
        f"24 * {n} * ({n} - 2) * ({n} - 3) / (pow({n} + 1, 2) * ({n} + 3) * ({n} + 5))"
    )
    scaled_kurtosis = (
        f"try_divide({kurtosis} + 6 / ({n} + 1), sqrt({kurtosis_variance}))"
    )
    inverse_skew = (
        f"(({n} + 7) * ({n} + 9) / (6 * ({n} * {n} - 5 * {n} + 2))"
        f" * sqrt({n} * ({n} - 2) * ({n} - 3) / (6 * ({n} + 3) * ({n} + 5))))"
    )
    dof = f"(6 + 8 * {inverse_skew} * exp(asinh(2 * {inverse_skew})))"
    cube_root = f"cbrt(try_divide(1 - 2 / {dof}, 1 + {scaled_kurtosis} * sqrt(2 / ({dof} - 4))))"
    z_kurtosis = f"(1 - 2 / (9 * {dof}) - {cube_root}) * sqrt(4.5D * {dof})"

    return f"if({count} < 8, NULL, exp(-(pow({z_skew}, 2) + pow({z_kurtosis}, 2)) / 2))"
