"""Profiling and data quality checks for a fleet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.columns import CHANNEL_COLUMNS, ENGINE_KEYS, SUBFLEET_KEYS
from wearline.functions.scalar import array, column_names_literal, null_count
from wearline.functions.statistics import population_std, is_non_constant
from wearline.operators.series import Series

CHECKED_COLUMNS = ["cycle_no", *CHANNEL_COLUMNS, "rul"]
PROFILE_PERCENTS = (25, 50, 75, 90, 95)


def compute_length_statistics(fleet: Series) -> DataFrame:
    """Return the engine count and series length statistics for each dataset and split."""
    return (
        fleet.lengths()
        .groupBy(SUBFLEET_KEYS)
        .agg(
            F.count("*").alias("total_engines"),
            F.avg("length").alias("avg_cycles"),
            F.min("length").alias("min_cycles"),
            F.max("length").alias("max_cycles"),
            F.expr(population_std("length")).alias("std_cycles"),
        )
    )


def check_engine_quality(
    readings_df: DataFrame, columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Return one row per engine with a possibly empty array of data quality `issues`.

    Readings with a null `engine_id` are reported as a separate group. Duplicate rows (same
    `reading_id`) are counted once. Duplicates cannot affect whether a column is constant, so only
    the few invalid rows need deduplicating and the full table is never shuffled.
    """
    constant_columns_sql = array(
        f"if({is_non_constant(column)}, NULL, '{column}')" for column in columns
    )
    engines_df = readings_df.groupBy(ENGINE_KEYS).agg(
        F.expr(f"array_compact({constant_columns_sql}) AS constants")
    )
    defect_counts_df = (
        readings_df.selectExpr(
            "reading_id",
            *ENGINE_KEYS,
            f"{null_count(columns)} AS nulls",
            "rul < 0 AS is_negative",
        )
        .where("nulls > 0 OR is_negative OR engine_id IS NULL")
        .distinct()
        .groupBy(ENGINE_KEYS)
        .agg(
            F.sum("nulls").alias("nulls"),
            F.count_if("is_negative").alias("negatives"),
            F.count("*").alias("defective_rows"),
        )
    )
    metrics_df = (
        engines_df.unionByName(defect_counts_df, allowMissingColumns=True)
        .groupBy(ENGINE_KEYS)
        .agg(
            *(
                F.max(c).alias(c)
                for c in ("constants", "nulls", "negatives", "defective_rows")
            )
        )
    )

    def build_issue_sql(
        name: str, count_sql: str, column_names_sql: str = "cast(NULL AS array<string>)"
    ) -> str:
        return f"struct('{name}' AS issue, bigint({count_sql}) AS issue_count, {column_names_sql} AS column_names)"

    engine_issues_sql = array(
        [
            build_issue_sql("missing_values", "nulls"),
            build_issue_sql("constant_columns", "size(constants)", "constants"),
            build_issue_sql("negative_rul", "negatives"),
        ]
    )
    loading_issues_sql = array([build_issue_sql("loading_error", "defective_rows")])
    issues_sql = f"if(engine_id IS NULL, {loading_issues_sql}, {engine_issues_sql})"
    return metrics_df.selectExpr(
        *ENGINE_KEYS, f"filter({issues_sql}, i -> i.issue_count > 0) AS issues"
    )


def quality_issues(quality_df: DataFrame) -> DataFrame:
    """Explode the output of `check_engine_quality` into one row per engine and issue."""
    return quality_df.selectExpr(*ENGINE_KEYS, "inline(issues)")


def summarize_quality(quality_df: DataFrame) -> DataFrame:
    """Count all engines and those with issues in `check_engine_quality` output, by dataset and split."""
    return quality_df.groupBy(SUBFLEET_KEYS).agg(
        F.count("engine_id").alias("total_engines"),
        F.expr(
            "count_if(engine_id IS NOT NULL AND size(issues) > 0) AS engines_with_issues"
        ),
    )


def profile_channels(
    df: DataFrame, keys: Sequence[str], channels: Sequence[str] = CHANNEL_COLUMNS
) -> DataFrame:
    """Compute counts, min/max, and approximate percentiles and distinct counts per group and channel.

    The input is scanned once and only fixed-size sketches are shuffled. Percentiles (KLL sketch) have
    a rank error of about 0.1%, and distinct counts (HyperLogLog) have a relative error below 1%.
    """
    hll_sketch_sql = "hll_sketch_agg(if(reading IS NULL, NULL, xxhash64(reading)), 14)"
    profile_df = (
        df.selectExpr(*keys, f"posexplode({array(channels)}) AS (slot, reading)")
        .groupBy(*keys, "slot")
        .agg(
            F.count("reading").alias("n"),
            F.expr("count_if(reading IS NULL) AS n_missing"),
            F.min("reading").alias("min_value"),
            F.max("reading").alias("max_value"),
            F.expr(f"hll_sketch_estimate({hll_sketch_sql}) AS distinct_values"),
            F.expr("kll_sketch_agg_double(reading, 2000) AS sketch"),
        )
    )
    return profile_df.selectExpr(
        *keys,
        f"{column_names_literal(channels)}[slot] AS channel",
        *profile_df.drop(*keys, "slot", "sketch").columns,
        *(
            f"if(n = 0, NULL, kll_sketch_get_quantile_double(sketch, {percentile / 100}D)) AS p{percentile}"
            for percentile in PROFILE_PERCENTS
        ),
    )
