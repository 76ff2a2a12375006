"""Tests that compare the skew-safe operators with native window functions and joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan
from tests.conftest import configured
from wearline.operators.groups import join_groups
from wearline.operators.ranking import (
    with_row_number,
    compute_percentiles,
    with_running_aggregates,
)
from wearline.operators.running import WindowFrame, RunningAggregate
from wearline.operators.series import Lag, Series
from wearline.session import HOT_KEY_ROWS, SEGMENT_BITS, create_small_df

ALL_AGGREGATES = {
    f"{function}_{frame.name.lower()}": RunningAggregate(function, "x", frame)
    for function in ("count", "sum", "min", "max", "nearest")
    for frame in WindowFrame
}


@pytest.fixture
def rows(strained) -> DataFrame:
    """Return three series with gaps of varying size and long runs of nulls."""
    rng = np.random.default_rng(1)
    records = [
        (key, int(position), None if index // 40 % 2 else float(rng.integers(9)))
        for key, n in (("long", 400), ("short", 3), ("single", 1))
        for index, position in enumerate(
            np.cumsum(rng.choice([1, 1, 1, 1, 2, 64, 300], n)) - 200
        )
    ]
    return create_small_df(
        strained, records, "name string, t bigint, x double"
    ).repartition(3)


def aggregate_with_native_windows(df: DataFrame) -> DataFrame:
    def to_window_sql(aggregate: RunningAggregate) -> str:
        function_sql = (
            "last(x, true)"
            if aggregate.function == "nearest"
            else f"{aggregate.function}(x)"
        )
        return f"{function_sql} {aggregate.reach.over(['name'], 't')}"

    return df.selectExpr(
        "*", *(f"{to_window_sql(x)} AS {name}" for name, x in ALL_AGGREGATES.items())
    )


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_running_aggregates_span_segments(strained, rows):
    assert_same_rows(
        Series(rows, ["name"], "t").scan(ALL_AGGREGATES),
        aggregate_with_native_windows(rows),
    )


def test_running_aggregates_span_range_partitions(strained, rows):
    assert_same_rows(
        with_running_aggregates(rows, ["name"], ["t"], ALL_AGGREGATES),
        aggregate_with_native_windows(rows),
    )


@pytest.mark.parametrize(
    ("bits", "offset"), [(2, 7), (7, 1), (7, 25), (9, 3), (9, 70), (20, 5)]
)
def test_lags_span_sparse_segments(strained, rows, bits, offset):
    expected_df = rows.selectExpr(
        "*", f"lag(t, {offset}) OVER (PARTITION BY name ORDER BY t) AS earlier"
    )
    with configured(strained, {SEGMENT_BITS.key: bits}):
        assert_same_rows(
            Series(rows, ["name"], "t").scan({"earlier": Lag("t", offset)}), expected_df
        )


def test_task_input_is_bounded_for_long_series_and_heavy_duplication(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "1 AS name", "if(id < 40000, id, 7) AS t", "id AS version"
    )
    series = Series(skewed_df, ["name"], "t", "version")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes_df = series.map_segments(
            lambda batch: batch.at(batch.starts, {"size": batch.ends - batch.starts}),
            [],
            lookback=25,
        )
        assert max(row["size"] for row in sizes_df.collect()) <= 4096 + 64
        assert "Partial" in get_physical_plan(sizes_df)
        assert series.scan({}).where("t = 7").count() == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(strained, rows, how):
    lookup_df = create_small_df(
        strained, [("long", 1), ("long", 2), ("short", 3)], "name string, y int"
    )
    assert_same_rows(
        join_groups(rows, lookup_df, ["name"], how), rows.join(lookup_df, "name", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(strained, rows):
    joined_df = join_groups(
        rows, create_small_df(strained, [("long", 1)], "name string, y int"), ["name"]
    )
    assert max_partition_rows(joined_df) < 200


def test_row_number_distributes_hot_key_across_partitions(strained, rows):
    numbered_df = with_row_number(rows, ["name"], [F.desc("t")])
    assert max_partition_rows(numbered_df) < 300
    assert sorted(
        row.place for row in numbered_df.where("name = 'long'").collect()
    ) == [*range(1, 401)]


@pytest.mark.parametrize("hot_key_rows", [1, 10_000])
def test_percentiles_are_exact(strained, rows, hot_key_rows):
    percentiles = [0, 1, 50, 90, 100]
    expected_df = rows.groupBy("name").agg(
        F.count("x").alias("n"),
        *(F.percentile("x", p / 100).alias(f"p{p}") for p in percentiles),
    )
    with configured(strained, {HOT_KEY_ROWS.key: hot_key_rows}):
        assert_same_rows(
            compute_percentiles(rows, ["name"], "x", percentiles), expected_df
        )
