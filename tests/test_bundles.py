"""Tests that shuffling readings in compressed bundles is lossless. All readings are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from wearline.columns import CHANNEL_COLUMNS
from wearline.functions.arrays import lists_to_matrix, append_columns
from wearline.operators import bundles
from wearline.operators.segments import VALUES
from wearline.operators.series import Series


def make_interleaved_readings(spark, n_rows: int, n_engines: int):
    """Generate readings interleaved round-robin across engines, as in a live fleet."""
    key_exprs = (
        "1L AS dataset_id",
        "'train' AS split",
        f"id % {n_engines} AS engine_id",
        f"id div {n_engines} AS cycle_no",
    )
    channel_exprs = (
        f"round(500 + randn({seed}), {seed % 4}) AS {name}"
        for seed, name in enumerate(CHANNEL_COLUMNS)
    )
    return spark.range(0, n_rows, 1, 2).selectExpr(
        "id AS reading_id", *key_exprs, *channel_exprs, "1D AS rul"
    )


def test_floats_round_trip_bit_for_bit(spark):
    rng = np.random.default_rng(0)
    values = np.column_stack(
        [rng.normal(size=500), rng.normal(size=500).round(2), np.full(500, np.nan)]
    )
    edge_cases = [
        0.0,
        -0.0,
        np.nan,
        np.inf,
        -np.inf,
        5e-324,
        1.7e308,
        2.0**63,
        -(2.0**63),
        2.0**53 + 2,
        0.1 + 0.2,
    ]
    values[: len(edge_cases), 1] = edge_cases
    input_df = spark.createDataFrame(
        pa.table(
            append_columns(pa.record_batch({"id": np.arange(500)}), {VALUES: values})
        )
    )
    result_df = bundles.map_buckets(
        input_df,
        [],
        ["id"],
        values.shape,
        lambda bucket: [bucket],
        input_df.schema.toDDL(),
    )
    assert (
        lists_to_matrix(
            result_df.toArrow().sort_by("id")[VALUES].combine_chunks(), 3
        ).tobytes()
        == values.tobytes()
    )
