"""Tests for the side outputs and diagnostics of the loading, profiling and feature jobs."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.awkward_tables import write_tables
from tests.comparison import read_output_table
from wearline.columns import CHANNEL_COLUMNS
from wearline.operators.series import Series
from wearline.plans import fleet
from wearline.streaming.upserts import stream_csv_ingest


def test_unknown_engine_lookup_reports_available_ids(
    spark, awkward_dir, tmp_path, caplog
):
    assert fleet.engine_lookup(
        spark, awkward_dir, str(tmp_path), engine_id=404
    ).isEmpty()
    assert "[1, 2, 50]" in caplog.text
    assert read_output_table(spark, tmp_path / "available_engines").count() == 3


def test_reports_skipped_request_entries(spark, awkward_dir, tmp_path):
    fleet.engine_set_load(spark, awkward_dir, str(tmp_path))
    assert set(
        map(tuple, read_output_table(spark, tmp_path / "skipped_entries").collect())
    ) == {
        (2, 1, "train ", 1, "unknown_engine"),
        (3, 9, "test", 1, "unknown_engine"),
        (3, 3, "test", 99, "unknown_engine"),
        (3, None, "test", 1, "incomplete_entry"),
    }


def test_cleaning_quarantines_rows_with_missing_keys(spark, awkward_dir, tmp_path):
    fleet.fleet_cleaning(spark, awkward_dir, str(tmp_path))
    assert read_output_table(spark, tmp_path / "quarantine").count() == 5


def test_channel_profile_stays_within_error_bounds(spark, small_dir):
    grouped_readings = brute_force.load(small_dir, "readings").groupby(
        ["dataset_id", "split"]
    )
    profile = fleet.approx_channel_profile(spark, small_dir).collect()
    assert len(profile) == len(grouped_readings) * len(CHANNEL_COLUMNS)
    for row in profile:
        column = grouped_readings.get_group((row.dataset_id, row.split))[row.channel]
        values = column.dropna()
        expected = (len(values), column.isna().sum(), values.min(), values.max())
        assert (row.n, row.n_missing, row.min_value, row.max_value) == expected
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.03)
        for percentile in (25, 50, 75, 90, 95):
            assert (values < row[f"p{percentile}"]).mean() <= percentile / 100 + 0.005
            assert (values <= row[f"p{percentile}"]).mean() >= percentile / 100 - 0.005


def test_channel_profile_handles_all_null_channel(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"readings": [{"reading_id": 1, "dataset_id": 1, "split": "test"}]}
    )
    assert fleet.approx_channel_profile(spark, data_dir).first()[3:] == (
        0,
        1,
        None,
        None,
        0,
        *[None] * 5,
    )
