"""Streaming jobs must produce the same final tables regardless of micro-batch size or restarts."""

from __future__ import annotations

import os
import shutil
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.comparison import read_output_table
from wearline.catalog import JOBS
from wearline.sources.store import Table
from wearline.sources.tables import table_path

LIVE_CYCLE_KEYS = ["dataset_id", "engine_id", "cycle_no"]


def split_into_micro_batches(
    data_dir: str, table_name: str, n_batches: int = 3
) -> list[pa.Table]:
    """Split a table into micro-batches to simulate incremental arrival."""
    table = pq.read_table(table_path(data_dir, table_name))
    if table_name == "csv_lines":
        paths = sorted(set(table["file_path"].to_pylist()), reverse=True)
        return [
            table.filter(pc.field("file_path").isin(paths[i::n_batches]))
            for i in range(n_batches)
        ]
    if table_name == "telemetry":
        table = table.sort_by(
            [("arrival_time", "ascending"), ("message_id", "ascending")]
        )
    # Overlap the slices by one row so that duplicates also occur across batches.
    boundaries = np.linspace(0, len(table), n_batches + 1, dtype=int)
    *early_batches, last_batch = (
        table[max(start - 1, 0) : end]
        for start, end in zip(boundaries, boundaries[1:], strict=False)
    )
    # The early batches are pending at the same time, with their rows interleaved.
    pending = pa.concat_tables(early_batches)
    return [
        *(
            pending.take(np.arange(offset, len(pending), n_batches - 1)[::-1])
            for offset in range(n_batches - 1)
        ),
        last_batch,
    ]


def test_every_message_is_counted_or_rejected(spark, awkward_dir, tmp_path):
    daily_stats_pdf = JOBS["stream_quality_monitor"](
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    rejected_pdf = read_output_table(spark, tmp_path / "set_aside").toPandas()
    assert set(rejected_pdf.reason) == {"late", "unusable"}
    n_messages = brute_force.load(awkward_dir, "telemetry").message_id.nunique()
    assert daily_stats_pdf.messages.sum() + len(rejected_pdf) == n_messages


def test_messages_without_a_key_are_quarantined(spark, awkward_dir, tmp_path):
    JOBS["stream_telemetry_upsert"](spark, awkward_dir, str(tmp_path))
    assert read_output_table(spark, tmp_path / "quarantine").count() == 4
