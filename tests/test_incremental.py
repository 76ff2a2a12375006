"""Tests that incremental work scales with batch size, not history: sessions, error sums and the feature store."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.awkward_tables import (
    CHANNEL_BASELINES,
    START_TIME,
    to_arrow_table,
    build_tables,
    write_tables,
)
from tests.work import recorded_work
from wearline.columns import CHANNEL_COLUMNS, CYCLE_KEYS, ENGINE_KEYS
from wearline.operators.series import Series
from wearline.streaming.monitors import stream_error_monitor


class LandingZone:
    """A data directory that receives the Parquet files of one table, one file at a time."""

    def __init__(self, base_dir: Path, table: str):
        self.data_dir = write_tables(
            base_dir, {"saved_models": build_tables()["saved_models"]}
        )
        self.table = table
        self.files = base_dir / f"{table}.parquet"
        self.files.unlink()
        self.files.mkdir()

    def land(self, rows: list[dict]) -> None:
        pq.write_table(
            to_arrow_table(self.table, rows),
            self.files / f"{len(list(self.files.iterdir()))}.parquet",
        )


def messages(*specs: tuple) -> list[dict]:
    """Build messages from (engine, cycle, event hour, arrival hour) tuples, optionally followed by null channels."""

    def build_message(
        engine_id, cycle_no, event_hour, arrival_hour, *null_channels
    ) -> dict:
        message_id = hash((engine_id or 0, cycle_no, round(arrival_hour * 1e12)))
        values = CHANNEL_BASELINES + np.random.default_rng(abs(message_id)).normal(
            size=len(CHANNEL_COLUMNS)
        )
        timestamps = {
            "event_time": START_TIME + timedelta(hours=event_hour),
            "arrival_time": START_TIME + timedelta(hours=arrival_hour),
        }
        keys = {
            "message_id": message_id,
            "dataset_id": 1,
            "engine_id": engine_id,
            "cycle_no": cycle_no,
        }
        return (
            keys
            | timestamps
            | dict(zip(CHANNEL_COLUMNS, values))
            | dict.fromkeys(null_channels)
        )

    return [build_message(*spec) for spec in specs]


def get_state_bytes_per_engine(spark, output_dir: Path) -> dict[int, int]:
    """Return the size in bytes of the messages buffered in the state store for each engine."""
    rows = (
        spark.read.format("statestore")
        .load(str(output_dir / "stream_progress"))
        .collect()
    )
    return {
        row.key.engine_id: sum(map(len, row.value.groupState.messages)) for row in rows
    }


def make_predictions(
    first_id: int, engines: range, cycles: range, y_pred: float | None
) -> list[dict]:
    common_fields = {
        "model_name": "m",
        "dataset_id": 1,
        "split": "test",
        "y_true": 1.0,
        "y_pred": y_pred,
        "scored_at": START_TIME,
    }
    keys = (
        {"engine_id": engine, "cycle_no": cycle}
        for engine in engines
        for cycle in cycles
    )
    return [
        common_fields | key | {"prediction_id": first_id + offset}
        for offset, key in enumerate(keys)
    ]


def test_error_monitor_retracts_extreme_errors_exactly_without_rereading_history(
    spark, tmp_path
):
    def count_last_batch_reads(n_cycles: int) -> int:
        landing_zone = LandingZone(tmp_path / f"data-{n_cycles}", "predictions")
        output_dir = str(tmp_path / f"output-{n_cycles}")
        landing_zone.land(make_predictions(0, range(40), range(1, n_cycles), 0.9))
        landing_zone.land(make_predictions(10**6, range(40), range(1), 1e200))
        assert (
            stream_error_monitor(spark, landing_zone.data_dir, output_dir).first().rmse
            == np.inf
        )
        landing_zone.land(make_predictions(10**7, range(40), range(1), None))
        with recorded_work(spark, tmp_path) as task_metrics:
            row = stream_error_monitor(spark, landing_zone.data_dir, output_dir).first()
        assert row[2:] == pytest.approx(
            (40 * (n_cycles - 1), 0.1, 0.1, 0.1, 0), rel=1e-12
        )
        return task_metrics.records_read

    assert max(count_last_batch_reads(200), count_last_batch_reads(2000)) < 100


def make_readings(spark, engines: range, cycles_sql: str, seed: int = 0) -> DataFrame:
    """Generate synthetic readings with some nulls; `cycles_sql` is a SQL expression for an engine's array of cycles."""
    key_exprs = (
        "1L dataset_id",
        "'test' split",
        "id engine_id",
        f"explode({cycles_sql}) cycle_no",
    )
    hash_exprs = (
        f"pmod(xxhash64({seed}, {channel_index}, engine_id, cycle_no), 10000)"
        for channel_index in range(len(CHANNEL_COLUMNS))
    )
    value_exprs = (
        f"if({hash_expr} < 100, NULL, {hash_expr} / 7D) {name}"
        for hash_expr, name in zip(hash_exprs, CHANNEL_COLUMNS)
    )
    keys_df = spark.range(engines.start, engines.stop, engines.step).selectExpr(
        *key_exprs
    )
    return keys_df.selectExpr(*ENGINE_KEYS, "bigint(cycle_no) cycle_no", *value_exprs)


def recompute_features(*batches: DataFrame) -> pa.Table:
    readings = (
        pd.concat(batch.toPandas() for batch in batches)
        .drop_duplicates(CYCLE_KEYS, keep="last")
        .sort_values(CYCLE_KEYS)
    )
    readings = readings.melt(CYCLE_KEYS, var_name="channel", value_name="reading")
    series = readings.groupby([*ENGINE_KEYS, "channel"]).reading
    means = {
        "cummean": series.transform(lambda group: group.expanding().mean()),
        "rolling_mean_20": series.transform(lambda group: group.rolling(20).mean()),
    }
    return pa.Table.from_pandas(
        readings.assign(diff_1=series.diff(), **means), preserve_index=False
    )
