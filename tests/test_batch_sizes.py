"""Tests that Arrow batches sent to Python workers stay bounded regardless of fleet size."""

from __future__ import annotations

import pyarrow as pa

from tests.test_incremental import make_readings
from wearline.columns import ENGINE_KEYS
from wearline.models.window_set import WindowSet, WindowShape, unpack_windows
from wearline.operators.series import Series
from wearline.plans.explanation import WIDE_INPUTS
from wearline.session import ARROW_BATCH_BYTES, limit_arrow_batches
from wearline.streaming.cycle_windows import emit_completed_windows
from wearline.streaming.runner import TriggerConfig, read_table_stream

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_large_window_partition_is_split_into_small_arrow_batches(spark):
    readings_df = make_readings(
        spark.newSession(), range(500), "sequence(1, 250)"
    ).selectExpr("*", "1D AS rul")
    packs_df = WindowSet.cut(
        Series(readings_df, ENGINE_KEYS, "cycle_no")
    ).packs.coalesce(1)
    sizes_df = packs_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size bigint",
    )
    sizes = [row.size for row in sizes_df.collect()]
    assert sum(sizes) > 12e6 and max(sizes) < 5e6


def test_preserves_smaller_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "1m")
    limit_arrow_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "1m"


def test_bundled_message_stream_limits_arrow_batch_size(spark, tiny_dir):
    session = spark.newSession()
    messages_df = read_table_stream(session, tiny_dir, "telemetry", TriggerConfig())
    emit_completed_windows(
        messages_df, 1, lambda inputs: {"cycle": inputs[:, 0, 0]}, "cycle double"
    )
    assert session.conf.get(BATCH_BYTES_CONF) == str(ARROW_BATCH_BYTES.default)


def test_wide_windows_are_unpacked_in_bounded_batches(spark):
    readings_df = make_readings(spark, range(20), "sequence(1, 250)").selectExpr(
        "*", "1D AS rul"
    )
    windows = WindowSet.cut(
        Series(readings_df, ENGINE_KEYS, "cycle_no"),
        WindowShape(inputs=WIDE_INPUTS),
        need_inputs=False,
    )
    batches = list(
        unpack_windows(
            windows.packs.toArrow().combine_chunks().to_batches(), windows.shape
        )
    )
    assert sum(map(len, batches)) == windows.count() > 4000
    assert max(batch.values.nbytes for batch in batches) < 7e6
