"""Partitioned writes of wide rows must avoid a sort, which would spill to disk."""

from __future__ import annotations

from tests.work import recorded_work
from wearline.sources.store import Table


def test_wide_rows_are_partitioned_without_sort_in_default_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    wide_df = session.range(0, 200, 1, 2).selectExpr(
        "id", "id % 8 AS dataset_id", "array_repeat(id / 7, 325) AS cells"
    )
    table = Table(session, str(tmp_path / "wide"), ["dataset_id"], dictionary=False)
    with recorded_work(session, tmp_path) as metrics:
        table.replace(wide_df)
    assert metrics.records_read == 200 and metrics.bytes_held == 0
    assert sorted(table.read().collect()) == wide_df.collect()
