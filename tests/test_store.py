from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.comparison import get_physical_plan
from tests.conftest import configured
from tests.work import recorded_work
from wearline.session import get_shared_dir, create_small_df
from wearline.sources.store import RETENTION_COMMITS, KeyedTable, MergeRule, Table


def make_key_value_df(spark, *records: tuple[int, str]) -> DataFrame:
    return create_small_df(spark, records, "k bigint, v string")


def contents(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["k"])
    table.replace(make_key_value_df(spark, (1, "old")))
    with pytest.raises(Exception, match="power cut"):
        table.replace(
            spark.range(9).selectExpr(
                "id AS k", "if(id < 8, 'x', raise_error('power cut')) AS v"
            )
        )
    assert contents(table.read()) == [(1, "old")]
    table.replace(make_key_value_df(spark, (2, "new")))
    assert contents(table.read()) == [(2, "new")]


def test_writer_deletes_only_its_own_superseded_commits(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    Table(spark, str(tmp_path)).replace(make_key_value_df(spark, (1, "an earlier run")))
    existing_paths = set(tmp_path.rglob("*"))
    table = Table(spark, str(tmp_path))
    for commit_no in range(RETENTION_COMMITS + 4):
        table.replace(make_key_value_df(spark, (commit_no, "this run")))
    assert (
        existing_paths < set(tmp_path.rglob("*"))
        and len(list(tmp_path.glob("commit=*"))) == RETENTION_COMMITS + 2
    )
    assert contents(table.read()) == [(RETENTION_COMMITS + 3, "this run")]


def test_key_lookup_skips_unrelated_parquet_pages(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), ["k"], is_sorted=True, max_parts=1
    )
    with configured(spark, {"parquet.page.row.count.limit": 100}):
        table.replace(
            spark.range(30_000).selectExpr(
                "id * 7 % 30000 AS k", "md5(string(id)) AS v"
            )
        )
    for batch_id in range(5):
        table.append(
            make_key_value_df(spark, (7, f"update {batch_id}"), (batch_id, "other")),
            f"batch-{batch_id}",
        )
    with recorded_work(spark, tmp_path) as metrics:
        rows = contents(
            table.read(
                among=make_key_value_df(
                    spark, (7, ""), (29_000, ""), (40_000, "")
                ).select("k")
            )
        )
    assert [k for k, _ in rows] == [7, 29_000] and rows[0] == (7, "update 4")
    assert 0 < metrics.records_read < 500


def test_duplicates_are_aggregated_on_write_and_merged_with_one_join(spark, tmp_path):
    schema = "k bigint, version bigint, v string, n bigint"
    table = KeyedTable(
        spark, str(tmp_path), ["k"], MergeRule(["version"], {"n": "sum"})
    )
    table.replace(
        create_small_df(
            spark,
            [(1, None, "old", 5), (2, 9, "newest", None), (3, None, "alone", 1)],
            schema,
        )
    )
    table.append(
        create_small_df(
            spark,
            [*[(1, 4, None, 1)] * 50, (2, 8, "stale", 2), (4, None, "new", 3)],
            schema,
        ),
        "a",
    )
    assert table.read_part("a").count() == 3
    assert contents(table.read()) == [
        (1, 4, None, 55),
        (2, 9, "newest", 2),
        (3, None, "alone", 1),
        (4, None, "new", 3),
    ]
    assert (
        get_physical_plan(table.read()).count("Join"),
        get_physical_plan(table.read()).count("FileScan"),
    ) == (1, 2)


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["k"])
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_key_value_df(spark))
    assert table.read().dtypes == [("k", "bigint"), ("v", "string")]
    table.append(make_key_value_df(spark, (1, "a")), "later")
    assert contents(table.read()) == [(1, "a")]


def test_replayed_part_overwrites_previous_attempt_even_after_compaction(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), max_parts=1)
    for batch_id in range(3):
        table.append(
            make_key_value_df(spark, (batch_id, "first attempt")), f"batch-{batch_id}"
        )
        table.append(
            make_key_value_df(spark, (batch_id, "replay")), f"batch-{batch_id}"
        )
    assert contents(table.read()) == [(batch_id, "replay") for batch_id in range(3)]
    assert contents(table.read(without="batch-2")) == [(0, "replay"), (1, "replay")]
    assert any(path.name.endswith("snapshot") for path in tmp_path.iterdir())


def test_upserts_keep_one_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_parts=2)
    table.replace(make_key_value_df(spark, (1, "base"), (2, "base")))
    for batch_id in range(4):
        table.append(
            make_key_value_df(spark, (2, f"update {batch_id}"), (10 + batch_id, "new")),
            f"batch-{batch_id}",
        )
    assert contents(table.read()) == [
        (1, "base"),
        (2, "update 3"),
        *((k, "new") for k in range(10, 14)),
    ]
    assert contents(
        table.read(among=make_key_value_df(spark, (2, "")).select("k"))
    ) == [(2, "update 3")]


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_parts=2)
    table.replace(spark.range(20_000).selectExpr("id AS k", "md5(string(id)) AS v"))
    for batch_id in range(5):
        table.append(
            make_key_value_df(spark, (0, f"update {batch_id}"), (-1 - batch_id, "new")),
            f"batch-{batch_id}",
        )
    assert len(list(tmp_path.glob("*snapshot"))) == 1
    assert contents(table.read().where("k <= 0")) == [
        *((k, "new") for k in range(-5, 0)),
        (0, "update 4"),
    ]
    assert contents(table.read(without="batch-4").where("k = 0")) == [(0, "update 3")]
    assert table.read().count() == 20_005


def test_append_rejects_path_traversal_in_part_name(spark, tmp_path):
    with pytest.raises(ValueError, match="part name"):
        Table(spark, str(tmp_path)).append(make_key_value_df(spark), "../elsewhere")


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_computed_values_compress_better_than_with_default_codec(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "transform(sequence(1, 12), i -> pmod(hash(id, i), 900) / 7D) AS v"
    )
    df.write.option("parquet.enable.dictionary", False).parquet(
        str(tmp_path / "default")
    )
    Table(spark, str(tmp_path / "table"), dictionary=False).replace(df)
    table_bytes, default_bytes = (
        sum(f.stat().st_size for f in (tmp_path / subdir).rglob("*.parquet"))
        for subdir in ("table", "default")
    )
    assert table_bytes < 0.8 * default_bytes
