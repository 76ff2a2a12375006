from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import configured
from wearline.operators.groups import join_to_stored

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_to_stored_distributes_skewed_key_without_losing_rows(spark, how):
    skewed_df = spark.range(20_000, numPartitions=3).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 999, 1)) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id div 2 AS key", "id AS note")
    with configured(spark, MANY_PARTITIONS_CONF):
        joined = (
            join_to_stored(skewed_df, lookup_df, ["key"], how)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    expected = (
        skewed_df.join(lookup_df, "key", how)
        .toPandas()
        .sort_values(["id", "note"], ignore_index=True)
    )
    assert (
        joined[expected.columns]
        .sort_values(["id", "note"], ignore_index=True)
        .equals(expected)
    )
    assert joined.task.value_counts(normalize=True).max() < 0.15


def test_join_to_stored_handles_empty_input(spark):
    assert join_to_stored(spark.range(0), spark.range(5), ["id"]).collect() == []
