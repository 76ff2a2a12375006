from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import configured
from tests.work import recorded_work
from wearline.operators.metrics import evaluate
from wearline.session import HOT_KEY_ROWS


def test_hot_key_quartiles_are_exact_without_shuffling_errors(spark, tmp_path):
    error_expr = "array(hash(id) / 1e7, double(id div 3 % 2) * 1e300, hash(id) / 1e9 * (id % 7 div 6))[id % 3]"
    scored_df = spark.range(120_000).selectExpr(
        "id % 3 AS fold", f"double({error_expr}) AS y_true", "0D AS y_pred"
    )
    with configured(spark, {HOT_KEY_ROWS.key: 10_000}), recorded_work(
        spark, tmp_path
    ) as task_metrics:
        results = evaluate(
            scored_df.coalesce(1), ["fold"], ["median_error", "error_iqr"], order=[]
        ).collect()
    errors_by_fold = scored_df.toPandas().groupby("fold").y_true
    for row in results:
        q1, median, q3 = np.percentile(errors_by_fold.get_group(row.fold), [25, 50, 75])
        assert (row.median_error, row.error_iqr) == pytest.approx(
            (median, q3 - q1), rel=1e-12
        )
    assert len(results) == 3 and task_metrics.bytes_shuffled < 150_000
