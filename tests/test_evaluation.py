"""Tests for metric values, the metrics history and approximate evaluations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tests.comparison import assert_same_rows, read_output_table
from wearline.functions.statistics import normality_pvalue
from wearline.operators.metrics import ALL_METRICS, evaluate
from wearline.plans import evaluation
from wearline.session import create_small_df


def test_metrics_match_hand_computed_values(spark):
    records = [
        ("m", 1, 40.0, 20.0),
        ("m", 2, 30.0, 31.0),
        ("m", 3, 10.0, 20.0),
        ("m", 4, 0.0, 0.0),
    ]
    predictions_df = create_small_df(
        spark, records, "model string, t int, y_true double, y_pred double"
    )
    metrics = evaluate(predictions_df, ["model"], order=["t"]).first().asDict()
    expected = {
        "mse": 501 / 4,
        "mape": 100 * (0.5 + 1 / 30 + 1) / 3,
        "r2": 1 - 501 / 1000,
        "median_error": -0.5,
        "error_iqr": 5 + 3.25,
        "early_prediction_score": (math.exp(-0.1) + math.exp(-1)) / 2,
        "conservative_score": math.tanh(2),
        "degradation_tracking_score": np.corrcoef([-10, -20, -10], [11, -11, -20])[
            0, 1
        ],
        "prognostic_horizon": 1 / 4,
        "spearman_correlation": np.corrcoef([4, 3, 2, 1], [2.5, 4, 2.5, 1])[0, 1],
        "error_autocorrelation": np.corrcoef([20, -1, -10], [-1, -10, 0])[0, 1],
        "normality_pvalue": None,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)


def test_normality_pvalue_of_uniform_values(spark):
    """The integers 0 to 19 have zero skewness and a kurtosis z-score of -1.70581042."""
    pvalue_df = spark.range(20).selectExpr(
        normality_pvalue("count(*)", "skewness(id)", "kurtosis(id)")
    )
    assert pvalue_df.first()[0] == pytest.approx(math.exp(-(1.70581042**2) / 2))


def test_rejects_unknown_metrics(spark):
    with pytest.raises(ValueError, match="accuracy"):
        evaluate(spark.range(1), ["id"], ["accuracy"])


def test_model_comparison_appends_to_metrics_history(spark, tiny_dir, tmp_path):
    counts = [
        evaluation.model_comparison(spark, tiny_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    history = read_output_table(spark, tmp_path / "metrics_history").toPandas()
    assert history.groupby("run_id").size().tolist() == counts
    assert set(ALL_METRICS) < set(history.columns)


def test_bootstrap_intervals_are_independent_of_partitioning(
    spark, awkward_dir, request
):
    expected = evaluation.metric_confidence_intervals(spark, awkward_dir).toArrow()
    strained = request.getfixturevalue("strained")
    assert_same_rows(
        evaluation.metric_confidence_intervals(strained, awkward_dir), expected
    )
