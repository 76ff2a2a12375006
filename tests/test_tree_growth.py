"""Tests for tree training on binned rows, used when a fleet is too large to store one feature vector per window."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.work import recorded_work
from wearline.columns import ENGINE_KEYS
from wearline.models import tree_growth
from wearline.models.base import FitTask
from wearline.models.families import load_model
from wearline.models.shapley import background_of
from wearline.models.trees import BoostedTreesLearner, ForestLearner
from wearline.models.validation import prepare_training_data
from wearline.models.window_set import WindowShape
from wearline.operators.series import Series
from wearline.sources.tables import read_fleet


def test_binned_trees_match_spark_ml_without_random_sampling(spark, monkeypatch):
    # With only two features, both are split candidates, and each of the 20 distinct values gets its own bin.
    key_exprs = (
        "1L dataset_id",
        "'train' split",
        "id div 100 engine_id",
        "id % 100 cycle_no",
    )
    feature_exprs = "double(pmod(hash(id), 20)) a", "double(pmod(xxhash64(id), 20)) b"
    label_expr = (
        "sqrt(1 + pmod(hash(id - 1), 20)) * pmod(xxhash64(id - 1), 20) + sin(id) rul"
    )
    fleet = Series(
        spark.range(4000).selectExpr(*key_exprs, *feature_exprs, label_expr),
        ENGINE_KEYS,
        "cycle_no",
    )
    windows, scaler = prepare_training_data(fleet, shape=WindowShape(1, ("a", "b")))
    monkeypatch.setattr(tree_growth, "_NODES_PER_PASS", 3)
    monkeypatch.setattr(tree_growth, "_TREES_PER_RESIDUAL", 2)
    learner = BoostedTreesLearner(trees=3, depth=3)
    window_values = background_of(windows)
    windows, tasks = windows.with_fold("engine_id % 3"), [
        FitTask((0, 1, 1), scaler),
        FitTask((9,), scaler),
    ]
    (vector_model, _), (binned_model, empty_fold_model) = (
        variant.fit(windows, tasks)
        for variant in (learner, replace(learner, vector_bytes=0))
    )
    np.testing.assert_allclose(
        binned_model.contributions(window_values),
        vector_model.contributions(window_values),
        1e-9,
        1e-9,
    )
    assert empty_fold_model is None


def test_binned_forest_matches_vector_accuracy_without_materializing_windows(
    spark, small_dir, tmp_path
):
    windows, scaler = prepare_training_data(read_fleet(spark, small_dir, "train"))
    (vector_model,) = ForestLearner().fit(windows, [FitTask((0,), scaler)])
    with recorded_work(spark, tmp_path) as metrics:
        (binned_model,) = ForestLearner(vector_bytes=0).fit(
            windows, [FitTask((0,), scaler)]
        )
    assert (
        metrics.bytes_read + metrics.bytes_shuffled
        < 0.5 * 8 * windows.count() * windows.shape.n_cells
    )

    binned_model.save(spark, str(tmp_path / "model"))
    labels, window_values = brute_force.usable_windows(small_dir, "test")
    models = load_model(spark, str(tmp_path / "model")), vector_model
    binned_rmse, vector_rmse = (
        brute_force.rmse(model.predict(window_values) - labels.rul) for model in models
    )
    assert len(binned_model.trees.roots) == 12 and binned_rmse == pytest.approx(
        vector_rmse, rel=0.05
    )
