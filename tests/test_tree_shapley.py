"""Test exact Shapley values of tree ensembles against coalition-based reference values."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests import brute_force
from tests.awkward_tables import build_tables, write_tables
from tests.comparison import read_output_table
from wearline.columns import INPUT_COLUMNS
from wearline.models import shapley
from wearline.models.families import load_model
from wearline.models.trees import TreeEnsemble, FlatTrees
from wearline.models.window_set import WindowSet, WindowShape
from wearline.plans import explanation
from wearline.sources.tables import read_fleet

WINDOW_SHAPE = WindowShape(2, tuple(INPUT_COLUMNS[-6:]))
WINDOW_KEYS = ["dataset_id", "engine_id", "cycle_no"]


def make_random_ensemble(windows: np.ndarray, depths: list[int]) -> TreeEnsemble:
    """Build an ensemble of full trees, sampling split thresholds from `windows` so that threshold ties occur."""
    rng = np.random.default_rng(0)
    flat_windows = windows.reshape(len(windows), -1)
    models = []
    for depth in depths:
        nodes = np.arange(2 ** (depth + 1) - 1)
        left, right = (
            np.where(nodes < len(nodes) // 2, 2 * nodes + child_offset, nodes)
            for child_offset in (1, 2)
        )
        feature_indices = rng.integers(WINDOW_SHAPE.n_cells, size=len(nodes))
        thresholds = flat_windows[
            rng.integers(len(flat_windows), size=len(nodes)), feature_indices
        ]
        tree = FlatTrees(
            nodes[:1],
            feature_indices,
            thresholds,
            left,
            right,
            rng.normal(size=len(nodes)),
        )
        models.append(
            TreeEnsemble(WINDOW_SHAPE, tree, rng.random(1), np.zeros(6), np.ones(6))
        )
    return reduce(TreeEnsemble.plus, models)


def cut(spark, data_dir: str, shape: WindowShape = WINDOW_SHAPE) -> list[WindowSet]:
    return [
        WindowSet.cut(read_fleet(spark, data_dir, split), shape).materialized()
        for split in ("test", "train")
    ]


def pivot_by_window(
    shapley_df: DataFrame, shape: WindowShape = WINDOW_SHAPE
) -> pd.DataFrame:
    shapley_pdf = shapley_df.toPandas()
    pivoted_pdf = shapley_pdf.pivot(
        index=WINDOW_KEYS, columns="feature", values="shapley_value"
    )[list(shape.inputs)]
    return pivoted_pdf.join(
        shapley_pdf.groupby(WINDOW_KEYS)[["y_pred", "base_value"]].mean()
    )


@pytest.fixture(scope="module")
def splits(spark, tiny_dir) -> list[WindowSet]:
    return cut(spark, tiny_dir)


def test_wide_forest_shapley_values_cover_all_windows_and_match_sampled_estimates(
    spark, tiny_dir, tmp_path
):
    shapley_df = explanation.tree_shapley_values(spark, tiny_dir, str(tmp_path))
    model = load_model(spark, str(tmp_path / "wide_trees" / "model"))
    windows, background = map(shapley.background_of, cut(spark, tiny_dir, model.shape))
    actual = pivot_by_window(shapley_df, model.shape)[list(model.shape.inputs)]
    assert actual.shape == (len(brute_force.usable_windows(tiny_dir, "test")[0]), 31)
    np.testing.assert_allclose(
        actual.sum(axis=1), model.predict(windows) - model.predict(background).mean()
    )
    importance = (
        read_output_table(spark, tmp_path / "shapley_importance")
        .toPandas()
        .set_index("feature")
        .importance
    )
    np.testing.assert_allclose(importance[actual.columns], actual.abs().mean())

    estimates, standard_errors = shapley.estimate_shapley_values(
        model, windows[:3], background
    )
    assert (
        np.abs(estimates - actual.to_numpy()[:3]) <= 5 * standard_errors + 0.01
    ).all()


def test_job_rejects_non_tree_models_and_returns_no_rows_for_empty_fleet(
    spark, tiny_dir, tmp_path
):
    with pytest.raises(ValueError, match="not made of trees"):
        explanation.tree_shapley_values(spark, tiny_dir, model_name="net")
    shapley_df = explanation.tree_shapley_values(
        spark, write_tables(tmp_path, {**build_tables(), "readings": []})
    )
    assert (
        shapley_df.columns
        == [*WINDOW_KEYS, "feature", "y_pred", "base_value", "shapley_value"]
        and shapley_df.collect() == []
    )
