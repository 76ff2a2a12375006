"""Test explaining and tuning `pyspark.ml` pipelines via row scoring. Results must match the equivalent array-backed forest."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import build_tables, write_tables
from tests.comparison import read_output_table
from wearline.models.base import FitTask
from wearline.models.families import FAMILIES, load_model
from wearline.models.permutation import compute_permutation_importance
from wearline.models.spark_ml import SparkMlLearner
from wearline.models.training import errors_by_fold
from wearline.models.trees import TreeEnsemble, FlatTrees
from wearline.models.validation import prepare_training_data
from wearline.models.window_set import WindowSet, WindowShape
from wearline.plans import experiments, explanation, reuse
from wearline.session import run_concurrently
from wearline.sources.tables import read_fleet

WINDOW_SHAPE = WindowShape(
    3, ("cycle_no", "sensor4", "sensor7", "sensor11", "sensor12")
)
WINDOW_KEYS = ["dataset_id", "engine_id", "cycle_no"]


@pytest.fixture(scope="module")
def twins(spark, tiny_dir, tmp_path_factory) -> list[str]:
    """Save the same forest as a pipeline and as an array-backed model, and return both paths in that order."""
    train_windows, scaler = prepare_training_data(
        read_fleet(spark, tiny_dir, "train"), shape=WINDOW_SHAPE
    )
    (pipeline_model,) = SparkMlLearner(
        RandomForestRegressor(numTrees=4, maxDepth=7, seed=1)
    ).fit(train_windows, [FitTask((0,), scaler)])
    array_model = TreeEnsemble(
        WINDOW_SHAPE,
        FlatTrees.of(spark, pipeline_model.pipeline.stages[0]),
        np.full(4, 1 / 4),
        *scaler.arrays(),
    )
    paths = [
        str(tmp_path_factory.mktemp(name) / "model") for name in ("pipeline", "arrays")
    ]
    for model, path in zip((pipeline_model, array_model), paths, strict=True):
        model.save(spark, path)
    return paths


def run_and_compare_models(
    spark: SparkSession,
    model_paths: list[str],
    job: Callable[[str], DataFrame],
    keys: list[str],
) -> pd.DataFrame:
    def collect_result(path: str) -> pd.DataFrame:
        return (
            job(path).drop("model_name").toPandas().sort_values(keys, ignore_index=True)
        )

    actual, expected = run_concurrently(
        spark, *(partial(collect_result, path) for path in model_paths)
    )
    assert len(expected)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-7, atol=1e-6)
    return actual


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (explanation.timestep_importance, ["dataset_id", "step_no"]),
        (explanation.prediction_explanations, WINDOW_KEYS),
        (explanation.permutation_importance, ["feature"]),
        (explanation.tree_shapley_values, [*WINDOW_KEYS, "feature"]),
        (
            reuse.requested_explanations,
            ["request_id", "dataset_id", "split", "engine_id"],
        ),
    ],
)
def test_pipeline_explanations_match_array_model(spark, tiny_dir, twins, job, keys):
    run_and_compare_models(
        spark, twins, lambda path: job(spark, tiny_dir, model_name=path), keys
    )


def test_gradient_importance_supports_both_model_types_in_one_job(
    spark, tiny_dir, twins
):
    importance_pdf = explanation.gradient_importance(spark, tiny_dir, twins).toPandas()
    actual, expected = (
        importance_pdf[importance_pdf.model_name == path]
        .sort_values("feature")
        .importance
        for path in twins
    )
    assert len(actual) == len(WINDOW_SHAPE.inputs) and actual.gt(0).all()
    np.testing.assert_allclose(actual, expected)


def test_pipeline_explanation_report_matches_array_model(spark, tiny_dir, twins):
    run_and_compare_models(
        spark,
        twins,
        lambda path: explanation.explanation_report(
            spark, tiny_dir, f"{path}_out", path
        ),
        ["feature"],
    )
    assert (
        len(
            run_and_compare_models(
                spark,
                twins,
                lambda path: read_output_table(spark, f"{path}_out/sample_analyses"),
                WINDOW_KEYS,
            )
        )
        == 5
    )


def test_pipeline_permutations_match_array_model_with_distributed_counts(
    strained, awkward_dir, twins
):
    windows = WindowSet.cut(
        read_fleet(strained, awkward_dir, "test"), WINDOW_SHAPE
    ).materialized()

    def compute_importance(path: str) -> DataFrame:
        return compute_permutation_importance(
            windows, load_model(strained, path), repeats=3, block_windows=7
        )

    assert run_and_compare_models(
        strained, twins, compute_importance, ["feature"]
    ).importance.any()


def test_pipeline_shapley_values_converge_in_same_rounds_as_array_model(
    spark, tiny_dir, twins
):
    def compute_shapley_values(path: str, tolerance: float) -> DataFrame:
        return explanation.stored_model_shapley(
            spark, tiny_dir, models={"": path}, n_windows=12, tolerance=tolerance
        )

    first_round = (
        compute_shapley_values(twins[1], tolerance=10)
        .toPandas()
        .eval("size = abs(shapley_value)")
        .groupby(WINDOW_KEYS)
    )
    p80_relative_error = (
        first_round.standard_error.max() / first_round["size"].max()
    ).quantile(0.8)
    converged = run_and_compare_models(
        spark,
        twins,
        partial(compute_shapley_values, tolerance=float(p80_relative_error)),
        [*WINDOW_KEYS, "feature"],
    ).groupby(WINDOW_KEYS)
    needed_more_rounds = ~np.isclose(
        converged.standard_error.max(), first_round.standard_error.max()
    )
    assert needed_more_rounds.any() and not needed_more_rounds.all()
    np.testing.assert_allclose(
        converged.shapley_value.sum(),
        converged.y_pred.max() - converged.base_value.max(),
    )


def test_pipeline_sampled_shapley_values_approximate_exact_values(
    spark, tiny_dir, twins
):
    def compute_shapley_values(path: str) -> pd.DataFrame:
        shapley_pdf = explanation.shapley_values_sampled(
            spark, tiny_dir, model_name=path, n_windows=10
        ).toPandas()
        return shapley_pdf.pivot(
            index=WINDOW_KEYS, columns="feature", values="shapley_value"
        )

    sampled, exact = run_concurrently(
        spark, *(partial(compute_shapley_values, path) for path in twins)
    )
    assert (
        len(sampled) == 10
        and (
            (sampled - exact).abs().max(axis=1) <= 0.08 * exact.abs().max(axis=1)
        ).all()
    )


def test_pipeline_explanations_are_empty_for_empty_fleet(spark, twins, tmp_path):
    empty_dir = write_tables(tmp_path, {**build_tables(), "readings": []})
    pipeline_path = twins[0]
    results = run_concurrently(
        spark,
        lambda: explanation.gradient_importance(
            spark, empty_dir, [pipeline_path]
        ).collect(),
        lambda: explanation.permutation_importance(
            spark, empty_dir, pipeline_path
        ).collect(),
        lambda: explanation.shapley_values_sampled(
            spark, empty_dir, model_name=pipeline_path
        ).collect(),
        lambda: explanation.stored_model_shapley(
            spark, empty_dir, models={"forest": pipeline_path}
        ).collect(),
    )
    assert results == [[]] * 4


def test_pipeline_fold_errors_match_array_model(spark, tiny_dir, twins):
    windows = (
        WindowSet.cut(read_fleet(spark, tiny_dir, "train"), WINDOW_SHAPE)
        .with_fold("dataset_id % 2")
        .materialized()
    )
    actual, expected = (
        errors_by_fold(windows, [load_model(spark, path)])[0] for path in twins
    )
    np.testing.assert_allclose([actual[0], actual[1]], [expected[0], expected[1]])


def test_hyperparameter_search_sets_estimator_params(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setitem(FAMILIES, "ridge", partial(SparkMlLearner, LinearRegression()))
    search_space = [("regParam", "float", 1.0, 1e5, True, None)]
    trials_df = experiments.hyperparameter_search(
        spark, tiny_dir, str(tmp_path), "ridge", space=search_space, n_trials=2
    )
    pruned_trial, best_trial = trials_df.orderBy("is_best").collect()
    assert (pruned_trial.trial_state, best_trial.trial_state) == ("PRUNED", "COMPLETE")
    (regression_model,) = load_model(
        spark, str(tmp_path / "best_model")
    ).pipeline.stages
    assert regression_model.getRegParam() == json.loads(best_trial.params)["regParam"]
    with pytest.raises(TypeError, match="no parameter depth"):
        FAMILIES["ridge"]().with_settings(depth=3)
