"""Tests for explaining and scoring non-differentiable, high-dimensional and external models."""

from __future__ import annotations

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import LinearRegression

from tests import brute_force
from tests.awkward_tables import build_tables, write_tables
from tests.brute_force import exact_shapley
from tests.comparison import read_output_table
from wearline.columns import CYCLE_KEYS, ENGINE_KEYS, INPUT_COLUMNS, WINDOW_LENGTH
from wearline.models import explain, external, shapley
from wearline.models.base import ArrayModel, FitTask
from wearline.models.dense import read_saved_models
from wearline.models.families import load_model
from wearline.models.spark_ml import SparkMlLearner
from wearline.models.validation import prepare_training_data
from wearline.models.window_set import WindowSet, WindowShape
from wearline.operators.metrics import ALL_METRICS
from wearline.plans import explanation, scoring
from wearline.session import run_concurrently
from wearline.sources.tables import read_fleet

WINDOW_KEYS = ["dataset_id", "engine_id", "cycle_no"]


def reference_sensitivities(
    predict, windows: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    sensitivities = np.empty(windows.shape)
    for step, feature_idx in np.ndindex(windows.shape[1:]):
        delta = np.zeros(windows.shape[1:])
        delta[step, feature_idx] = 0.05 * scales[feature_idx]
        sensitivities[:, step, feature_idx] = (
            np.abs(predict(windows + delta) - predict(windows - delta)) / 0.1
        )
    return sensitivities


@pytest.fixture(scope="module")
def explained(spark, tiny_dir, tmp_path_factory) -> tuple[pd.DataFrame, Path]:
    output_dir = tmp_path_factory.mktemp("explained")
    return (
        explanation.trained_model_explanation(spark, tiny_dir, str(output_dir))
        .toPandas()
        .sort_values(WINDOW_KEYS),
        output_dir,
    )


@pytest.fixture(scope="module")
def attributed(spark, tiny_dir, tmp_path_factory) -> tuple[pd.DataFrame, Path]:
    output_dir = tmp_path_factory.mktemp("attributed")
    return (
        explanation.wide_model_shapley(spark, tiny_dir, str(output_dir)).toPandas(),
        output_dir,
    )


@pytest.mark.parametrize("name", ["tree_ensemble", "net", "linear"])
def test_sensitivities_match_finite_differences(spark, tiny_dir, explained, name):
    (_, windows), (rows, output_dir) = (
        brute_force.usable_windows(tiny_dir, "test"),
        explained,
    )
    if name == "tree_ensemble":
        model = load_model(spark, str(output_dir / name / "model"))
        predict = model.predict
    else:
        (model,) = read_saved_models(spark, tiny_dir, name)
        predict = partial(brute_force.saved_prediction, tiny_dir, name)
    model_rows = rows[rows.model_name == name]
    expected = reference_sensitivities(predict, windows, model.spreads)
    assert expected.any(axis=(1, 2)).mean() > 0.9
    np.testing.assert_allclose(model_rows.y_pred, predict(windows))
    np.testing.assert_allclose(
        np.stack(model_rows.feature_contributions), expected.mean(axis=1), atol=1e-7
    )
    np.testing.assert_allclose(
        np.stack(model_rows.step_importance), expected.mean(axis=2), atol=1e-7
    )
    np.testing.assert_allclose(
        np.abs(ArrayModel.differences(model, windows[:7], 0.05)),
        expected[:7],
        atol=1e-7,
    )
    by_input = (
        read_output_table(spark, output_dir / name / "input_sensitivity")
        .toPandas()
        .set_index("feature")
        .importance
    )
    by_step = (
        read_output_table(spark, output_dir / name / "step_sensitivity")
        .toPandas()
        .sort_values("step_no")
        .importance
    )
    np.testing.assert_allclose(
        by_input[INPUT_COLUMNS], expected.mean(axis=(0, 1)), atol=1e-7
    )
    np.testing.assert_allclose(by_step, expected.mean(axis=(0, 2)), atol=1e-7)


def test_spark_linear_regression_sensitivities_equal_absolute_coefficients(
    spark, tiny_dir, tmp_path
):
    train, scaler = prepare_training_data(
        read_fleet(spark, tiny_dir, "train"),
        shape=WindowShape(3, ("sensor4", "sensor11")),
    )
    (model,) = SparkMlLearner(LinearRegression(regParam=0.1)).fit(
        train, [FitTask((0,), scaler)]
    )
    model.save(spark, str(tmp_path))
    rows = explanation.stored_model_sensitivity(
        spark, tiny_dir, model_name=str(tmp_path)
    ).toPandas()
    coefficients = np.abs(model.pipeline.stages[0].coefficients.toArray()).reshape(3, 2)
    assert np.allclose(np.stack(rows.feature_contributions), coefficients.mean(axis=0))
    assert np.allclose(np.stack(rows.step_importance), coefficients.mean(axis=1))


def test_diff_features_span_segment_boundaries_and_gaps(strained, awkward_dir):
    shape = WindowShape(4, ("sensor2_diff_2", "sensor3", "sensor3_diff_1"))
    windows = WindowSet.cut(
        read_fleet(strained, awkward_dir), shape, need_inputs=False, need_label=False
    )
    actual = windows.map(
        lambda batch: {"oldest": batch.values[:, 0]}, "oldest array<double>"
    ).toPandas()
    fleet = brute_force.current_fleet(awkward_dir)
    by_engine = fleet.groupby(ENGINE_KEYS)
    inputs = pd.concat(
        [
            by_engine.sensor2.diff(2).fillna(0),
            fleet.sensor3,
            by_engine.sensor3.diff().fillna(0),
        ],
        axis=1,
    )
    expected = inputs.shift(4)[by_engine.cumcount() >= 4]
    np.testing.assert_allclose(
        np.array(actual.sort_values(CYCLE_KEYS).oldest.tolist(), dtype=float), expected
    )


def test_models_share_sample_and_shapley_values_are_additive(
    spark, tiny_dir, attributed
):
    rows, output_dir = attributed
    by_window = rows.groupby(["model_name", *WINDOW_KEYS])
    assert (
        by_window.size().tolist() == [13] * 100 + [31] * 100
        and len(rows[WINDOW_KEYS].drop_duplicates()) == 100
    )
    np.testing.assert_allclose(
        by_window.shapley_value.sum(),
        by_window.y_pred.max() - by_window.base_value.max(),
    )
    np.testing.assert_allclose(
        rows.groupby("model_name").y_pred.transform("mean"), rows.base_value
    )
    importance = (
        read_output_table(spark, output_dir / "shapley_importance")
        .toPandas()
        .set_index(["model_name", "feature"])
    )
    expected = rows.shapley_value.abs().groupby([rows.model_name, rows.feature]).mean()
    np.testing.assert_allclose(importance.importance[expected.index], expected)
    recomputed = explanation.stored_model_shapley(spark, tiny_dir).toPandas()
    recomputed = recomputed.merge(rows, on=["model_name", *WINDOW_KEYS, "feature"])
    assert len(recomputed) == 1300 and np.allclose(
        recomputed.shapley_value_x, recomputed.shapley_value_y
    )


def test_shapley_estimates_match_exact_values_for_thirteen_inputs(
    spark, tiny_dir, attributed, explained
):
    (labels, windows), rows = brute_force.usable_windows(tiny_dir, "test"), attributed[
        0
    ].query("model_name == 'net'")
    values = rows.pivot(index=WINDOW_KEYS, columns="feature", values="shapley_value")[
        INPUT_COLUMNS
    ]
    sample = windows[pd.MultiIndex.from_frame(labels[WINDOW_KEYS]).isin(values.index)]
    exact = exact_shapley(
        partial(brute_force.saved_prediction, tiny_dir, "net"),
        sample[0],
        sample,
        list(range(13)),
    )
    assert (
        np.abs(values.iloc[0] - exact).max()
        < 3 * shapley.TOLERANCE * np.abs(exact).max()
    )

    forest = load_model(spark, str(explained[1] / "tree_ensemble" / "model"))
    background = sample[::20]
    estimates, errors = shapley.estimate_shapley_values(
        forest, sample[5::30], background
    )
    exact = np.array(
        [
            exact_shapley(forest.predict, window, background, list(range(13)))
            for window in sample[5::30]
        ]
    )
    assert (
        np.abs(estimates - exact).max(axis=1)
        < 3 * shapley.TOLERANCE * np.abs(exact).max(axis=1)
    ).all()
    assert errors.any() and (np.abs(estimates - exact) <= 5 * errors + 1e-9).all()


def test_wide_tree_shapley_estimates_match_exact_values_over_used_inputs(
    spark, tiny_dir, attributed
):
    wide_model = load_model(spark, str(attributed[1] / "wide_trees" / "model"))
    windows = WindowSet.cut(
        read_fleet(spark, tiny_dir, "test"), wide_model.shape
    ).materialized()
    by_window = (
        explain.shapley_values(windows, wide_model, 3).toPandas().groupby(CYCLE_KEYS)
    )
    assert (
        wide_model.shape.inputs == explanation.WIDE_INPUTS
        and by_window.size().tolist() == [31] * 3
    )
    expected_totals = by_window.y_pred.max() - by_window.base_value.max()
    np.testing.assert_allclose(by_window.shapley_value.sum(), expected_totals)

    # Remap every split to one of eight inputs so that all their coalitions can be enumerated.
    narrow_model = replace(
        wide_model,
        trees=wide_model.trees._replace(
            features=wide_model.trees.features - wide_model.trees.features % 31 % 4
        ),
    )
    *background, window = shapley.background_of(windows)[::25]
    exact = exact_shapley(
        narrow_model.predict, window, background, list(range(0, 31, 4))
    )
    (estimate,), (errors,) = shapley.estimate_shapley_values(
        narrow_model, window[None], np.array(background), tolerance=0.002
    )
    assert np.abs(estimate - exact).max() < 0.01 * np.abs(exact).max()
    assert errors.max() <= 0.002 * np.abs(estimate).max()


def test_explains_only_saved_models_without_training_windows(spark, tmp_path):
    tables = build_tables()
    test_readings = [row for row in tables["readings"] if row["split"] == "test"]
    test_only_dir = write_tables(
        tmp_path / "untrained", {**tables, "readings": test_readings}
    )
    empty_dir = write_tables(tmp_path / "empty", {**tables, "readings": []})

    def collect_model_names(job, data_dir: str) -> set[str]:
        return {row.model_name for row in job(spark, data_dir).collect()}

    jobs = explanation.trained_model_explanation, explanation.wide_model_shapley
    actual = run_concurrently(
        spark,
        *(
            partial(collect_model_names, job, data_dir)
            for data_dir in (test_only_dir, empty_dir)
            for job in jobs
        ),
    )
    assert actual == [{"net", "linear"}, {"net"}, set(), set()]


def test_external_model_scores_every_window_and_loads_once_per_worker(
    spark, awkward_dir, tmp_path
):
    weights = np.random.default_rng(0).normal(size=len(INPUT_COLUMNS))
    load_log_path = tmp_path / "loads"
    np.save(tmp_path / "weights.npy", weights)
    (net,) = read_saved_models(spark, awkward_dir, "net")

    def load_predictor(path):
        with load_log_path.open("a") as log:
            print(os.getpid(), file=log)
        loaded_weights = np.load(path)
        return lambda windows: (
            (np.median(windows, axis=1) @ loaded_weights)[:, None]
            if len(windows) <= 16
            else None
        )

    external.register_model(
        spark,
        "median",
        str(tmp_path / "weights.npy"),
        load_predictor,
        net.scaler,
        batch_size=16,
    )
    predictions = scoring.external_model_scoring(
        spark, awkward_dir, str(tmp_path / "out"), "median"
    ).toPandas()
    expected = [
        np.median(
            (inputs[end - WINDOW_LENGTH : end] - net.centers) / net.spreads, axis=0
        )
        @ weights
        for inputs in (
            engine_rows[INPUT_COLUMNS].to_numpy(float)
            for _, engine_rows in brute_force.current_fleet(awkward_dir).groupby(
                ENGINE_KEYS
            )
        )
        for end in range(WINDOW_LENGTH, len(inputs))
    ]
    np.testing.assert_allclose(predictions.sort_values(CYCLE_KEYS).y_pred, expected)
    assert predictions.y_pred.isna().any() and set(predictions.model_name) == {"median"}
    (metrics,), test_predictions = read_output_table(
        spark, tmp_path / "out" / "metrics_history"
    ).collect(), predictions.query("split == 'test'")
    assert set(ALL_METRICS) < set(metrics.asDict())
    assert metrics.rmse == pytest.approx(
        brute_force.rmse((test_predictions.y_true - test_predictions.y_pred).dropna())
    )
    assert (
        explanation.gradient_importance(spark, awkward_dir, ["median"])
        .toPandas()
        .importance.gt(0)
        .any()
    )
    worker_pids = load_log_path.read_text().split()
    assert (
        len(worker_pids) == len(set(worker_pids))
        and str(os.getpid()) not in worker_pids
    )


def test_rejects_unregistered_and_invalid_external_models(spark, awkward_dir, tmp_path):
    model_path = tmp_path / "model.bin"
    model_path.write_bytes(b"made up for the test")
    invalid_predictors = [
        lambda x: x[:, 0],
        lambda x: 1.0,
        lambda x: x[1:, 0, 0],
        lambda x: ["a"] * len(x),
    ]
    for predictor in invalid_predictors:
        model = external.register_model(
            spark,
            "misshapen",
            str(model_path),
            lambda _, predictor=predictor: predictor,
        )
        with pytest.raises(ValueError, match="one number per window"):
            model.predict(np.zeros((3, WINDOW_LENGTH, len(INPUT_COLUMNS))))
    with pytest.raises(PythonException, match="one number per window"):
        scoring.external_model_scoring(spark, awkward_dir, model_name="misshapen")
    with pytest.raises(LookupError, match="'absent'; registered: .*misshapen"):
        scoring.external_model_scoring(spark, awkward_dir, model_name="absent")
    with pytest.raises(ValueError, match="single file"):
        external.register_model(
            spark, "large", str(model_path), np.load, max_file_bytes=3
        )
