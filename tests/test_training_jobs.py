"""Tests for model training jobs: scored rows, prediction accuracy and output artifacts."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.awkward_tables import build_tables, write_tables
from tests.brute_force import rmse
from tests.comparison import assert_same_rows, read_output_table
from wearline.models.training import Objective
from wearline.operators.metrics import ALL_METRICS
from wearline.plans import experiments, scoring
from wearline.plans.experiments import ExperimentSettings

WINDOW_KEYS = ["dataset_id", "engine_id", "cycle_no"]


def assert_scores_exactly(predictions: pd.DataFrame, labels: pd.DataFrame) -> None:
    scored = predictions.sort_values(WINDOW_KEYS)[[*WINDOW_KEYS, "y_true"]]
    assert (
        scored.values.tolist()
        == labels.sort_values(WINDOW_KEYS)[[*WINDOW_KEYS, "rul"]].values.tolist()
    )
    assert np.isfinite(predictions.y_pred).all()


def assert_rmse_beats_baseline(
    predictions: pd.DataFrame, data_dir: str, max_ratio: float
) -> None:
    assert_scores_exactly(predictions, brute_force.usable_windows(data_dir, "test")[0])
    mean_train_rul = brute_force.usable_windows(data_dir, "train")[0].rul.mean()
    assert rmse(predictions.y_true - predictions.y_pred) < max_ratio * rmse(
        predictions.y_true - mean_train_rul
    )


def assert_median_error_beats_baseline(predictions: pd.DataFrame) -> None:
    labels = predictions.y_true
    assert (labels - predictions.y_pred).abs().median() < 0.5 * (
        labels - labels.mean()
    ).abs().median()


def test_rul_experiment(spark, small_dir, tmp_path):
    predictions = experiments.rul_experiment(spark, small_dir, str(tmp_path)).toPandas()
    assert_rmse_beats_baseline(predictions, small_dir, 0.5)
    (run,) = read_output_table(spark, tmp_path / "runs").collect()
    assert (run.status, json.loads(run.settings)["seed"]) == ("FINISHED", 42)
    (metrics,) = read_output_table(spark, tmp_path / "metrics_history").collect()
    assert metrics.run_id == run.run_id and None not in (
        metrics[name] for name in ALL_METRICS
    )
    assert metrics.rmse == pytest.approx(rmse(predictions.y_true - predictions.y_pred))
    assert (
        min(
            read_output_table(
                spark, tmp_path / "artifacts" / run.run_id / "losses"
            ).first()
        )
        > 0
    )


def test_experiment_applies_custom_settings(spark, tiny_dir):
    settings = ExperimentSettings(
        "linear",
        {"l2": 0.1},
        "robust",
        10,
        holdout_by="window",
        engine_quotas={"train": 2, "test": 1},
    )
    predictions = experiments.rul_experiment(
        spark, tiny_dir, settings=settings
    ).toPandas()
    assert set(predictions.engine_id) == {1} and predictions.cycle_no.min() == 11
    assert rmse(predictions.y_true - predictions.y_pred) < predictions.y_true.std()


def test_failed_experiment_is_recorded(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown scaler"):
        experiments.rul_experiment(
            spark, tiny_dir, str(tmp_path), ExperimentSettings(scaler_kind="?")
        )
    (run,) = read_output_table(spark, tmp_path / "runs").collect()
    assert run.status == "FAILED" and "Unknown scaler" in run.error


@pytest.mark.parametrize("job", [experiments.rul_experiment])
def test_no_data_leakage_from_test_split(spark, awkward_dir, tmp_path, job):
    tampered_readings = [
        (
            {**row, "sensor4": 1e6, "rul": 0.0}
            if (row["dataset_id"], row["split"]) == (2, "test")
            else row
        )
        for row in build_tables()["readings"]
    ]
    baseline_df, tampered_df = (
        job(spark, data_dir)
        for data_dir in (
            awkward_dir,
            write_tables(tmp_path, {"readings": tampered_readings}),
        )
    )
    assert_same_rows(
        tampered_df.where("dataset_id = 1"), baseline_df.where("dataset_id = 1")
    )


def test_engineered_feature_experiment(spark, small_dir, tmp_path):
    predictions = experiments.engineered_feature_experiment(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    labeled = brute_force.current_fleet(small_dir).dropna(subset="rul")
    assert_scores_exactly(predictions, labeled.query("split == 'test'"))
    mean_train_rul = labeled.query("split == 'train'").rul.mean()
    assert rmse(predictions.y_true - predictions.y_pred) < 0.65 * rmse(
        predictions.y_true - mean_train_rul
    )
    assert read_output_table(spark, tmp_path / "selected_features").count() == 50
    for table_name in ("quality_issues", "test_metrics"):
        assert not read_output_table(spark, tmp_path / table_name).isEmpty()


def test_hyperparameter_search(spark, tiny_dir, tmp_path):
    trials = experiments.hyperparameter_search(
        spark, tiny_dir, str(tmp_path)
    ).toPandas()
    assert sorted(trials.trial_no) == list(range(50)) and trials.params.is_unique
    assert (
        set(trials.trial_state) == {"COMPLETE", "PRUNED"}
        and trials.val_rmse.notna().all()
    )
    best_trial = (
        trials.query("trial_state == 'COMPLETE'")
        .sort_values(["val_rmse", "trial_no"])
        .iloc[0]
    )
    assert trials.trial_no[trials.is_best].tolist() == [best_trial.trial_no]
    (report,) = read_output_table(spark, tmp_path / "tuning_report").collect()
    assert (report.total_trials, report.best_trial, report.params) == (
        50,
        best_trial.trial_no,
        best_trial.params,
    )
    assert read_output_table(spark, tmp_path / "trial_epochs").count() > 50


def test_random_forest_search_maximizes_objective(spark, tiny_dir, tmp_path):
    search_space = [("depth", "int", 1, 4, None, None)]
    objective = Objective("val_r2", "maximize")
    trials = experiments.hyperparameter_search(
        spark,
        tiny_dir,
        str(tmp_path),
        "random_forest",
        {"trees": 2},
        search_space,
        n_trials=2,
        objective=objective,
    ).toPandas()
    assert sorted(trials.trial_state) == ["COMPLETE", "PRUNED"]
    (report,) = read_output_table(spark, tmp_path / "tuning_report").collect()
    epochs = read_output_table(spark, tmp_path / "trial_epochs").toPandas()
    assert (
        report.best_value
        == epochs[epochs.trial_no == report.best_trial].objective.max()
    )
    assert (
        report.best_trial
        == epochs[epochs.epoch_no == 1].groupby("trial_no").objective.max().idxmax()
    )


def test_saved_model_evaluation_writes_output_tables(spark, tiny_dir, tmp_path):
    n_scored = (
        scoring.saved_model_evaluation(spark, tiny_dir, str(tmp_path))
        .toPandas()
        .n.sum()
    )
    for table_name, expected_count in {
        "predictions": n_scored,
        "residuals": n_scored,
        "metrics_history": 2,
    }.items():
        assert read_output_table(spark, tmp_path / table_name).count() == expected_count
    assert (
        read_output_table(spark, tmp_path / "error_histogram")
        .toPandas()
        .frequency.sum()
        == n_scored
    )
