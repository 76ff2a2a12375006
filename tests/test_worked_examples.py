"""Test jobs on small tables against hand-computed expected results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.awkward_tables import START_TIME, write_tables
from wearline.catalog import JOBS
from wearline.columns import CHANNEL_COLUMNS, INPUT_COLUMNS

SENSOR2_INDEX = INPUT_COLUMNS.index("sensor2")


def make_readings(
    split: str, engine_id: int, cycles, sensor2=float, rul=lambda cycle: 100.0 - cycle
) -> list[dict]:
    """Build readings for one engine. All channels are 1 except `sensor2`, which defaults to the cycle number."""
    base_row = {
        "dataset_id": 1,
        "split": split,
        "engine_id": engine_id,
        **dict.fromkeys(CHANNEL_COLUMNS, 1.0),
    }
    return [
        {**base_row, "cycle_no": cycle, "sensor2": sensor2(cycle), "rul": rul(cycle)}
        for cycle in cycles
    ]


def model(name: str, activation: str) -> dict:
    """Build a saved model record that predicts 7 + 3 * activation((sensor2 - 20) / 2) from the latest timestep."""
    weights = np.zeros((25, len(INPUT_COLUMNS)))
    weights[-1, SENSOR2_INDEX] = 1
    scaler = {
        "centers": [20.0] * len(INPUT_COLUMNS),
        "spreads": [2.0] * len(INPUT_COLUMNS),
    }
    layers = {
        "weights": weights.ravel().tolist(),
        "biases": [0.0],
        "out_weights": [3.0],
        "out_bias": 7.0,
    }
    return {"model_name": name, "activation": activation, **scaler, **layers}


def make_val_loss_logs(losses_by_run: dict[int, list]) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "epoch_no": epoch,
            "metric": "val_loss",
            "metric_value": loss,
            "logged_at": START_TIME,
        }
        for run_id, losses in losses_by_run.items()
        for epoch, loss in enumerate(losses, start=1)
    ]


def make_trials(*results: tuple[str, float | None]) -> list[dict]:
    study = {"study_id": 1, "space_name": "basic"}
    return [
        {
            **study,
            "run_id": n,
            "trial_no": n,
            "trial_state": state,
            "objective": value,
            "params": {"hidden_units": n},
        }
        for n, (state, value) in enumerate(results)
    ]


def make_predictions(model_name: str, pairs: list[tuple[float, float]]) -> list[dict]:
    base_row = {
        "model_name": model_name,
        "dataset_id": 1,
        "split": "test",
        "engine_id": 1,
        "scored_at": START_TIME,
    }
    return [
        {**base_row, "cycle_no": n, "y_true": y_true, "y_pred": y_pred}
        for n, (y_true, y_pred) in enumerate(pairs)
    ]


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables with sequential row IDs and returns a job runner.

    The runner takes a job name and column expressions, and returns the selected values as sorted tuples.
    """

    def write_inputs(**tables: list[dict]):
        id_columns = ("reading_id", "log_id", "prediction_id", "score_id")
        tables_with_ids = {
            name: [dict.fromkeys(id_columns, n) | row for n, row in enumerate(rows)]
            for name, rows in tables.items()
        }
        models = [model("net", "relu"), model("linear", "identity")]
        data_dir = write_tables(tmp_path, {**tables_with_ids, "saved_models": models})
        return lambda job_name, *columns: sorted(
            map(tuple, JOBS[job_name](spark, data_dir).selectExpr(*columns).collect())
        )

    return write_inputs


def test_scoring_and_ranking(given):
    with_null = make_readings(
        "test",
        1,
        range(1, 28),
        sensor2=lambda cycle: None if cycle == 26 else float(cycle),
    )
    with_gaps = make_readings(
        "test", 2, range(2, 54, 2), sensor2=lambda cycle: 0.0, rul=lambda cycle: None
    )
    with_correction = make_readings("test", 3, range(1, 26)) + make_readings(
        "test", 3, [25], sensor2=lambda cycle: 22.0
    )
    run_job = given(
        readings=with_null
        + with_gaps
        + with_correction
        + make_readings("test", 4, range(1, 25))
    )
    assert run_job("batch_scoring", "engine_id", "cycle_no", "y_true", "y_pred") == [
        (1, 26, 74, 14.5),
        (1, 27, 73, None),
        (2, 52, None, 7),
    ]
    ranking = run_job(
        "current_rul_ranking", "place", "engine_id", "last_cycle", "y_pred"
    )
    assert ranking == [(1, 2, 52, 7), (2, 3, 25, 10), (3, 1, 25, 14.5)]


def test_timestep_and_shap_importance(given):
    run_job = given(
        readings=make_readings(
            "test", 1, range(1, 28), sensor2=lambda cycle: 10.0 if cycle == 25 else 30.0
        )
    )
    assert run_job("timestep_importance", "step_no", "n", "round(importance * 13, 9)")[
        -2:
    ] == [(23, 2, 0), (24, 2, 1.5)]
    shap_importance = run_job(
        "shap_importance_linear", "place", "feature", "round(importance * 25, 9)"
    )
    assert shap_importance[:2] == [(1, "sensor2", 3 * 10 / 2), (2, "cycle_no", 0)]


def test_sequence_prep_and_strided_windows(given):
    run_job = given(
        readings=make_readings("train", 1, [1, 11])
        + make_readings("test", 1, range(1, 37))
    )
    edge_exprs = [
        f"round(window_values[{n}], 9)" for n in (0, 1, 24 * 13 + SENSOR2_INDEX)
    ]
    fleet_windows = run_job(
        "fleet_sequence_prep", "cycle_no", "y_true", "size(window_values)", *edge_exprs
    )
    assert (len(fleet_windows), fleet_windows[0], fleet_windows[-1]) == (
        11,
        (26, 74, 325, 0, 0, 2.4),
        (36, 64, 325, 1, 0, 3.4),
    )
    assert run_job("per_engine_sequence_prep", "cycle_no", *edge_exprs)[
        -1
    ] == pytest.approx((36, 10 / 35, 0, 34 / 35))
    strided_windows = run_job(
        "strided_windows",
        "start_row",
        "cycle_no",
        "y_true",
        "last_rul",
        "size(window_values)",
        edge_exprs[0],
    )
    assert strided_windows == [(0, 31, 69, 70, 390, 1), (5, 36, 64, 65, 390, 6)]


def test_outlier_flags(given):
    short_series, long_series = (
        make_readings("train", n, range(n), sensor2=lambda cycle: float(cycle == 0))
        for n in (9, 16)
    )
    run_job = given(readings=short_series + long_series)
    flags = run_job(
        "outlier_flags", "engine_id", "cycle_no", "round(z_score, 3)", "by_z", "by_iqr"
    )
    # A single spike among n readings has a z-score of (n - 1) / sqrt(n).
    assert flags == [(9, 0, 2.667, False, True), (16, 0, 3.75, True, True)]


def test_alignment_fills_gaps_of_up_to_25_cycles(given):
    run_job = given(
        readings=make_readings(
            "train", 1, [1, 27, 54], sensor2={1: 5.0, 27: None, 54: 6.0}.get
        )
    )
    inserted_rows = [(cycle, True, 5, None) for cycle in range(2, 27)]
    expected = [
        (1, False, 5, 99),
        *inserted_rows,
        (27, False, 5, 73),
        (54, False, 6, 46),
    ]
    assert (
        run_job("cycle_alignment", "cycle_no", "is_inserted", "sensor2", "rul")
        == expected
    )


def test_training_fleet_selects_lowest_engine_ids(given):
    fleet = [
        row
        for split in ("train", "test")
        for n in range(102, 0, -1)
        for row in make_readings(split, 2 * n, [1])
    ]
    selected_engines = given(readings=fleet)(
        "training_fleet_selection", "split", "engine_id"
    )
    assert selected_engines == [("test", 2 * n) for n in range(1, 51)] + [
        ("train", 2 * n) for n in range(1, 101)
    ]


def test_early_stopping_and_learning_rate_reductions(given):
    run_job = given(
        epoch_logs=make_val_loss_logs(
            {1: [5.0, 4.0, *[4.0, None] * 11, 1.0], 2: [3.0] * 10 + [2.0]}
        )
    )
    stopping_points = run_job(
        "early_stopping_points",
        "run_id",
        "stop_epoch",
        "best_epoch",
        "best_val_loss",
        "epochs_saved",
    )
    assert stopping_points == [(1, 22, 2, 4, 3), (2, None, 11, 2, 0)]
    assert run_job("learning_rate_reductions", "run_id", "epoch_no", "rate_share") == [
        (1, 12, 0.5),
        (1, 22, 0.25),
    ]


def test_pruning_and_study_charts(given):
    losses_by_run = {
        0: [2.0, 0.0, 9.0],
        1: [2.0, 0.0, 0.0],
        2: [1.0, 0.0, 8.0],
        3: [5.0],
        4: [6.0],
        5: [7.0],
        6: [math.nan],
    }
    results = [
        ("COMPLETE", 4.0),
        ("PRUNED", 0.0),
        ("COMPLETE", 4.0),
        ("COMPLETE", None),
        ("COMPLETE", 2.0),
    ]
    run_job = given(
        epoch_logs=make_val_loss_logs(losses_by_run),
        tuning_trials=make_trials(*results, *[("FAILED", None)] * 2),
    )
    rungs = run_job(
        "trial_pruning", "rung_epoch", "place", "trial_no", "rivals", "promoted"
    )
    assert rungs[:3] == [(1, 1, 2, 6, True), (1, 2, 0, 6, True), (1, 3, 1, 6, False)]
    assert rungs[6:] == [(3, 1, 2, 2, True), (3, 2, 0, 2, False)]
    history = run_job("optimization_history", "trial_no", "best_so_far", "improved")
    assert history == [(0, 4, True), (2, 4, False), (4, 2, True)]
    assert run_job("trial_coordinates", "axis", "trial_no", "height") == [
        *(("hidden_units", n, n / 4) for n in (0, 2, 4)),
        *(("objective", n, n < 4) for n in (0, 2, 4)),
    ]


def test_model_ranking_and_per_engine_metrics(given):
    run_job = given(
        predictions=make_predictions("a", [(40, 20), (30, 31), (10, 20), (5, None)])
        + make_predictions("b", [(8, 6)])
    )
    ranking = run_job(
        "model_ranking_by_dataset", "place", "model_name", "n", "round(rmse * rmse, 9)"
    )
    assert ranking == [(1, "b", 1, 4), (2, "a", 3, 167)]
    score_columns = [
        "early_prediction_score",
        "conservative_score",
        "degradation_tracking_score",
        "prognostic_horizon",
    ]
    single_row_scores, multi_row_scores = run_job(
        "engine_prognostic_scores", "n", *score_columns
    )
    assert single_row_scores == pytest.approx((1, 1, math.tanh(0.2), 0, 0))
    assert multi_row_scores == pytest.approx(
        (3, (math.exp(-0.1) + math.exp(-1)) / 2, math.tanh(2), 1, 1 / 3)
    )
    residual_tests = run_job(
        "engine_residual_tests",
        "n",
        "normality_pvalue",
        "spearman_correlation",
        "error_autocorrelation",
    )
    assert residual_tests == [(1, None, None, 0), pytest.approx((3, None, 0, 1))]


def test_importance_across_methods(given):
    scores = [("gradient", f"f{n:02d}", float(n)) for n in range(11)]
    scores += [("shap", "f00", 30.0), ("shap", "f10", 0.0), ("shap", "f05", math.nan)]
    fields = ("method_name", "feature", "score")
    run_job = given(
        importance_scores=[
            {"run_id": 1, **dict(zip(fields, row, strict=True))} for row in scores
        ]
    )
    combined = run_job(
        "combined_importance",
        "place",
        "feature",
        "n_methods",
        "combined_score",
        "is_top",
        "is_dominant",
    )
    assert (combined[0], combined[-1]) == (
        (1, "f00", 2, 15, True, True),
        (11, "f01", 1, 1, False, False),
    )
    assert [row[1] for row in combined[5:7]] == ["f05", "f10"]
    assert run_job("consistent_top_features", "feature", "n_methods") == [("f10", 2)]
