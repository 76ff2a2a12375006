from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.awkward_tables import write_tables
from tests.comparison import read_output_table
from wearline.columns import ENGINE_KEYS
from wearline.models.families import load_model
from wearline.models.hyperband import Schedule, best_trial, search
from wearline.plans import experiments

# Hand-computed study: each trial's error on rungs 0, 1 and 2. None makes the trial raise an exception.
STUDY_TRIALS = [
    *[
        (5, 0, 0),
        (3, 4, 0),
        (None, 0, 0),
        (3, 2, 7),
        (9, 0, 0),
        (3, 0, 0),
        (math.nan, 0, 0),
        (8, 0, 0),
        (6, 0, 0),
    ],
    *[(0, 6, 0), (0, 1, None), (0, 2, 0), (0, 3, 0), (0, 4, 0)],
    *[(0, 0, 8), (0, 0, 7), (0, 0, 9)],
]
SMALL_SCHEDULE = Schedule(n_trials=17, n_rungs=3, trials_at_once=4)


def run_study(can_start=lambda: True):
    candidates = [{"errors": errors} for errors in STUDY_TRIALS]
    return search(
        candidates,
        lambda rung, configs: [("model", float(x["errors"][rung])) for x in configs],
        SMALL_SCHEDULE,
        can_start,
    )


def test_bracket_sizes_balance_cost():
    assert Schedule().bracket_sizes() == [
        27,
        12,
        6,
        5,
    ] and SMALL_SCHEDULE.bracket_sizes() == [9, 5, 3]
    assert Schedule(n_trials=143, n_rungs=5).bracket_sizes() == [81, 34, 15, 8, 5]


def test_promotions_match_hand_computed_study():
    trials = run_study()
    # Seven valid results allow two promotions, which go to the first two of three tied trials. One is promoted again.
    assert [list(trial.results) for trial in trials[:9]] == [
        [0],
        [0, 1],
        [0],
        [0, 1, 2],
        *[[0]] * 5,
    ]
    assert [list(trial.results) for trial in trials[9:]] == [
        [1],
        [1, 2],
        [1],
        [1],
        [1],
        [2],
        [2],
        [2],
    ]
    assert "".join(trial.state[0] for trial in trials) == "PPFCPPFPP" + "PFPPP" + "CCC"
    assert best_trial(trials).number == 3


def test_timeout_blocks_new_trials_but_lets_running_trials_finish():
    trials = run_study(iter([True, *[False] * 9]).__next__)
    assert "".join(trial.state[0] for trial in trials) == "PCFP" + "U" * 13
    assert best_trial(run_study(lambda: False)) is None


def test_hyperband_search_fits_each_rung_on_its_engine_subset(
    spark, small_dir, tmp_path
):
    results = experiments.hyperband_search(spark, small_dir, str(tmp_path)).toPandas()
    assert results.groupby(["bracket", "rung"]).size().tolist() == [
        27,
        9,
        3,
        1,
        12,
        4,
        1,
        6,
        2,
        5,
    ]
    assert (
        results.params.nunique() == 50
        and (results.groupby("trial_no").params.nunique() == 1).all()
    )
    for (_, rung), group in results.sort_values(["val_rmse", "trial_no"]).groupby(
        ["bracket", "rung"]
    ):
        assert group.promoted.tolist() == [
            rung < 3 and rank < max(1, len(group) // 3) for rank in range(len(group))
        ]

    labels, windows = brute_force.usable_windows(small_dir, "train")
    engines = pd.MultiIndex.from_frame(labels[ENGINE_KEYS])
    val_engines = set(
        map(tuple, read_output_table(spark, tmp_path / "validation_engines").collect())
    )
    rung_rows = read_output_table(spark, tmp_path / "rung_engines").collect()
    rung_engines = [
        {tuple(row[1:]) for row in rung_rows if row.rung == rung} for rung in range(4)
    ]
    assert (
        len(val_engines) == math.ceil(engines.nunique() / 5)
        and rung_engines[3] == set(engines) - val_engines
    )
    assert rung_engines[0] < rung_engines[1] < rung_engines[2] < rung_engines[3]
    sizes = [math.ceil(len(rung_engines[3]) / 3 ** (3 - rung)) for rung in range(4)]
    assert list(map(len, rung_engines)) == sizes and results.fit_engines.tolist() == [
        sizes[rung] for rung in results.rung
    ]

    best = results[results.is_best].squeeze()
    val_mask = engines.isin(val_engines)
    assert best.val_rmse == results[results.rung == 3].val_rmse.min()
    predictions = load_model(spark, str(tmp_path / "best_model")).predict(
        windows[val_mask]
    )
    assert best.val_rmse == pytest.approx(
        brute_force.rmse(predictions - labels.rul[val_mask])
    )
    report, settings = (
        read_output_table(spark, tmp_path / name).first()
        for name in ("tuning_report", "best_settings")
    )
    assert (report.total_trials, report.completed_trials, report.best_trial) == (
        50,
        9,
        best.trial_no,
    )
    assert settings.params == report.params == best.params

    trial = results[(results.rung == 1) & results.params.str.contains('"all"')].iloc[0]
    params = json.loads(trial.params)
    train_mask = engines.isin(rung_engines[1])
    features = windows[:, -params["lookback"] :].reshape(len(windows), -1)
    features = (features - features[train_mask].mean(axis=0)) / np.maximum(
        features[train_mask].std(axis=0), 1e-6
    )
    x = features[train_mask]
    y = labels.rul[train_mask].to_numpy()
    penalties = (
        params["l2"]
        * np.repeat(np.arange(params["lookback"], 0, -1), 13) ** params["age_penalty"]
    )
    coefficients = np.linalg.solve(
        x.T @ x / len(x) + np.diag(penalties), x.T @ y / len(x)
    )
    errors = features[val_mask] @ coefficients + y.mean() - labels.rul[val_mask]
    assert trial.val_rmse == pytest.approx(brute_force.rmse(errors), rel=1e-5)


def test_failed_and_unstarted_trials_are_reported(spark, awkward_dir, tmp_path):
    space = [("l2", "float", -3.0, 1.0, False, None)]
    schedule = Schedule(n_trials=6, n_rungs=2)
    results = experiments.hyperband_search(
        spark, awkward_dir, space=space, schedule=schedule
    ).toPandas()
    assert (
        results.val_rmse.isna() == results.params.str.contains(": -")
    ).all() and 0 < results.val_rmse.count() < len(results)
    assert experiments.hyperband_search(
        spark, awkward_dir, str(tmp_path), timeout=0
    ).isEmpty()
    assert [
        row.trial_state
        for row in read_output_table(spark, tmp_path / "trials").collect()
    ] == ["UNSTARTED"] * 50
    assert experiments.hyperband_search(
        spark, write_tables(tmp_path / "empty", {})
    ).isEmpty()
