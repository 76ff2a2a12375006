"""Tests for model numerics and training logic on small synthetic inputs."""

from __future__ import annotations

import math
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.conftest import configured
from wearline.columns import CYCLE_KEYS, INPUT_COLUMNS
from wearline.models import explain, training
from wearline.models.base import ArrayModel, FitTask
from wearline.models.dense import read_saved_models
from wearline.models.ensemble import Ensemble, bootstrap_counts_sql
from wearline.models.families import FAMILIES, load_model, make_learner
from wearline.models.least_squares import fold_moments, pool_moments
from wearline.models.network import Architecture, Network
from wearline.models.network_training import plan_shard_layout
from wearline.models.spark_ml import SparkMlLearner
from wearline.models.validation import prepare_training_data
from wearline.models.window_set import WindowSet, WindowShape, regroup_into_chunks
from wearline.operators.scaling import Scaler
from wearline.sources.tables import read_fleet

SMALL_SETTINGS = {
    "conv_net": {"epochs": 1},
    "random_forest": {"trees": 2, "depth": 2},
    "boosted_trees": {"trees": 2, "depth": 2},
}


class ScriptedTrainer:
    """Stub trainer that replays the validation losses given in a run's parameters."""

    def start(self, params):
        if not params["losses"]:
            raise ValueError("no losses")
        return params["losses"]

    def advance(self, states):
        return [
            training.EpochResult(s[1:] or s, f"model at {s[0]}", 1.0, float(s[0]))
            for s in states
        ]


@pytest.fixture(params=[2, 3], ids=["even kernel", "odd kernel"])
def network(request) -> Network:
    architecture = Architecture(WindowShape(length=19), 4, request.param, 5, 0.25)
    noise = np.random.default_rng(0).uniform(0, 0.2, architecture.size())
    parameters = architecture.initial_parameters(1) + noise
    return Network(architecture, parameters, np.ones(13), np.full(13, 2.0), 50, 3)


def test_network_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(6, 19, 13))
    labels = rng.normal(50, 3, 6)

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = replace(network, parameters=parameters.copy())
        errors, gradient = model.learn_from(values, labels, np.random.default_rng(3))
        return errors @ errors / len(labels) / network.label_spread**2, gradient

    _, gradient = compute_loss_and_gradient(network.parameters)
    for delta in rng.normal(0, 1e-8, (5, len(network.parameters))):
        loss_plus, loss_minus = (
            compute_loss_and_gradient(network.parameters + sign * delta)[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(gradient @ delta, rel=1e-4)

    delta = rng.normal(0, 1e-6, values.shape)
    prediction_diff = network.predict(values + delta) - network.predict(values - delta)
    expected = (network.gradient(values) * delta / network.spreads).sum(axis=(1, 2))
    np.testing.assert_allclose(prediction_diff / 2, expected, rtol=1e-4, atol=1e-12)


def test_optimized_predict_mixed_matches_base_implementation(spark, awkward_dir):
    _, windows = brute_force.usable_windows(awkward_dir, "test")
    args = (
        windows[:4],
        windows[-4:],
        np.random.default_rng(0).random((6, len(INPUT_COLUMNS))) < 0.5,
    )
    for model in read_saved_models(spark, awkward_dir):
        expected = ArrayModel.predict_mixed(model, *args)
        np.testing.assert_allclose(model.predict_mixed(*args), expected)


def test_unknown_model_or_family_raises(spark, awkward_dir):
    with pytest.raises(LookupError, match="absent"):
        read_saved_models(spark, awkward_dir, "absent")
    with pytest.raises(ValueError, match="Unknown model family"):
        make_learner("crystal_ball")


def test_tree_aggregated_moments_match_global_moments(strained, tiny_dir):
    windows = WindowSet.cut(
        read_fleet(strained, tiny_dir, "train"), fold="engine_id % 2"
    )
    repartitioned = replace(windows, packs=windows.packs.repartition(50)).materialized()
    moments = pool_moments(fold_moments(repartitioned, [0, 1]), [0, 1])
    labels, values = brute_force.usable_windows(tiny_dir, "train")
    samples = np.column_stack([values.reshape(len(values), -1), labels.rul])
    assert moments.n == len(samples)
    np.testing.assert_allclose(
        moments.covariance, np.cov(samples.T, bias=True), atol=1e-8
    )


def test_shards_contain_each_window_exactly_once(spark, tiny_dir):
    windows = WindowSet.cut(read_fleet(spark, tiny_dir, "train")).materialized()
    shards = windows.dealt(n_hands=2, n_shares=2, n_lots=3)

    def count_chunks(batches):
        return (
            (chunk_id, np.array([1, len(chunk)]))
            for chunk_id, chunk in regroup_into_chunks(batches)
        )

    counts_by_shard = [shard.aggregate(count_chunks) for shard in shards]
    occurrences, sizes = np.array(
        [counts for shard_counts in counts_by_shard for counts in shard_counts.values()]
    ).T
    assert len(sizes) > 4 and set(occurrences) == {1} and sizes.sum() == windows.count()


def test_shard_layout_bounds_jobs_per_epoch_and_avoids_small_files():
    n_shards, n_partitions, n_chunks = plan_shard_layout(10**11)
    assert (
        n_shards == plan_shard_layout(10**8)[0] <= 8
        and 10**11 / (n_shards * n_partitions) > 10**6
    )
    assert 10**11 / (n_shards * n_partitions * n_chunks) <= 16_384


@pytest.fixture(scope="module")
def prepared(spark, tiny_dir) -> tuple[WindowSet, Scaler]:
    return prepare_training_data(read_fleet(spark, tiny_dir, "train"))


@pytest.mark.parametrize("family", FAMILIES)
def test_save_load_round_trip_preserves_predictions(spark, prepared, tmp_path, family):
    windows, scaler = prepared
    learner = make_learner(family, SMALL_SETTINGS.get(family))
    model, empty_fold_model = learner.fit(
        windows, [FitTask((0,), scaler), FitTask((9,), scaler)]
    )
    assert empty_fold_model is None
    model.save(spark, str(tmp_path))
    assert_same_rows(
        load_model(spark, str(tmp_path)).score(windows), model.score(windows)
    )


@pytest.mark.parametrize("family", ["random_forest", "boosted_trees"])
def test_array_based_trees_match_spark_ml_predictions(
    spark, prepared, tmp_path, family
):
    windows, scaler = prepared
    learner = make_learner(family, SMALL_SETTINGS[family])
    tasks = [FitTask((0,), scaler)]
    SparkMlLearner(learner._estimator()).fit(windows, tasks)[0].save(
        spark, str(tmp_path)
    )
    assert_same_rows(
        learner.fit(windows, tasks)[0].score(windows),
        load_model(spark, str(tmp_path)).score(windows),
    )


def test_training_and_dropout_do_not_depend_on_partitioning(spark, prepared):
    windows, scaler = prepared

    def compute_confidence(n_partitions: int):
        repartitioned = replace(windows, packs=windows.packs.repartition(n_partitions))
        with configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": n_partitions}
        ):
            (network,) = make_learner("conv_net", {"epochs": 1}).fit(
                repartitioned, [FitTask((0,), scaler)]
            )
            return (
                explain.prediction_confidence(repartitioned, network)
                .toPandas()
                .sort_values(CYCLE_KEYS)
            )

    draws_a = np.stack(compute_confidence(2).draws)
    draws_b = np.stack(compute_confidence(5).draws)
    np.testing.assert_allclose(draws_a, draws_b, atol=1e-2)
    assert draws_a.std(axis=1).min() > 0


def test_bootstrap_resamples_engines_independently(spark):
    engines_df = spark.range(5000).selectExpr(
        "1L AS dataset_id", "'train' AS split", "id AS engine_id"
    )
    counts = np.stack(
        engines_df.selectExpr(f"{bootstrap_counts_sql(range(3), 42)} AS copies")
        .toPandas()
        .copies
    )
    np.testing.assert_allclose(counts.mean(axis=0), 1, atol=0.05)
    np.testing.assert_allclose(np.cov(counts.T), np.eye(3), atol=0.08)


def test_ensemble_accepts_forests_and_fails_fast_on_unsupported_estimators(prepared):
    ensemble = Ensemble.fit(
        *prepared,
        make_learner("random_forest", SMALL_SETTINGS["random_forest"]),
        n_members=2,
    )
    within_bounds_df = ensemble.score(prepared[0]).where(
        "lower_bound < y_pred AND y_pred < upper_bound"
    )
    assert within_bounds_df.count() == prepared[0].count()
    with pytest.raises(TypeError, match="inside tasks"):
        Ensemble.fit(*prepared, SparkMlLearner(DecisionTreeRegressor()))


def test_early_stopping_respects_patience_and_keeps_first_best_epoch():
    run = training.train(ScriptedTrainer(), {"losses": [5, 3, 4, 3, 3, 1]}, patience=3)
    assert (len(run.history), run.best_epoch, run.best_model) == (5, 2, "model at 3")


def test_search_prunes_trials_and_tolerates_failures():
    loss_curves = [
        [4, 1],
        [5, 0],
        [3, 3, 2],
        [9],
        [7],
        [8],
        [],
        [math.nan],
        ["not a number"],
    ]
    trials = training.search(
        ScriptedTrainer(), [{"losses": losses} for losses in loss_curves], max_epochs=3
    )
    states = ["COMPLETE", "PRUNED", "COMPLETE", *["PRUNED"] * 3, *["FAILED"] * 3]
    assert [trial.status for trial in trials] == states
    assert training.best_trial(trials) is trials[0]


def test_unpruned_trial_trains_until_early_stopping():
    (trial,) = training.search(ScriptedTrainer(), [{"losses": list(range(100, 0, -1))}])
    assert (trial.status, trial.best_epoch, len(trial.history)) == (
        "COMPLETE",
        100,
        120,
    )


def test_search_supports_maximize_objective():
    objective = training.Objective("val_loss", "maximize")
    trials = training.search(
        ScriptedTrainer(),
        [{"losses": [1, 9]}, {"losses": [2, 3, 1]}],
        objective=objective,
    )
    assert (
        training.best_trial(trials).best_model == "model at 3"
        and trials[0].status == "PRUNED"
    )


def test_no_trial_starts_after_timeout():
    (trial,) = training.search(ScriptedTrainer(), [{"losses": [1]}], timeout=-1)
    assert (trial.status, trial.history) == ("FAILED", [])


def test_timeout_stops_running_bracket(monkeypatch):
    clock = SimpleNamespace(now=0, monotonic=lambda: clock.now)

    class SlowTrainer(ScriptedTrainer):
        def advance(self, states):
            clock.now += 10
            return super().advance(states)

    monkeypatch.setattr(training, "time", clock)
    loss_curves = [[5, 4, 0], [6, 3, 2], *[[9, 9]] * 4, [1]]
    trials = training.search(
        SlowTrainer(),
        [{"losses": losses} for losses in loss_curves],
        timeout=15,
        bracket_size=6,
    )
    assert [trial.status for trial in trials] == [
        "PRUNED",
        "COMPLETE",
        *["PRUNED"] * 4,
        "FAILED",
    ]
    assert (clock.now, training.best_trial(trials).best_model) == (20, "model at 3")
