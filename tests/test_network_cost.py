"""Tests that the network avoids needlessly slow or unused computation, using synthetic readings."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from wearline.columns import ENGINE_KEYS
from wearline.models.base import FitTask
from wearline.models.network import Architecture, Network
from wearline.models.network_training import (
    NetworkLearner,
    _TrainingState,
    _train_on_chunk,
)
from wearline.models.validation import prepare_training_data
from wearline.models.window_set import WindowBatch, WindowShape
from wearline.operators.series import Series


def test_constant_sensor_weights_decay_to_zero_without_subnormals(spark):
    key_exprs = (
        "1L AS dataset_id",
        "'train' AS split",
        "id div 100 AS engine_id",
        "id % 100 AS cycle_no",
    )
    df = spark.range(4000).selectExpr(
        *key_exprs, "sqrt(id % 100) AS wear", "90D AS stuck", "100D - id % 100 AS rul"
    )
    windows, scaler = prepare_training_data(
        Series(df, ENGINE_KEYS, "cycle_no"), "minmax", WindowShape(4, ("wear", "stuck"))
    )
    learner = NetworkLearner(
        filters=4, hidden_units=4, learning_rate=0.01, batch_size=4, epochs=3
    )
    (network,) = learner.fit(windows, [FitTask((0,), scaler)])

    magnitudes = np.abs(network.parameters)
    assert magnitudes[magnitudes > 0].min() >= np.finfo(np.float32).smallest_normal
    weights_by_input = network.architecture.layers(network.parameters)[
        0
    ].weights.reshape(3, 2, 4)
    assert weights_by_input[:, 0].any() and not weights_by_input[:, 1].any()


@pytest.fixture
def untrained() -> Network:
    architecture = Architecture()
    return Network(
        architecture,
        architecture.initial_parameters(1),
        np.zeros(13),
        np.ones(13),
        50,
        3,
    )


def test_training_skips_input_gradient(untrained, monkeypatch):
    channel_counts = []

    def spy_sum_over_taps(tap_gradients: np.ndarray) -> np.ndarray:
        channel_counts.append(tap_gradients.shape[-1])
        return tap_gradients.sum(axis=2)

    monkeypatch.setattr("wearline.models.network._summed_over_taps", spy_sum_over_taps)
    rng = np.random.default_rng(0)
    untrained.learn_from(rng.normal(size=(8, 25, 13)), rng.normal(50, 3, 8), rng)
    assert channel_counts == [32, 64]


def test_predict_does_not_cache_activations_for_backprop(untrained):
    values = np.random.default_rng(0).normal(size=(256, 25, 13))
    tracemalloc.start()
    try:
        untrained.predict(values)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 11 * values.nbytes


def test_training_scales_each_row_once_instead_of_per_window(untrained):
    scaled_sizes = []

    class CentersSpy:
        __array_ufunc__ = None

        def __rsub__(self, values: np.ndarray) -> np.ndarray:
            scaled_sizes.append(values.size)
            return values

    rng = np.random.default_rng(0)
    keys = pa.record_batch({"fold": [0] * 96})
    chunk = WindowBatch(
        keys, rng.normal(50, 3, 96), np.arange(96), rng.normal(size=(120, 13)), 25
    )
    optimizer_moments = np.zeros((2, len(untrained.parameters)), np.float32)
    state = _TrainingState(
        NetworkLearner(),
        (0,),
        replace(untrained, centers=CentersSpy()),
        optimizer_moments,
        0.001,
    )
    trained_state, errors = _train_on_chunk(state, chunk, 0)
    assert (trained_state.steps, len(errors)) == (3, 96)
    assert sum(scaled_sizes) == chunk.rows.size
