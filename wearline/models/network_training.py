"""Data-parallel training of the network by local SGD (Zinkevich et al. 2010; Stich 2019).

The windows are split across a few synchronization rounds, and each round into shards. Every shard starts
from the same parameters and takes Adam steps in its own task, and the results are averaged. An epoch runs
all rounds, so it sees every window once while only parameter vectors are transferred between nodes. Several
networks (trials or folds) train in the same passes. The shard layout depends only on the data, so the same
windows and seed give the same network on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import Any

import numpy as np

from wearline.functions.arrays import stack_windows
from wearline.models.base import FitTask, get_task_folds
from wearline.models.network import Architecture, Network
from wearline.models.training import (
    FIT,
    HELD_OUT,
    MAX_EPOCHS,
    EpochResult,
    errors_by_fold,
)
from wearline.models.window_set import WindowBatch, WindowSet, regroup_into_chunks
from wearline.operators.scaling import Scaler
from wearline.operators.training_logs import PLATEAU_PATIENCE, PLATEAU_FACTOR

# A task loads and shuffles one chunk of windows at a time. A shard is one chunk until _MAX_SYNC_ROUNDS is reached,
# which bounds the Spark jobs per epoch; beyond that, shards grow to multiple chunks but remain one file each.
_WINDOWS_PER_CHUNK = 16_384
_MAX_SYNC_ROUNDS = 8
_LEAST_PER_SHARE, _MOST_PER_SHARE = 2048, 1 << 20
_DEFAULT_SHARDS = 8
# The results of this many networks count as one large value when they are merged.
_NETWORKS_PER_VALUE = 8
# Adam's decay rates and its guard against division by zero.
_BETA1, _BETA2, _EPSILON = 0.9, 0.999, 1e-7
# The weights of constant inputs and dead units decay into subnormal numbers, which are much slower to multiply.
# Flush them to zero well before that, when they are already far too small to change a sum.
_NEGLIGIBLE, _STEPS_PER_SWEEP = 1e-30, 32
# Lower bound when reducing the learning rate on a plateau.
_MIN_LEARNING_RATE = 1e-5


@dataclass(frozen=True)
class NetworkLearner:
    """The network's hyperparameters. The learning rate is halved after `plateau` epochs without improvement."""

    filters: int = 64
    kernel_size: int = 3
    hidden_units: int = 100
    dropout_rate: float = 0.3
    l2: float = 0.001
    learning_rate: float = 0.001
    batch_size: int = 32
    epochs: int = MAX_EPOCHS
    plateau: int = PLATEAU_PATIENCE
    seed: int = 42

    def __post_init__(self) -> None:
        if self.batch_size < 1 or self.learning_rate <= 0 or self.l2 < 0:
            raise ValueError(
                "batch_size and learning_rate must be positive, and l2 not negative"
            )

    def fit(self, windows: WindowSet, tasks: Sequence[FitTask]) -> list[Network | None]:
        """Train for `epochs` epochs; see `NetworkTrainer` for training with early stopping."""
        sharded = _ShardedWindows(windows.in_folds(get_task_folds(tasks)))
        trainable_tasks = [task for task in tasks if sharded.has_windows(task)]
        states = [sharded.start(task.settings(self), task) for task in trainable_tasks]
        for _ in range(self.epochs if states else 0):
            states = sharded.run_epoch(states)
        networks = {
            task: state.network
            for task, state in zip(trainable_tasks, states, strict=True)
        }
        return [networks.get(task) for task in tasks]


@dataclass(frozen=True)
class _TrainingState:
    """A network and its optimizer state. `averages` holds Adam's first and second moment estimates."""

    settings: NetworkLearner
    folds: tuple[int, ...]
    network: Network
    averages: np.ndarray
    learning_rate: float
    steps: int = 0
    loss: float = math.nan
    mae: float = math.nan
    best_val_loss: float = math.inf
    stalled_epochs: int = 0

    def moved_to(self, vectors: np.ndarray, steps: int) -> _TrainingState:
        """Return a copy with the given step count and the parameters and Adam moments stacked in `vectors`."""
        return replace(
            self,
            network=replace(self.network, parameters=vectors[0]),
            averages=vectors[1:],
            steps=steps,
        )

    def vectors(self) -> np.ndarray:
        return np.vstack([self.network.parameters, self.averages])


class NetworkTrainer:
    """Trains on the `FIT` fold and validates on the `HELD_OUT` fold.

    The training loss is the mean over an epoch's batches, with dropout enabled.
    """

    def __init__(self, windows: WindowSet, scaler: Scaler, settings: NetworkLearner):
        self._fitting = _ShardedWindows(windows.in_folds([FIT]))
        self._held_out = windows.in_folds([HELD_OUT]).spread().materialized()
        self._task = FitTask((FIT,), scaler)
        self._settings = settings

    def start(self, params: Mapping[str, Any]) -> _TrainingState:
        return self._fitting.start(replace(self._settings, **params), self._task)

    def advance(self, states: Sequence[_TrainingState]) -> list[EpochResult]:
        states = self._fitting.run_epoch(states)
        results = []
        for state, errors in zip(
            states,
            errors_by_fold(self._held_out, [s.network for s in states]),
            strict=True,
        ):
            val_loss, val_mae, val_r2 = errors[HELD_OUT]
            metrics = {
                "mae": state.mae,
                "val_mae": val_mae,
                "val_r2": val_r2,
                "lr": state.learning_rate,
            }
            results.append(
                EpochResult(
                    _reduce_lr_on_plateau(state, val_loss),
                    state.network,
                    state.loss,
                    val_loss,
                    metrics,
                )
            )
        return results


def plan_shard_layout(n_windows: int) -> tuple[int, int, int]:
    """Return the number of sync rounds, shards per round and chunks per shard."""
    n_shards = max(
        1,
        min(_DEFAULT_SHARDS, n_windows // _LEAST_PER_SHARE),
        math.isqrt(n_windows // (2 * _LEAST_PER_SHARE)),
        math.ceil(n_windows / (_MAX_SYNC_ROUNDS * _MOST_PER_SHARE)),
    )
    n_chunks = max(1, math.ceil(n_windows / (n_shards * _WINDOWS_PER_CHUNK)))
    n_rounds = min(_MAX_SYNC_ROUNDS, n_chunks)
    return n_rounds, n_shards, math.ceil(n_chunks / n_rounds)


def _reduce_lr_on_plateau(state: _TrainingState, val_loss: float) -> _TrainingState:
    if val_loss < state.best_val_loss:
        return replace(state, best_val_loss=val_loss, stalled_epochs=0)
    if state.stalled_epochs + 1 < state.settings.plateau:
        return replace(state, stalled_epochs=state.stalled_epochs + 1)
    reduced_lr = min(
        state.learning_rate,
        max(state.learning_rate * PLATEAU_FACTOR, _MIN_LEARNING_RATE),
    )
    return replace(state, learning_rate=reduced_lr, stalled_epochs=0)


class _ShardedWindows:
    def __init__(self, windows: WindowSet):
        def compute_label_sums(
            batches: Iterator[WindowBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for fold, subset in batch.split_by("fold"):
                    yield fold, np.array(
                        [
                            len(subset),
                            subset.labels.sum(),
                            subset.labels @ subset.labels,
                        ]
                    )

        self._shape = windows.shape
        self._label_sums = windows.aggregate(compute_label_sums)
        n_rounds, n_shards, self._n_lots = plan_shard_layout(
            int(sum(n for n, *_ in self._label_sums.values()))
        )
        self._hands = windows.dealt(n_rounds, n_shards, self._n_lots)

    def has_windows(self, task: FitTask) -> bool:
        return any(fold in self._label_sums for fold in task.folds)

    def start(self, settings: NetworkLearner, task: FitTask) -> _TrainingState:
        n, total, sum_squares = map(
            float, sum(self._label_sums.get(fold, 0) for fold in task.folds)
        )
        label_std = math.sqrt(max(sum_squares / n - (total / n) ** 2, 0)) or 1.0
        hyperparameters = (
            settings.filters,
            settings.kernel_size,
            settings.hidden_units,
            settings.dropout_rate,
        )
        architecture = Architecture(self._shape, *hyperparameters)
        parameters = architecture.initial_parameters(settings.seed)
        network = Network(
            architecture, parameters, *task.scaler.arrays(), total / n, label_std
        )
        moments = np.zeros((2, len(parameters)), np.float32)
        return _TrainingState(
            settings, task.folds, network, moments, settings.learning_rate
        )

    def run_epoch(self, states: Sequence[_TrainingState]) -> list[_TrainingState]:
        states, totals = list(states), np.zeros((len(states), 3))
        for round_windows in self._hands:
            train = partial(_train_shards, states=tuple(states), n_lots=self._n_lots)
            sums = round_windows.aggregate(
                train, _add_fields, n_keys=math.ceil(len(states) / _NETWORKS_PER_VALUE)
            )
            for index, (error_sums, steps, vectors) in sums.items():
                n = int(error_sums[0])
                states[index] = states[index].moved_to(
                    (vectors / n).astype(np.float32), steps // n
                )
                totals[index] += error_sums
        means = (totals[:, 1:] / totals[:, :1]).tolist()
        return [
            replace(state, loss=loss, mae=mae)
            for state, (loss, mae) in zip(states, means, strict=True)
        ]


def _add_fields(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right, strict=True))


def _train_shards(
    batches: Iterable[WindowBatch], states: Sequence[_TrainingState], n_lots: int
) -> Iterator[tuple[int, tuple]]:
    """Train each network on each shard of `n_lots` chunks, yielding results weighted by window count for averaging."""
    for _, chunks in groupby(
        regroup_into_chunks(batches),
        key=lambda indexed_chunk: indexed_chunk[0] // n_lots,
    ):
        local_states = list(states)
        error_sums = np.zeros((len(states), 3))
        for chunk_id, chunk in chunks:
            for index, state in enumerate(local_states):
                local_states[index], residuals = _train_on_chunk(state, chunk, chunk_id)
                error_sums[index] += (
                    len(residuals),
                    residuals @ residuals,
                    np.abs(residuals).sum(),
                )
        for index, state in enumerate(local_states):
            if n := int(error_sums[index, 0]):
                yield index, (
                    error_sums[index],
                    state.steps * n,
                    state.vectors().astype(np.float64) * n,
                )


def _train_on_chunk(
    state: _TrainingState, chunk: WindowBatch, chunk_id: int
) -> tuple[_TrainingState, np.ndarray]:
    """Run one shuffled pass of Adam (Kingma and Ba 2015) over the chunk's windows in the state's folds."""
    folds = chunk.keys.column("fold").to_numpy()
    train_indices = np.concatenate(
        [np.flatnonzero(folds == fold) for fold in state.folds]
    )
    if not len(train_indices):
        return state, np.empty(0)
    settings = state.settings
    vectors = state.vectors()
    residuals = []
    rng = np.random.default_rng([settings.seed, state.steps, chunk_id])
    parameters, first_moment, second_moment = vectors
    network = replace(state.network, parameters=parameters)
    weight_decay = np.zeros_like(parameters)
    for layer in network.architecture.layers(weight_decay):
        # Rescale the L2 penalty: it is defined for a loss in squared cycles, but the network's loss is standardized.
        layer.weights[:] = 2 * settings.l2 / network.label_spread**2

    rows = network.scaled(chunk.rows)
    batches = np.array_split(
        rng.permutation(train_indices),
        math.ceil(len(train_indices) / settings.batch_size),
    )
    for step, batch in enumerate(batches, start=state.steps + 1):
        scaled = stack_windows(rows, chunk.starts[batch], chunk.length)
        batch_residuals, gradient = network.learn_from_scaled(
            scaled, chunk.labels[batch], rng
        )
        gradient += weight_decay * parameters
        first_moment += (1 - _BETA1) * (gradient - first_moment)
        second_moment += (1 - _BETA2) * (gradient**2 - second_moment)
        step_size = (
            state.learning_rate * math.sqrt(1 - _BETA2**step) / (1 - _BETA1**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
        if step % _STEPS_PER_SWEEP == 0:
            vectors[np.abs(vectors) < _NEGLIGIBLE] = 0
        residuals.append(batch_residuals)
    return state.moved_to(vectors, state.steps + len(batches)), np.concatenate(
        residuals
    )
