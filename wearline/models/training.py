"""Epoch-based training with early stopping, and hyperparameter search with trial pruning.

A `Trainer` advances multiple runs one epoch at a time, so that concurrent trials share each pass over
the data.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import Any, NamedTuple, Protocol

import numpy as np
from pyspark.sql import functions as F

from wearline.models.base import ArrayModel, Model
from wearline.models.window_set import WindowBatch, WindowSet
from wearline.operators.training_logs import EARLY_STOPPING_PATIENCE
from wearline.operators.trials import REDUCTION

logger = logging.getLogger(__name__)

MAX_EPOCHS = 200
# Training and validation fold IDs of a holdout split.
FIT, HELD_OUT = 0, 1


class EpochResult(NamedTuple):
    """A run's state after an epoch, with its training and validation MSE and any extra metrics in `others`.

    `is_last` is true when the run has finished training.
    """

    state: Any
    model: Model
    loss: float
    val_loss: float
    others: Mapping[str, float] = {}
    is_last: bool = False

    def metrics(self) -> dict[str, float]:
        return {"loss": self.loss, "val_loss": self.val_loss, **self.others}


@dataclass(frozen=True)
class Objective:
    """The metric used to rank epochs and trials, and whether to `minimize` or `maximize` it.
    Supports `val_loss`, `val_r2` and, except for the linear model, `val_mae`."""

    metric: str = "val_loss"
    direction: str = "minimize"

    def __post_init__(self) -> None:
        if self.direction not in ("minimize", "maximize"):
            raise ValueError("The direction must be minimize or maximize")

    def cost(self, metrics: Mapping[str, float]) -> float:
        if self.metric not in metrics:
            raise ValueError(f"The objective must be one of {', '.join(metrics)}")
        return metrics[self.metric] * (1 if self.direction == "minimize" else -1)


class ErrorMetrics(NamedTuple):
    mse: float
    mae: float
    r2: float


def r_squared(mse: float, label_variance: float) -> float:
    return float(1 - mse / label_variance if label_variance > 0 else mse == 0)


def errors_by_fold(
    windows: WindowSet, models: Sequence[Model]
) -> list[dict[int, ErrorMetrics]]:
    """Compute each model's error metrics per non-empty fold, in a single pass if all are array models."""

    def compute_partial_sums(
        batches: Iterator[WindowBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for fold, fold_batch in batch.split_by("fold"):
                labels, model_errors = fold_batch.labels, (
                    model.predict(fold_batch.values) - fold_batch.labels
                    for model in models
                )
                label_stats = len(fold_batch), labels.sum(), labels @ labels
                yield fold, np.array(
                    [
                        (*label_stats, errors @ errors, np.abs(errors).sum())
                        for errors in model_errors
                    ]
                )

    def metrics_from_sums(
        n: float, label_sum: float, label_sum_sq: float, sse: float, sae: float
    ) -> ErrorMetrics:
        return ErrorMetrics(
            sse / n,
            sae / n,
            r_squared(sse / n, label_sum_sq / n - (label_sum / n) ** 2),
        )

    def evaluate_with_dataframes(model: Model) -> dict[int, ErrorMetrics]:
        terms = (
            "1",
            "y_true",
            "y_true * y_true",
            "pow(y_true - y_pred, 2)",
            "abs(y_true - y_pred)",
        )
        sums_df = (
            model.score(windows)
            .groupBy("fold")
            .agg(*(F.sum(F.expr(term)) for term in terms))
        )
        return {fold: metrics_from_sums(*sums) for fold, *sums in sums_df.collect()}

    if not all(isinstance(model, ArrayModel) for model in models):
        return list(map(evaluate_with_dataframes, models))
    sums_by_fold = windows.aggregate(compute_partial_sums)
    return [
        {
            fold: metrics_from_sums(*sums[i].tolist())
            for fold, sums in sums_by_fold.items()
        }
        for i in range(len(models))
    ]


class Trainer(Protocol):
    def start(self, params: Mapping[str, Any]) -> Any:
        """Return the initial state of a new run. Raises if `params` are invalid."""

    def advance(self, states: Sequence[Any]) -> list[EpochResult]:
        """Train each run for one more epoch."""


@dataclass(eq=False)
class Run:
    """A training run or trial, with its hyperparameters, per-epoch metrics and best model so far."""

    params: Mapping[str, Any]
    state: Any = None
    status: str = "RUNNING"
    error: str | None = None
    history: list[dict[str, float]] = field(default_factory=list)
    models: list[Model] = field(default_factory=list)
    best_epoch: int = 0
    best_cost: float = math.inf

    @property
    def best_model(self) -> Model | None:
        return self.models[self.best_epoch - 1] if self.best_epoch else None

    def record(
        self, result: EpochResult, patience: int, objective: Objective = Objective()
    ) -> None:
        if not math.isfinite(result.loss + result.val_loss):
            self.fail("the loss is no longer finite")
            return
        self.state = result.state
        self.history.append(result.metrics())
        self.models.append(result.model)
        if (cost := objective.cost(self.history[-1])) < self.best_cost:
            self.best_epoch, self.best_cost = len(self.history), cost
        if result.is_last or len(self.history) - self.best_epoch >= patience:
            self.status = "COMPLETE"

    def fail(self, error: str) -> None:
        logger.warning("The run with %s failed: %s", dict(self.params), error)
        self.status, self.error = "FAILED", error


def train(
    trainer: Trainer,
    params: Mapping[str, Any] | None = None,
    max_epochs: int = MAX_EPOCHS,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> Run:
    """Train for up to `max_epochs`, stopping early if validation loss does not improve for `patience` epochs."""
    run = Run(params or {}, trainer.start(params or {}))
    while run.status == "RUNNING" and len(run.history) < max_epochs:
        run.record(trainer.advance([run.state])[0], patience)
    if run.status == "FAILED":
        raise ArithmeticError(f"Training failed: {run.error}")
    run.status = "COMPLETE"
    return run


def search(
    trainer: Trainer,
    candidates: Sequence[Mapping[str, Any]],
    max_epochs: int = MAX_EPOCHS,
    patience: int = EARLY_STOPPING_PATIENCE,
    timeout: float = 3600,
    objective: Objective = Objective(),
    bracket_size: int = 50,
) -> list[Run]:
    """Search the candidate hyperparameters with successive halving (Jamieson and Talwalkar 2016).

    Trials start in brackets, and none starts after `timeout` seconds. After 1, 3, 9, ... epochs only the
    top third of a bracket continues and the rest are PRUNED; the remaining trials run to completion, as in
    `train`. A trial that raises, diverges or never starts is FAILED, and the search continues without it.

    A bracket that exceeds the timeout stops after the current epoch: its best running trial is marked
    COMPLETE with its best model so far, and the other running trials are PRUNED.
    """
    deadline = time.monotonic() + timeout
    trials = [Run(params) for params in candidates]
    for bracket in batched(trials, bracket_size):
        for trial in bracket:
            _start_trial(trainer, trial, deadline)
        rung = 1
        for epoch in range(1, max_epochs + 1):
            _advance_trials(trainer, _get_running_trials(bracket), patience, objective)
            if time.monotonic() > deadline:
                _prune_trials(bracket, survivors=1)
                break
            if epoch == rung and epoch < max_epochs:
                _prune_trials(
                    bracket,
                    survivors=max(1, len(_get_running_trials(bracket)) // REDUCTION),
                )
                rung *= REDUCTION
        for trial in _get_running_trials(bracket):
            trial.status = "COMPLETE"
    return trials


def best_trial(trials: Sequence[Run]) -> Run | None:
    """Return the completed trial with the best objective value. Ties go to the earliest trial."""
    completed = (trial for trial in trials if trial.status == "COMPLETE")
    return min(completed, key=lambda trial: trial.best_cost, default=None)


def _get_running_trials(trials: Sequence[Run]) -> list[Run]:
    return [trial for trial in trials if trial.status == "RUNNING"]


def _prune_trials(trials: Sequence[Run], survivors: int) -> None:
    for trial in sorted(_get_running_trials(trials), key=lambda trial: trial.best_cost)[
        survivors:
    ]:
        trial.status = "PRUNED"


def _start_trial(trainer: Trainer, trial: Run, deadline: float) -> None:
    if time.monotonic() > deadline:
        trial.fail("the search ran out of time before it started")
        return
    try:
        trial.state = trainer.start(trial.params)
    except (TypeError, ValueError) as error:
        trial.fail(repr(error))


def _advance_trials(
    trainer: Trainer, trials: Sequence[Run], patience: int, objective: Objective
) -> None:
    """Advance all trials by one epoch. On error, retry them individually to isolate the failing trials."""
    if not trials:
        return
    try:
        results = trainer.advance([trial.state for trial in trials])
    except Exception as error:
        if len(trials) == 1:
            trials[0].fail(repr(error))
        else:
            for trial in trials:
                _advance_trials(trainer, [trial], patience, objective)
        return
    for trial, result in zip(trials, results, strict=True):
        trial.record(result, patience, objective)
