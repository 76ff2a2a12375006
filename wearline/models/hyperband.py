"""Hyperband (Li, Jamieson, DeSalvo, Rostamizadeh and Talwalkar 2018), with the engine count as the budget.

Each rung trains on a subset of the engines that includes the previous rung's subset. Successive halving assumes
that the best trials on a small subset are also the best on the full data. Hyperband reduces that risk by running
several brackets: the first starts many trials on the lowest rung, and the last starts a few on the top rung.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import ENGINE_KEYS
from wearline.models.base import FitTask, Learner, Model
from wearline.models.training import errors_by_fold
from wearline.models.window_set import WindowSet
from wearline.operators.groups import materialize_with_stats
from wearline.operators.scaling import Scaler
from wearline.operators.splits import SEED, hold_out, nested_shares
from wearline.operators.trials import REDUCTION, report_studies
from wearline.session import materialize, create_small_df

logger = logging.getLogger(__name__)

Params = Mapping[str, Any]
# Fits one model per parameter set on a rung and returns (model, validation RMSE) pairs.
Validator = Callable[[int, Sequence[Params]], Sequence[tuple[Model, float]]]


@dataclass(frozen=True)
class Schedule:
    """Hyperband schedule. Each rung multiplies the engine count and divides the trial count by `reduction`.

    Trials start in batches of `trials_at_once`, and trials in a batch share their passes over the data.
    """

    n_trials: int = 50
    n_rungs: int = 4
    reduction: int = REDUCTION
    trials_at_once: int = 9

    def __post_init__(self) -> None:
        if (
            min(self.n_trials, self.n_rungs, self.trials_at_once) < 1
            or self.reduction < 2
        ):
            raise ValueError(
                "A schedule needs a trial, a rung, and a reduction of at least 2"
            )

    @property
    def divisors(self) -> list[int]:
        """Downsampling factor per rung: a rung with divisor n trains on 1/n of the engines."""
        return [self.reduction**exponent for exponent in reversed(range(self.n_rungs))]

    def bracket_sizes(self) -> list[int]:
        """Return the trial count per bracket, sized for roughly equal cost. The last bracket gets the remainder."""
        weights = [
            math.ceil(self.n_rungs * n / (self.n_rungs - rung))
            for rung, n in enumerate(self.divisors)
        ]
        sizes = [self.n_trials * weight // sum(weights) for weight in weights[:-1]]
        return [*sizes, self.n_trials - sum(sizes)]


@dataclass(eq=False)
class Trial:
    """A candidate parameter set. `results` maps each rung it reached to the RMSE, or to None on failure.

    The final `state` is COMPLETE, PRUNED, FAILED or UNSTARTED.
    """

    number: int
    bracket: int
    params: Params
    state: str = "UNSTARTED"
    results: dict[int, float | None] = field(default_factory=dict)
    model: Model | None = None
    error: str | None = None

    @property
    def last_result(self) -> float | None:
        return self.results[max(self.results)] if self.results else None


@dataclass(frozen=True)
class Rungs:
    """Training windows with `fold` set to the lowest rung that uses them. One extra fold is held out for validation.

    `sizes` holds the engine count per rung, and each rung has a scaler fitted on its own rows.
    """

    windows: WindowSet
    engines: DataFrame
    sizes: list[int]
    scalers: list[Scaler]

    @classmethod
    def of(cls, train: WindowSet, schedule: Schedule, seed: int = SEED) -> Rungs:
        train = train.materialized()
        rungs = range(schedule.n_rungs)
        split_df = materialize(hold_out(train.engines(), seed=seed))
        train_engines = nested_shares(
            split_df.where("NOT is_held_out").select(ENGINE_KEYS),
            schedule.divisors,
            seed + 1,
        )
        val_engines = split_df.where("is_held_out").select(
            *ENGINE_KEYS, F.lit(len(rungs))
        )
        count_exprs = {f"rung_{rung}": f"count_if(fold = {rung})" for rung in rungs}
        engines = materialize_with_stats(
            train_engines.union(val_engines).toDF(*ENGINE_KEYS, "fold"), **count_exprs
        )
        windows = train.with_engine_folds(engines.rows).materialized()
        scalers = windows.fit_scalers("minmax", (range(rung + 1) for rung in rungs))
        return cls(
            windows,
            engines.rows,
            list(accumulate(engines[name] for name in count_exprs)),
            scalers,
        )

    def validate(
        self, learner: Learner, rung: int, param_sets: Sequence[Params]
    ) -> list[tuple[Model, float]]:
        """Fit one model per parameter set and validate them all in one pass. Bind `learner` to get a `Validator`."""
        tasks = [
            FitTask(tuple(range(rung + 1)), self.scalers[rung], tuple(params.items()))
            for params in param_sets
        ]
        models = learner.fit(self.windows, tasks)
        val_fold = len(self.sizes)
        errors = errors_by_fold(self.windows.in_folds([val_fold]), models)
        return [
            (model, math.sqrt(by_fold[val_fold].mse))
            for model, by_fold in zip(models, errors, strict=True)
        ]

    def reports(self) -> dict[str, DataFrame]:
        top_rung = len(self.sizes) - 1
        rungs_sql = f"explode(sequence(fold, {top_rung})) AS rung"
        return {
            "validation_engines": self.engines.where(f"fold > {top_rung}").select(
                ENGINE_KEYS
            ),
            "rung_engines": self.engines.where(f"fold <= {top_rung}").selectExpr(
                rungs_sql, *ENGINE_KEYS
            ),
        }


def search(
    candidates: Sequence[Params],
    validate: Validator,
    schedule: Schedule,
    can_start: Callable[[], bool],
) -> list[Trial]:
    """Assign the candidates to brackets in order and run the brackets sequentially.

    On each rung below the top, the best 1/`reduction` of a bracket's trials (at least one) are promoted, with ties
    going to the earlier trial. New trials start only while `can_start()` is true; started trials are not interrupted.
    """
    brackets = (
        bracket
        for bracket, size in enumerate(schedule.bracket_sizes())
        for _ in range(size)
    )
    trials = [
        Trial(number, *entry)
        for number, entry in enumerate(zip(brackets, candidates, strict=True))
    ]
    for bracket in range(schedule.n_rungs):
        active_trials = [trial for trial in trials if trial.bracket == bracket]
        for batch in batched(active_trials, schedule.trials_at_once):
            if can_start():
                _evaluate_rung(batch, bracket, validate)
        for rung in range(bracket + 1, schedule.n_rungs):
            ranked_trials = _rank_trials(active_trials, "RUNNING")
            active_trials = ranked_trials[
                : max(1, len(ranked_trials) // schedule.reduction)
            ]
            for trial in ranked_trials[len(active_trials) :]:
                trial.state, trial.model = "PRUNED", None
            _evaluate_rung(active_trials, rung, validate)
        for trial in _rank_trials(active_trials, "RUNNING"):
            trial.state = "COMPLETE"
    return trials


def best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the completed trial with the lowest top-rung RMSE across all brackets, or None if there is none."""
    return next(iter(_rank_trials(trials, "COMPLETE")), None)


def trial_tables(
    spark: SparkSession, trials: Sequence[Trial], engine_counts: Sequence[int]
) -> dict[str, DataFrame]:
    """Build `rung_results`, `trials`, `best_settings` and `tuning_report`. `engine_counts` is indexed by rung."""
    best = best_trial(trials)
    top_rung = len(engine_counts) - 1

    def build_result_row(trial: Trial, rung: int) -> tuple:
        outcome = (
            trial.results[rung],
            rung + 1 in trial.results,
            trial is best and rung == top_rung,
        )
        return (
            trial.number,
            rung,
            trial.bracket,
            engine_counts[rung],
            json.dumps(trial.params),
            *outcome,
        )

    results = create_small_df(
        spark,
        (build_result_row(trial, rung) for trial in trials for rung in trial.results),
        "trial_no int, rung int, bracket int, fit_engines bigint, params string, val_rmse double, "
        "promoted boolean, is_best boolean",
    )
    summary = create_small_df(
        spark,
        (
            (t.number, t.bracket, json.dumps(t.params), t.state, t.last_result, t.error)
            for t in trials
        ),
        "trial_no int, bracket int, params string, trial_state string, objective double, error string",
    )
    return {
        "rung_results": results,
        "trials": summary.withColumnRenamed("objective", "val_rmse"),
        "best_settings": results.where("is_best").select(
            "trial_no", "params", "val_rmse"
        ),
        "tuning_report": report_studies(summary.withColumn("study_id", F.lit(0))).drop(
            "study_id"
        ),
    }


def _rank_trials(trials: Sequence[Trial], state: str) -> list[Trial]:
    return sorted(
        (trial for trial in trials if trial.state == state),
        key=lambda t: (t.last_result, t.number),
    )


def _evaluate_rung(trials: Sequence[Trial], rung: int, validate: Validator) -> None:
    """Evaluate the trials on a rung as one batch. On error, retry them individually to isolate the failures."""
    if not trials:
        return
    try:
        outcomes = validate(rung, [trial.params for trial in trials])
        if not all(math.isfinite(rmse) for _, rmse in outcomes):
            raise ArithmeticError("The validation error is not finite")
    except Exception as error:
        for trial in trials:
            if len(trials) > 1:
                _evaluate_rung([trial], rung, validate)
            else:
                logger.warning(
                    "Trial %d failed on rung %d: %r", trial.number, rung, error
                )
                trial.state, trial.error, trial.model, trial.results[rung] = (
                    "FAILED",
                    repr(error),
                    None,
                    None,
                )
        return
    for trial, (model, rmse) in zip(trials, outcomes, strict=True):
        trial.state, trial.model, trial.results[rung] = "RUNNING", model, rmse
