"""Bagging ensemble that returns predictions with a confidence score and a prediction interval.

Windows from the same engine are highly correlated, so resampling is done at the engine level. Each member
uses a Poisson bootstrap (Oza and Russell 2001), with sample counts derived from a hash of the engine key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS, ENGINE_KEYS
from wearline.functions.scalar import array, double, seeded_uniform
from wearline.models.base import ArrayModel, FitTask, Learner
from wearline.models.least_squares import resample_moments
from wearline.models.spark_ml import SparkMlLearner
from wearline.models.window_set import WindowSet
from wearline.operators.groups import join_groups
from wearline.operators.ranking import with_running_aggregates
from wearline.operators.running import WindowFrame, RunningAggregate
from wearline.operators.scaling import Scaler
from wearline.operators.uncertainty import with_confidence
from wearline.session import materialize

# Errors grow with predicted remaining life, so interval width is proportional to the prediction plus this floor.
_WIDTH_FLOOR = 20.0
# CDF of Poisson(1), truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = array(
    map(double, accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))
)


@dataclass(frozen=True)
class Ensemble:
    """Fitted member models and the interval half-width, expressed relative to the prediction."""

    members: Sequence[ArrayModel]
    relative_margin: float

    @classmethod
    def fit(
        cls,
        windows: WindowSet,
        scaler: Scaler,
        learner: Learner,
        n_members: int = 10,
        coverage_percent: int = 95,
        seed: int = 42,
    ) -> Ensemble | None:
        """Fit each member on its own bootstrap resample. Return None if there are no windows.

        The margin is calibrated out of bag: each window is scored by the members that were not trained on
        its engine, and the margin covers `coverage_percent` of those errors. Engines are weighted
        equally so that one with a very long history cannot dominate the calibration.
        """
        if isinstance(learner, SparkMlLearner):
            raise TypeError(
                "An ensemble needs a family whose models can be evaluated inside tasks"
            )
        window_counts = windows.packs.groupBy(ENGINE_KEYS).agg(
            F.sum("n_windows").alias("size")
        )
        engines = materialize(window_counts.where("size > 0"))
        if engines.isEmpty():
            return None
        counts_sql = bootstrap_counts_sql(
            _find_nonempty_resamples(engines, n_members, seed), seed
        )
        tasks = [FitTask((member,), scaler) for member in range(n_members)]
        if hasattr(learner, "fit_moments"):
            source = partial(resample_moments, windows.spread(), counts_sql, n_members)
            members = learner.fit_moments(source, windows.shape, tasks)
        else:
            folds = F.explode(
                F.expr(
                    f"flatten(transform({counts_sql}, (n, member) -> array_repeat(member, n)))"
                )
            )
            members = learner.fit(
                replace(
                    windows, packs=windows.spread().packs.withColumn("fold", folds)
                ),
                tasks,
            )

        oob_sql = f"array_compact(zip_with(members, {counts_sql}, (y, n) -> if(n = 0, y, NULL)))"
        scored = join_groups(
            _predict_members(members, windows), engines, ENGINE_KEYS
        ).selectExpr("*", f"{oob_sql} AS unseen")
        scored = with_confidence(
            scored.selectExpr("*", "if(size(unseen) > 0, unseen, members) AS draws")
        )
        relative_error_sql = (
            f"abs(y_true - draw_mean) / (abs(draw_mean) + {double(_WIDTH_FLOOR)})"
        )
        errors = scored.selectExpr(
            f"{relative_error_sql} AS miss", "1 / size AS weight"
        )
        return cls(members, _compute_coverage_margin(errors, coverage_percent))

    def score(self, windows: WindowSet) -> DataFrame:
        """Return the member predictions, their mean, a confidence score and interval bounds for each window."""
        margin_sql = f"{double(self.relative_margin)} * (abs(draw_mean) + {double(_WIDTH_FLOOR)})"
        return with_confidence(
            _predict_members(self.members, windows), "members"
        ).selectExpr(
            *CYCLE_KEYS,
            "y_true",
            "draw_mean AS y_pred",
            "members",
            "confidence",
            f"draw_mean - {margin_sql} AS lower_bound",
            f"draw_mean + {margin_sql} AS upper_bound",
        )


def bootstrap_counts_sql(resamples: Sequence[int], seed: int) -> str:
    """Build a SQL expression for the number of times a row's engine appears in each of the given resamples."""
    draws = array(
        seeded_uniform(seed, [*ENGINE_KEYS, str(resample_id)])
        for resample_id in resamples
    )
    return f"transform({draws}, draw -> size(filter({_POISSON_CDF}, step -> step <= draw)))"


def _find_nonempty_resamples(engines: DataFrame, n: int, seed: int) -> list[int]:
    """Return the IDs of the first `n` non-empty resamples. A very small fleet can produce empty ones."""
    resample_ids: list[int] = []
    for start in count(0, n):
        sampled = engines.selectExpr(
            f"posexplode({bootstrap_counts_sql(range(start, start + n), seed)})"
        ).where("col > 0")
        resample_ids += sorted(
            start + row.pos for row in sampled.select("pos").distinct().collect()
        )
        if len(resample_ids) >= n:
            return resample_ids[:n]


def _compute_coverage_margin(errors: DataFrame, percent: int) -> float:
    """Return the weighted `percent`-th percentile of the errors, rounded up to a multiple of 0.001."""
    margins = errors.groupBy(F.expr("ceil(miss * 1000) / 1000 AS margin")).agg(
        F.sum("weight").alias("weight")
    )
    sums = {
        "covered": RunningAggregate("sum", "weight"),
        "total": RunningAggregate("sum", "weight", WindowFrame.WHOLE),
    }
    candidates = with_running_aggregates(margins, [], ["margin"], sums).where(
        f"100 * covered >= {percent} * total"
    )
    return candidates.agg(F.min("margin")).first()[0]


def _predict_members(members: Sequence[ArrayModel], windows: WindowSet) -> DataFrame:
    return windows.map(
        lambda batch: {
            "members": np.column_stack(
                [member.predict(batch.values) for member in members]
            )
        },
        "members array<double>",
    )
