"""Analysis of training logs with columns (run_id, metric, epoch_no, metric_value) and one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.scalar import INFINITY
from wearline.operators.ranking import with_row_number, with_running_aggregates
from wearline.operators.running import (
    GROUP_SIZE,
    POSITION,
    WindowFrame,
    RunningAggregate,
)
from wearline.operators.series import Lag, Series

# Epochs without improvement before stopping early and before reducing the learning rate, respectively.
EARLY_STOPPING_PATIENCE = 20
PLATEAU_PATIENCE = 10
PLATEAU_FACTOR = 0.5

_VALIDATION_PREFIX = "val_"


def summarize_runs(logs_df: DataFrame) -> DataFrame:
    """Return the epoch count, final value and best value for each run and metric.

    The best value is the minimum if the metric name contains `loss`, and the maximum otherwise.
    """
    return logs_df.groupBy("run_id", "metric").agg(
        F.count("*").alias("epochs_run"),
        F.max_by("metric_value", "epoch_no").alias("final_value"),
        F.expr(
            "if(contains(metric, 'loss'), min(metric_value), max(metric_value)) AS best_value"
        ),
    )


def build_learning_curves(logs_df: DataFrame) -> DataFrame:
    """Pair each training metric with its `val_`-prefixed validation metric, per run and epoch."""
    is_validation = f"startswith(metric, '{_VALIDATION_PREFIX}')"
    base_name = (
        f"if({is_validation}, substring(metric, {len(_VALIDATION_PREFIX) + 1}), metric)"
    )
    return logs_df.groupBy("run_id", F.expr(base_name).alias("metric"), "epoch_no").agg(
        F.expr(f"max(if({is_validation}, NULL, metric_value)) AS train_value"),
        F.expr(f"max(if({is_validation}, metric_value, NULL)) AS val_value"),
    )


def find_early_stopping_points(
    losses: Series, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find the early stopping epoch and the best epoch up to it for each series of `metric_value`.

    A run stops at the first row that comes `patience` rows after its best one so far. Null values
    count as no improvement.
    """
    epoch_col = losses.order
    loss_struct = f"if(metric_value IS NULL, NULL, struct(metric_value, {epoch_col}))"
    epochs_df = losses.scan(
        {
            "best": RunningAggregate("min", loss_struct),
            "patience_began": Lag(epoch_col, patience),
            "position": POSITION,
            "n": GROUP_SIZE,
        }
    )
    should_stop = f"if(best IS NULL, position + 1 = {patience}, best.{epoch_col} <=> patience_began)"
    stop_struct = f"struct({epoch_col}, best, n - position - 1 AS epochs_saved)"
    return (
        epochs_df.groupBy(losses.keys)
        .agg(
            F.expr(f"min(if({should_stop}, {stop_struct}, NULL)) AS stop"),
            F.min("best").alias("overall"),
        )
        .selectExpr("*", "if(stop IS NULL, overall, stop.best) AS kept")
        .selectExpr(
            *losses.keys,
            f"stop.{epoch_col} AS stop_epoch",
            f"kept.{epoch_col} AS best_epoch",
            "kept.metric_value AS best_val_loss",
            "coalesce(stop.epochs_saved, 0) AS epochs_saved",
        )
    )


def find_lr_reductions(losses: Series, patience: int = PLATEAU_PATIENCE) -> DataFrame:
    """Find the epochs at which a plateau would reduce each run's learning rate, numbered by `reduction_no`.

    The rate is reduced after every `patience` consecutive rows without a new minimum `metric_value`.
    `rate_share` is the fraction of the initial rate that remains after the reduction.
    """
    keys, epoch_col = losses.keys, losses.order
    epochs_df = losses.scan(
        {
            "to_beat": RunningAggregate("min", "metric_value", WindowFrame.BEFORE),
            "position": POSITION,
        }
    )
    improved_at = f"if(metric_value < coalesce(to_beat, {INFINITY}), position, -1)"
    last_improved_df = with_running_aggregates(
        epochs_df.selectExpr(
            *keys, epoch_col, "position", f"{improved_at} AS improved_at"
        ),
        keys,
        [epoch_col],
        {"last_improved": RunningAggregate("max", "improved_at")},
    )
    reductions_df = last_improved_df.where(
        f"position > last_improved AND (position - last_improved) % {patience} = 0"
    )
    return with_row_number(
        reductions_df.select(*keys, epoch_col), keys, [epoch_col]
    ).selectExpr(
        *keys,
        epoch_col,
        "place AS reduction_no",
        f"pow({PLATEAU_FACTOR}D, place) AS rate_share",
    )
