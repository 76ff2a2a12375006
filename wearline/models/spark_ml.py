"""Adapter for using any `pyspark.ml` regressor as a remaining useful life model."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wearline.columns import CYCLE_KEYS
from wearline.functions.scalar import array, double
from wearline.models.base import FitTask, save_model_record, shape_from_record
from wearline.models.window_set import WindowSet, WindowShape
from wearline.operators.scaling import Scaler
from wearline.session import create_small_df
from wearline.sources.store import Table

_WINDOWS_PER_TASK = 200_000
_MIN_TASKS = 8


def _write_pipeline(spark: SparkSession, pipeline: PipelineModel, path: str) -> str:
    folder = f"pipeline-{uuid.uuid4().hex}"
    pipeline.write().session(spark).save(f"{path}/{folder}")
    return folder


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, path: str) -> None:
    """Write a pipeline to a new folder under `path`, then point the `current` table at it."""
    pointer_df = create_small_df(
        spark, [(_write_pipeline(spark, pipeline, path),)], "folder string"
    )
    Table(spark, f"{path}/current").replace(pointer_df)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.load(
        f"{path}/{Table(spark, f'{path}/current').read().first().folder}"
    )


def _build_feature_vectors(windows: WindowSet, scaler: Scaler) -> DataFrame:
    columns = {"features": array_to_vector("window_values"), "label": F.col("y_true")}
    return windows.scaled(scaler).withColumns(columns)


@dataclass(frozen=True)
class SparkMlModel:
    """A fitted pipeline. It scores DataFrames rather than arrays, so explanations score perturbed copies of windows."""

    pipeline: PipelineModel
    scaler: Scaler
    shape: WindowShape

    def score(self, windows: WindowSet) -> DataFrame:
        predictions_df = self.pipeline.transform(
            _build_feature_vectors(windows, self.scaler)
        )
        return predictions_df.selectExpr(
            *CYCLE_KEYS, "fold", "y_true", "prediction AS y_pred"
        )

    def score_with_differences(self, windows: WindowSet, nudge: float) -> DataFrame:
        """Score each window and add its central-difference gradients as `slopes`, oldest time step first.

        Copy k of a window has its k-th scaled value increased by `nudge`, copy -k has it decreased, and copy 0
        is unperturbed.
        """
        n, step = self.shape.n_cells, double(nudge)
        perturbed = F.expr(
            f"transform(window_values, (x, cell) -> if(cell + 1 = abs(copy), x + sign(copy) * {step}, x))"
        )
        copies_df = windows.scaled(self.scaler).selectExpr(
            "*", f"explode(sequence({-n}, {n})) AS copy"
        )
        gradient_expr = f"transform(sequence(1, {n}), k -> (scores[{n} + k] - scores[{n} - k]) / (2 * {step}))"
        return (
            self.pipeline.transform(
                copies_df.withColumn("features", array_to_vector(perturbed))
            )
            .groupBy(*CYCLE_KEYS, "y_true")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(copy, prediction))).prediction AS scores"
                )
            )
            .selectExpr(
                *CYCLE_KEYS,
                "y_true",
                f"scores[{n}] AS y_pred",
                f"{gradient_expr} AS slopes",
            )
        )

    def score_mixtures(self, pairs_df: DataFrame, keeps: str) -> DataFrame:
        """Score a mix of each row's unscaled `window_values` and `other_values`, replacing both with `y_pred`.

        The feature at index `input` is taken from `window_values` where the SQL predicate `keeps` is true.
        """
        centers, scales = (array(map(double, stats)) for stats in self.scaler.arrays())
        input_indices = f"flatten(array_repeat(sequence(0, {len(self.shape.inputs) - 1}), {self.shape.length}))"
        scaled_expr = f"(if({keeps}, window_values[cell], other_values[cell]) - {centers}[input]) / {scales}[input]"
        features_df = pairs_df.withColumn(
            "features",
            array_to_vector(
                F.expr(f"transform({input_indices}, (input, cell) -> {scaled_expr})")
            ),
        )
        passthrough_columns = pairs_df.drop("window_values", "other_values").columns
        return self.pipeline.transform(features_df).selectExpr(
            *passthrough_columns, "prediction AS y_pred"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        schema = "folder string, centers array<double>, spreads array<double>"
        save_model_record(
            spark,
            path,
            self,
            schema,
            _write_pipeline(spark, self.pipeline, path),
            *self.scaler.arrays(),
        )

    @classmethod
    def restore(cls, spark: SparkSession, path: str, record: Row) -> SparkMlModel:
        scaler = Scaler.given(record.inputs, record.centers, record.spreads)
        return cls(
            PipelineModel.load(f"{path}/{record.folder}"),
            scaler,
            shape_from_record(record),
        )


@dataclass(frozen=True)
class SparkMlLearner:
    """Fits `estimator` on the columns `features` (the scaled, flattened window) and `label`."""

    estimator: Estimator

    def fit(
        self, windows: WindowSet, tasks: Sequence[FitTask]
    ) -> list[SparkMlModel | None]:
        return [task.settings(self)._fit_one(windows, task) for task in tasks]

    def with_settings(self, **params: Any) -> SparkMlLearner:
        """Return a copy with `params` set on the estimator. Use Spark's parameter names, such as `regParam`."""
        if unknown := [name for name in params if not self.estimator.hasParam(name)]:
            raise TypeError(
                f"{type(self.estimator).__name__} has no parameter {', '.join(unknown)}"
            )
        return SparkMlLearner(
            self.estimator.copy(
                {self.estimator.getParam(name): params[name] for name in params}
            )
        )

    def _fit_one(self, windows: WindowSet, task: FitTask) -> SparkMlModel | None:
        train_windows = task.chosen(windows)
        n_windows = train_windows.count()
        if n_windows == 0:
            return None
        # Estimators draw random numbers per partition, so partitioning and row order must be deterministic.
        n_partitions = max(_MIN_TASKS, math.ceil(n_windows / _WINDOWS_PER_TASK))
        packs = train_windows.packs.repartition(
            n_partitions, *CYCLE_KEYS
        ).sortWithinPartitions(CYCLE_KEYS)
        train_df = _build_feature_vectors(
            replace(train_windows, packs=packs), task.scaler
        ).select("features", "label")
        try:
            return SparkMlModel(
                Pipeline(stages=[self.estimator]).fit(train_df.persist()),
                task.scaler,
                windows.shape,
            )
        finally:
            train_df.unpersist()
