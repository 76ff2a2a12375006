"""Select the features most correlated with the label and extract only those.

There are hundreds of candidates, so they are aggregated in the task that computes them: each batch emits
only its co-moments with the label, and Spark merges these partial aggregates.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.arrays import append_columns
from wearline.operators.features import (
    OF_SEVERAL_CHANNELS,
    FeatureConfig,
    Features,
    map_features,
)
from wearline.operators.groups import join_groups, materialize_with_stats, top_per_group
from wearline.operators.segments import SegmentBatch
from wearline.operators.series import Series

_MOMENTS = (
    "n",
    "x_mean",
    "y_mean",
    "xx",
    "yy",
    "xy",
    "x_min",
    "x_max",
    "y_min",
    "y_max",
)


def _build_candidate_features(
    batch: SegmentBatch, features: Features, config: FeatureConfig
) -> Features:
    """Flatten features into named columns: the cycle counter, each channel, and derived ones like `sensor4_diff_1`."""
    candidates = {batch.order: batch.positions.astype(float)}
    for name, values in features.items():
        if values.ndim == 2:
            suffix = "" if name == "reading" else f"_{name}"
            candidates |= {
                f"{c}{suffix}": column
                for c, column in zip(config.channels, values.T, strict=True)
            }
        elif name != "rul":
            candidates[name] = values
    return candidates


def select_top_correlated(series: Series, config: FeatureConfig, k: int) -> DataFrame:
    """Return the top `k` features by absolute Pearson correlation with `rul`, along with their means.

    Each feature uses the rows where both it and the label are present. Undefined correlations are dropped.
    """

    def compute_batch_moments(
        batch: SegmentBatch, features: Features
    ) -> pa.RecordBatch:
        candidates = _build_candidate_features(batch, features, config)
        labels = np.where(batch.is_own, features["rul"], np.nan)
        moments = np.array(list(_compute_co_moments(candidates.values(), labels)))
        return append_columns(
            pa.record_batch({"feature": list(candidates)}),
            dict(zip(_MOMENTS, moments.T)),
        )

    partial_moments = materialize_with_stats(
        map_features(series, config, compute_batch_moments).where("n > 0")
    ).compact()
    means = partial_moments.groupBy("feature").agg(
        F.expr("sum(n * x_mean) / sum(n) AS mean"),
        F.expr("sum(n * y_mean) / sum(n) AS label_mean"),
    )
    correlations = (
        join_groups(partial_moments, means, ["feature"])
        .selectExpr("*", "x_mean - mean AS dx", "y_mean - label_mean AS dy")
        .groupBy("feature", "mean")
        .agg(
            F.expr("sum(xy + n * dx * dy) AS xy"),
            F.expr("sum(xx + n * dx * dx) * sum(yy + n * dy * dy) AS variation"),
            F.expr("min(x_min) < max(x_max) AND min(y_min) < max(y_max) AS is_defined"),
        )
        .where("is_defined")
        .selectExpr(
            "feature", "abs(try_divide(xy, sqrt(variation))) AS abs_correlation", "mean"
        )
        .dropna()
    )
    return top_per_group(correlations, [], ["abs_correlation DESC", "feature"], k)


def _compute_co_moments(
    candidates: Iterable[np.ndarray], labels: np.ndarray
) -> Iterator[tuple[float, ...]]:
    """Yield the `_MOMENTS` of each candidate, caching label statistics by missing-value mask."""
    label_stats_cache = {}
    for x in map(np.ascontiguousarray, candidates):
        is_valid = ~np.isnan(x + labels)
        if not is_valid.any():
            yield (0.0,) * len(_MOMENTS)
            continue
        if (mask_key := np.packbits(is_valid).tobytes()) not in label_stats_cache:
            label_stats_cache[mask_key] = _described(labels[is_valid])
        (dx, x_mean, xx, *x_range), (dy, y_mean, yy, *y_range) = (
            _described(x[is_valid]),
            label_stats_cache[mask_key],
        )
        yield len(dx), x_mean, y_mean, xx, yy, dx @ dy, *x_range, *y_range


def _described(values: np.ndarray) -> tuple[np.ndarray, float, float, float, float]:
    """Return the deviations from the mean, the mean, the sum of squared deviations, the minimum and the maximum."""
    mean = values.sum() / len(values)
    deviations = values - mean
    return deviations, mean, deviations @ deviations, values.min(), values.max()


def _prune_config(config: FeatureConfig, names: Collection[str]) -> FeatureConfig:
    """Restrict `config` to the channels that the named features depend on."""
    channels = [
        c
        for c in config.channels
        if any(f"{name}_".startswith(f"{c}_") for name in names)
    ]
    return (
        replace(config, channels=channels)
        if channels and OF_SEVERAL_CHANNELS.isdisjoint(names)
        else config
    )


def selected_features(
    series: Series, config: FeatureConfig, fill_values: Mapping[str, float]
) -> DataFrame:
    """Return each cycle's `rul` and `features` array. `fill_values` maps each selected feature to its null fill."""
    config = _prune_config(config, fill_values)

    def assemble_features(batch: SegmentBatch, features: Features) -> pa.RecordBatch:
        candidates = _build_candidate_features(batch, features, config)
        values = np.column_stack([candidates[name] for name in fill_values])
        imputed = np.where(np.isnan(values), list(fill_values.values()), values)
        return batch.per_row({"rul": features["rul"], "features": imputed})

    return map_features(series, config, assemble_features)
