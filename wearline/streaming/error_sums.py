"""Error sums that stay exact when rescoring retracts an earlier prediction.

Spark's state store holds the latest prediction for each cycle, keyed by model, engine and block of cycles (the
`stretch` column), so a batch only touches the blocks it contains. Each block emits its new sums and retracts its
old ones. In floating point, retracting a very large error would lose the small errors summed with it. Each sum is
therefore encoded as integer `digits` times a power-of-two `unit`, so additions and retractions involve no rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wearline.columns import ENGINE_KEYS, PREDICTION_KEYS
from wearline.functions.arrays import find_group_starts
from wearline.operators.metrics import with_error

MONITOR_KEY = ["model_name", "dataset_id"]
# Grouping key for summing `digits`.
ERROR_SUM_KEY = [*MONITOR_KEY, "measure", "unit"]

_MEASURES = ("n", "squares", "magnitudes", "errors", "overestimates")
_BLOCK_BITS = 10
_BLOCK_KEY = ["model_name", *ENGINE_KEYS, "stretch"]
_PREDICTION_DTYPE = np.dtype(
    [("cycle_no", "i8"), ("prediction_id", "i8"), ("error", "f8")]
)
# Spacing between units in bits, chosen so that a double's 53-bit mantissa fits in the bigint `digits`.
_UNIT_BITS = 8
_MANTISSA_BITS, _LEAST_EXPONENT = 53, -1074


def compute_error_sum_deltas(predictions: DataFrame) -> DataFrame:
    """Return the per-batch error sum deltas of a prediction stream, as rows of `ERROR_SUM_KEY` and `digits`."""
    block_expr = f"shiftright(cycle_no, {_BLOCK_BITS}) AS stretch"
    errors = with_error(predictions).selectExpr(
        *PREDICTION_KEYS, block_expr, "prediction_id", "error"
    )
    output_schema = "model_name string, dataset_id bigint, measure string, unit double, digits bigint"
    return (
        errors.mapInArrow(
            _pack_by_block,
            f"{errors.select(_BLOCK_KEY).schema.toDDL()}, scorings binary",
        )
        .groupBy(_BLOCK_KEY)
        .applyInPandasWithState(
            _update_block_state,
            output_schema,
            "scorings binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("digits", F.col("digits").cast("decimal(38, 0)"))
    )


def accuracy(sums: DataFrame) -> DataFrame:
    """Compute metrics for each model and dataset with a valid prediction, from `digits` summed by `ERROR_SUM_KEY`."""
    sum_exprs = (
        f"coalesce(sum(double(digits) * unit) FILTER (WHERE measure = '{x}'), 0) AS {x}"
        for x in _MEASURES
    )
    return (
        sums.where("digits != 0")
        .groupBy(MONITOR_KEY)
        .agg(*map(F.expr, sum_exprs))
        .selectExpr(
            *MONITOR_KEY,
            "bigint(n) AS n",
            "sqrt(squares / n) AS rmse",
            "magnitudes / n AS mae",
            "errors / n AS mean_error",
            "overestimates / n AS overestimate_share",
        )
    )


def _pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate predictions and pack them into one row per block before the shuffle."""
    sort_keys = [
        *((key, "ascending") for key in (*_BLOCK_KEY, "cycle_no")),
        ("prediction_id", "descending"),
    ]
    for batch in filter(len, batches):
        batch = batch.sort_by(sort_keys)
        batch = batch.take(find_group_starts(batch, [*_BLOCK_KEY, "cycle_no"]))
        predictions, starts = np.empty(
            len(batch), _PREDICTION_DTYPE
        ), find_group_starts(batch, _BLOCK_KEY)
        for name in _PREDICTION_DTYPE.names:
            predictions[name] = batch[name].to_numpy(zero_copy_only=False)
        blobs = [group.tobytes() for group in np.split(predictions, starts[1:])]
        yield batch.select(_BLOCK_KEY).take(starts).append_column(
            "scorings", pa.array(blobs)
        )


def _update_block_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current = previous = np.frombuffer(
        state.get[0] if state.exists else b"", _PREDICTION_DTYPE
    )
    for frame in frames:
        combined = np.concatenate(
            [current, np.frombuffer(b"".join(frame["scorings"]), _PREDICTION_DTYPE)]
        )
        combined = combined[
            np.lexsort([~combined["prediction_id"], combined["cycle_no"]])
        ]
        current = combined[np.unique(combined["cycle_no"], return_index=True)[1]]
    if np.array_equal(current["prediction_id"], previous["prediction_id"]):
        return
    state.update((current.tobytes(),))
    units, digits = _to_fixed_point(
        np.concatenate([_compute_error_sums(current), _compute_error_sums(previous)])
    )
    deltas = digits * np.repeat([1, -1], len(_MEASURES))
    key_values = dict(zip(MONITOR_KEY, key, strict=False))
    yield pd.DataFrame(
        {**key_values, "measure": _MEASURES * 2, "unit": units, "digits": deltas},
        dtype=object,
    )


def _compute_error_sums(predictions: np.ndarray) -> np.ndarray:
    """Compute a block's `_MEASURES`, summing in cycle order so results are bit-identical across machines."""
    errors = predictions["error"][~np.isnan(predictions["error"])]
    with np.errstate(over="ignore", invalid="ignore"):
        terms = np.stack(
            [np.ones(len(errors)), errors * errors, np.abs(errors), errors, errors < 0]
        )
        return np.cumsum(terms, axis=1)[:, -1:].sum(axis=1)


def _to_fixed_point(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return units and integer digits whose products equal `sums` exactly. An overflow becomes one infinite unit."""
    is_finite = np.isfinite(sums)
    exponents = (np.frexp(sums)[1] - _MANTISSA_BITS) // _UNIT_BITS * _UNIT_BITS
    units = np.ldexp(1.0, np.maximum(exponents, _LEAST_EXPONENT))
    digits = np.where(is_finite, sums / units, np.where(sums < 0, -1, 1)).astype(
        np.int64
    )
    return np.where(is_finite, units, np.inf), digits
