"""Maintenance alerts from logged predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An engine triggers an alert when its predicted remaining cycles fall below this value.
ALERT_THRESHOLD = 30.0


def find_first_crossings(
    predictions_df: DataFrame, keys: Sequence[str], threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each group's earliest cycle with a prediction below `threshold`, and the count of such cycles.

    A later recovery neither clears the alert nor allows a second one.
    """
    return (
        predictions_df.where(F.col("y_pred") < threshold)
        .groupBy(*keys)
        .agg(
            F.min("cycle_no").alias("alert_cycle"),
            F.min_by("y_pred", "cycle_no").alias("y_pred"),
            F.min_by("y_true", "cycle_no").alias("y_true"),
            F.count("*").alias("cycles_below"),
        )
    )
