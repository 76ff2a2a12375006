"""Min-max, standard and robust scaling of model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import INPUT_COLUMNS
from wearline.functions.scalar import array, double, quoted
from wearline.functions.statistics import population_std
from wearline.operators.ranking import compute_percentiles
from wearline.session import create_small_df
from wearline.sources.store import Table

SCALER_KINDS = ("minmax", "standard", "robust")
_SCHEMA = (
    "kind string, position int, feature string, n bigint, center double, spread double"
)


@dataclass(frozen=True)
class Scaler:
    """Scales each feature x to (x - center) / spread. A feature fitted on no values scales to null.

    The fitted parameters are plain numbers, so scaling is a projection with literals and needs no join.
    """

    kind: str = "minmax"
    features: tuple[str, ...] = tuple(INPUT_COLUMNS)
    counts: tuple[int | None, ...] = ()
    centers: tuple[float | None, ...] = ()
    spreads: tuple[float | None, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in SCALER_KINDS:
            raise ValueError(
                f"Unknown scaler {self.kind!r}; choose from {', '.join(SCALER_KINDS)}"
            )

    def fit(self, df: DataFrame) -> Scaler:
        """Return a scaler fitted on the non-null values of `df`. A spread of 0 is replaced with 1."""
        return self.fit_each(df, ["true"])[0]

    def fit_each(self, df: DataFrame, conditions: Sequence[str]) -> list[Scaler]:
        """Fit one scaler per SQL condition on the matching rows, in a single pass."""
        values_df = df.selectExpr(
            f"{array(f'double({quoted(feature)})' for feature in self.features)} AS values",
            f"posexplode({array(conditions)}) AS (subset, is_member)",
        ).where("is_member")
        values_df = values_df.selectExpr(
            "subset", "posexplode_outer(values) AS (slot, value)"
        )
        return self._fitted(self._measure(values_df), len(conditions))

    def fit_ranges(
        self, ranges_df: DataFrame, conditions: Sequence[str]
    ) -> list[Scaler]:
        """Fit one min-max scaler per SQL condition from pre-aggregated `low`, `high` and `n` per `slot`."""
        if self.kind != "minmax":
            raise ValueError(
                f"A {self.kind} scaler needs more than the ranges of its features"
            )
        matched_df = ranges_df.selectExpr(
            "*", f"posexplode({array(conditions)}) AS (subset, is_member)"
        ).where("is_member")
        stats_df = matched_df.groupBy("subset", "slot").agg(
            F.sum("n").alias("n"),
            F.min("low").alias("center"),
            F.expr("max(high) - min(low) AS spread"),
        )
        return self._fitted(stats_df, len(conditions))

    def _fitted(self, stats_df: DataFrame, n_subsets: int) -> list[Scaler]:
        stats_by_key = {(row.subset, row.slot): row for row in stats_df.collect()}

        def get_parameters(
            subset: int, feature_index: int
        ) -> tuple[int, float | None, float | None]:
            row = stats_by_key.get((subset, feature_index))
            return (
                (row.n, row.center, row.spread or 1.0)
                if row and row.n
                else (0, None, None)
            )

        feature_indices = range(len(self.features))
        return [
            Scaler(
                self.kind,
                self.features,
                *zip(*(get_parameters(subset, i) for i in feature_indices)),
            )
            for subset in range(n_subsets)
        ]

    def _measure(self, values_df: DataFrame) -> DataFrame:
        keys = ["subset", "slot"]
        if self.kind == "robust":
            quartiles_df = compute_percentiles(values_df, keys, "value", [25, 50, 75])
            return quartiles_df.selectExpr(
                *keys, "n", "p50 AS center", "p75 - p25 AS spread"
            )
        center_sql, spread_sql = {
            "minmax": ("min(value)", "max(value) - min(value)"),
            "standard": ("avg(value)", population_std("value")),
        }[self.kind]
        return values_df.groupBy(keys).agg(
            F.count("value").alias("n"),
            F.expr(center_sql).alias("center"),
            F.expr(spread_sql).alias("spread"),
        )

    def scaled(self, feature: str) -> str:
        """Build the SQL expression that scales the column `feature`."""
        center_sql, spread_sql = self._parameters_of(feature)
        return f"(({quoted(feature)} - {center_sql}) / {spread_sql})"

    def restored(self, feature: str, scaled_sql: str) -> str:
        """Build the SQL expression that converts `scaled_sql` back to the original scale of `feature`."""
        center_sql, spread_sql = self._parameters_of(feature)
        return f"({scaled_sql} * {spread_sql} + {center_sql})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled value."""
        return df.withColumns(
            {name: F.expr(self.scaled(name)) for name in self.features}
        )

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Replace each scaled feature column with its original value."""
        return df.withColumns(
            {name: F.expr(self.restored(name, quoted(name))) for name in self.features}
        )

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centers and spreads as NumPy arrays, for scaling inside a task."""
        self._require_fitted()
        return np.array(self.centers, dtype=float), np.array(self.spreads, dtype=float)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler to a DataFrame with one row per feature."""
        self._require_fitted()
        parameters = zip(
            self.features, self.counts, self.centers, self.spreads, strict=True
        )
        return create_small_df(
            spark, ((self.kind, i, *row) for i, row in enumerate(parameters)), _SCHEMA
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Scaler:
        rows = sorted(df.collect(), key=lambda row: row.position)
        if all(row.center is None for row in rows):
            raise ValueError("The stored scaler has not been fitted on any value")
        return cls(
            rows[0].kind, *zip(*((r.feature, r.n, r.center, r.spread) for r in rows))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Load the scaler saved at `path`, raising an error if it is missing or unfitted."""
        return cls.from_table(Table(spark, path).read())

    @classmethod
    def given(
        cls, features: Sequence[str], centers: Sequence[float], spreads: Sequence[float]
    ) -> Scaler:
        """Create a scaler from precomputed centers and spreads, as stored with a model."""
        parameters = (tuple(map(float, values)) for values in (centers, spreads))
        return cls("minmax", tuple(features), (None,) * len(features), *parameters)

    def _parameters_of(self, feature: str) -> tuple[str, str]:
        self._require_fitted()
        feature_index = self.features.index(feature)
        return double(self.centers[feature_index]), double(self.spreads[feature_index])

    def _require_fitted(self) -> None:
        if not self.centers:
            raise ValueError("The scaler has not been fitted")
