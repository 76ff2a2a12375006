"""Jobs that prepare model input: scaling, sliding windows, holdout splits and folds.

Given a `scaler_path`, a job applies the scaler that `scaler_fit` saved there instead of fitting its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wearline.columns import (
    CHANNEL_COLUMNS,
    CYCLE_KEYS,
    ENGINE_KEYS,
    INPUT_COLUMNS,
    SUBFLEET_KEYS,
    WINDOW_LENGTH,
)
from wearline.functions.scalar import array
from wearline.models.window_set import WindowSet, WindowShape
from wearline.operators import splits
from wearline.operators.features import per_channel
from wearline.operators.groups import join_groups
from wearline.operators.scaling import SCALER_KINDS, Scaler
from wearline.operators.splits import FOLDS, HOLDOUT_SHARE, SEED
from wearline.operators.windows import build_sliding_windows
from wearline.session import run_concurrently, materialize
from wearline.sources.store import JobOutput
from wearline.sources.tables import read_fleet


def _load_rows_and_scaler(
    spark: SparkSession, data_dir: str, kind: str, scaler_path: str | None
) -> tuple[DataFrame, Scaler]:
    """Return the fleet's current rows and either the saved scaler or one fitted on the training engines only."""
    fleet_df = read_fleet(spark, data_dir).current()
    return fleet_df, (
        Scaler.load(spark, scaler_path)
        if scaler_path
        else Scaler(kind).fit(fleet_df.where("split = 'train'"))
    )


def _scale_fleet(
    spark: SparkSession, data_dir: str, kind: str, scaler_path: str | None
) -> DataFrame:
    fleet_df, scaler = _load_rows_and_scaler(spark, data_dir, kind, scaler_path)
    return fleet_df.selectExpr(
        *CYCLE_KEYS,
        f"{scaler.scaled('cycle_no')} AS cycle_scaled",
        *(f"{scaler.scaled(channel)} AS {channel}" for channel in CHANNEL_COLUMNS),
        "rul",
    )


def scaler_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = SCALER_KINDS,
) -> DataFrame:
    """Fit and save each kind of scaler on the training engines, and return the parameters read back from storage.

    Writes one table per kind, e.g. `scaler_minmax`.
    """
    scalers = [Scaler(kind) for kind in kinds]
    output = JobOutput(spark, output_dir, "scaler_fit")
    train_df = materialize(
        read_fleet(spark, data_dir, "train").current().select(INPUT_COLUMNS)
    )

    def fit_and_save(scaler: Scaler) -> DataFrame:
        return output.save(
            f"scaler_{scaler.kind}", scaler.fit(train_df).to_table(spark)
        )

    scaler_dfs = run_concurrently(
        spark, *(partial(fit_and_save, scaler) for scaler in scalers)
    )
    return reduce(DataFrame.unionByName, scaler_dfs).drop("position")


def scale_standard(
    spark: SparkSession, data_dir: str, scaler_path: str | None = None
) -> DataFrame:
    """Standardize every feature using the training set's mean and standard deviation."""
    return _scale_fleet(spark, data_dir, "standard", scaler_path)


def scale_robust(
    spark: SparkSession, data_dir: str, scaler_path: str | None = None
) -> DataFrame:
    """Scale every feature using the training set's median and interquartile range."""
    return _scale_fleet(spark, data_dir, "robust", scaler_path)


def scale_minmax_round_trip(
    spark: SparkSession, data_dir: str, scaler_path: str | None = None
) -> DataFrame:
    """Min-max scale every feature using the training set's range, then inverse-transform the scaled values."""
    fleet_df, scaler = _load_rows_and_scaler(spark, data_dir, "minmax", scaler_path)
    inverse_expr = array(
        scaler.restored(name, f"scaled[{index}]")
        for index, name in enumerate(INPUT_COLUMNS)
    )
    scaled_df = fleet_df.selectExpr(
        *CYCLE_KEYS, f"{array(map(scaler.scaled, INPUT_COLUMNS))} AS scaled"
    )
    round_trip_df = scaled_df.selectExpr("*", f"{inverse_expr} AS restored")
    return per_channel(round_trip_df, CYCLE_KEYS, INPUT_COLUMNS).withColumnRenamed(
        "channel", "feature"
    )


def fleet_sequence_prep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = WINDOW_LENGTH,
    scaler_kind: str = "minmax",
    scaler_path: str | None = None,
) -> DataFrame:
    """Build scaled model windows for the fleet, using one scaler fitted on the training engines.

    Writes `scaler` and `windows` (returned), the latter partitioned by dataset and split.
    """
    output = JobOutput(spark, output_dir, "fleet_sequence_prep")
    build_windows = partial(
        WindowSet.cut,
        read_fleet(spark, data_dir),
        need_inputs=False,
        need_label=False,
        in_key_order=True,
    )
    if scaler_path:
        scaler = Scaler.load(spark, scaler_path)
        windows = build_windows(WindowShape(length, scaler.features))
    else:
        windows = build_windows(WindowShape(length)).materialized()
        scaler = windows.where("split = 'train'").fit_scaler(scaler_kind)
    windows_df, _ = run_concurrently(
        spark,
        lambda: output.save(
            "windows",
            windows.scaled(scaler).drop("fold"),
            SUBFLEET_KEYS,
            dictionary=False,
        ),
        lambda: output.save_all(scaler=scaler.to_table(spark)),
    )
    return windows_df


def per_engine_sequence_prep(
    spark: SparkSession, data_dir: str, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Build model windows with per-engine min-max scaling."""
    windows_df = build_sliding_windows(
        read_fleet(spark, data_dir), length, self_scaled=True
    )
    return windows_df.drop("last_label")


def strided_windows(
    spark: SparkSession, data_dir: str, length: int = 30, stride: int = 5
) -> DataFrame:
    """Build unscaled windows of the given length and stride, with the labels of the last and next rows."""
    windows_df = build_sliding_windows(
        read_fleet(spark, data_dir), length, stride, numbered=True
    )
    return windows_df.withColumnRenamed("last_label", "last_rul")


def engine_holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the training fleet into fit and holdout sets by engine, so that no engine appears in both.

    Returns each engine's assignment as `side` and writes `readings`, partitioned by `side`.
    """
    train_fleet = read_fleet(spark, data_dir, "train")
    assignments_df = materialize(
        splits.hold_out(train_fleet.lengths(), share, seed).selectExpr(
            *ENGINE_KEYS,
            "length AS cycles",
            "if(is_held_out, 'holdout', 'fit') AS side",
        )
    )
    readings_df = join_groups(
        train_fleet.current(), assignments_df.drop("cycles"), ENGINE_KEYS
    )
    JobOutput(spark, output_dir, "engine_holdout_split").table(
        "readings", ["side"]
    ).replace(readings_df)
    return assignments_df.drop("split")


def window_holdout_split(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Randomly split the training windows into fit and validation sets."""
    return splits.split_windows(
        read_fleet(spark, data_dir, "train"), share, seed
    ).selectExpr(
        "dataset_id",
        "engine_id",
        "cycle_no",
        "if(is_held_out, 'validation', 'fit') AS side",
    )


def temporal_fold_assignment(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Number the training rows in cycle order and assign each to its expanding-window test fold."""
    return splits.temporal_folds(read_fleet(spark, data_dir, "train").rows, folds).drop(
        "split"
    )


def engine_length_strata(
    spark: SparkSession, data_dir: str, strata: int = FOLDS
) -> DataFrame:
    """Summarize each training engine and assign it to a stratum by history length quantile."""
    engine_stats_df = materialize(
        splits.engine_characteristics(read_fleet(spark, data_dir, "train"))
    )
    edges = splits.quantile_edges(engine_stats_df, "max_cycle", strata)
    return engine_stats_df.selectExpr(
        "*", f"{splits.stratum('max_cycle', edges)} AS stratum"
    ).drop("split")
