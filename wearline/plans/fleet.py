"""Jobs that look up, profile, validate and clean the fleet table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.columns import CHANNEL_COLUMNS, CYCLE_KEYS, ENGINE_KEYS, SUBFLEET_KEYS
from wearline.operators import cleaning, engines, profiling
from wearline.operators.groups import join_groups
from wearline.session import run_concurrently, materialize
from wearline.sources.store import JobOutput
from wearline.sources.tables import HAS_CYCLE_KEY, read_fleet, read_raw, read_table

logger = logging.getLogger(__name__)

_READING = [*CYCLE_KEYS, *CHANNEL_COLUMNS, "rul"]
_IDS_IN_WARNING = 20


def engine_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the engines of every dataset and split, numbered in ID order."""
    return engines.number_engines(read_table(spark, data_dir, "readings"))


def engine_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_id: int = 1,
    split: str = "train",
    engine_id: int = 50,
) -> DataFrame:
    """Return the full history of one engine.

    If the engine is not found, logs a warning, writes the engine IDs in that dataset and split to
    `available_engines` and returns no rows.
    """
    subfleet = read_fleet(spark, data_dir, split).where(
        f"dataset_id = {int(dataset_id)}"
    )
    history = subfleet.where(f"engine_id = {int(engine_id)}")
    if history.rows.isEmpty():
        output = JobOutput(spark, output_dir, "engine_lookup")
        available_df = output.save(
            "available_engines", engines.distinct_engines(subfleet.rows)
        )
        logger.warning(
            "Dataset %s has no %s engine %s. Its lowest ids are %s; all are listed in %s",
            dataset_id,
            split,
            engine_id,
            [
                row.engine_id
                for row in available_df.orderBy("engine_id").take(_IDS_IN_WARNING)
            ],
            output.path_of("available_engines"),
        )
    return history.current().drop(*ENGINE_KEYS)


def engine_set_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the histories of the engines listed in each request.

    Entries that are incomplete or match no engine are written to `skipped_entries`.
    """
    fleet = read_fleet(spark, data_dir)
    entries_df = materialize(
        engines.match_requests(read_table(spark, data_dir, "engine_requests"), fleet)
    )
    skipped_df = entries_df.where("skip_reason IS NOT NULL").withColumn(
        "split", F.col("typed_split")
    )
    JobOutput(spark, output_dir, "engine_set_load").save_all(
        skipped_entries=skipped_df.drop("typed_split")
    )
    matched_df = (
        entries_df.where("skip_reason IS NULL")
        .select("request_id", *ENGINE_KEYS)
        .distinct()
    )
    histories_df = engines.only_engines(fleet, matched_df).current()
    return join_groups(histories_df, matched_df, ENGINE_KEYS).selectExpr(
        "request_id", *_READING
    )


def training_fleet_selection(
    spark: SparkSession, data_dir: str, train_engines: int = 100, test_engines: int = 50
) -> DataFrame:
    """Select an experiment's fleet: the train and test engines with the lowest IDs in each dataset."""
    limits_by_split = {"train": train_engines, "test": test_engines}
    return (
        engines.first_engines(read_fleet(spark, data_dir), limits_by_split)
        .current()
        .selectExpr(*_READING)
    )


def fleet_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize engine counts and history lengths in cycles for each dataset and split."""
    return profiling.compute_length_statistics(read_fleet(spark, data_dir))


def fleet_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each engine's missing values, constant columns and negative labels.

    Rows without an engine are reported as load errors. Writes `quality_issues` (returned) and
    `quality_totals`, the engine counts per dataset and split.
    """
    output = JobOutput(spark, output_dir, "fleet_quality_report")
    quality_df = materialize(
        profiling.check_engine_quality(read_table(spark, data_dir, "readings"))
    )
    output.save_all(
        quality_issues=profiling.quality_issues(quality_df),
        quality_totals=profiling.summarize_quality(quality_df),
    )
    return output.table("quality_issues").read()


def approx_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every channel of the raw fleet in one scan, using approximate percentiles."""
    return profiling.profile_channels(
        read_table(spark, data_dir, "readings"), SUBFLEET_KEYS
    )


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensor values that are outliers within their own engine's history."""
    return cleaning.flag_outliers(read_fleet(spark, data_dir))


def cycle_alignment(spark: SparkSession, data_dir: str, max_gap: int = 25) -> DataFrame:
    """Forward-fill short gaps in each engine's cycle sequence."""
    return cleaning.align_cycles(read_fleet(spark, data_dir), max_gap=max_gap)


def fleet_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a clean fleet table: one row per cycle, with spikes removed and missing values interpolated.

    Writes `clean_fleet` (returned) and `quarantine`, the readings with a missing engine or cycle key.
    """
    output = JobOutput(spark, output_dir, "fleet_cleaning")
    missing_key_df = (
        read_raw(spark, data_dir, "readings").where(f"NOT ({HAS_CYCLE_KEY})").distinct()
    )
    clean_df, _ = run_concurrently(
        spark,
        lambda: output.save(
            "clean_fleet",
            cleaning.despike_and_interpolate(read_fleet(spark, data_dir)),
            SUBFLEET_KEYS,
        ),
        lambda: output.save_all(quarantine=missing_key_df),
    )
    return clean_df
