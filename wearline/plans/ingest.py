"""Jobs that ingest delivered CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.columns import SUBFLEET_KEYS
from wearline.session import run_concurrently, materialize
from wearline.sources import deliveries, standard_csv
from wearline.sources.store import JobOutput

DATASETS = (1, 2, 3, 4)


def fleet_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    datasets: Sequence[int] = DATASETS,
) -> DataFrame:
    """Load delivered fleet files into one typed table and quarantine invalid lines.

    Reads the files under `landing_dir` if it is given, otherwise the `csv_lines` table.
    Writes `fleet` (returned), `quarantine`, and `absent_files` for `datasets` with a missing file.
    """
    output = JobOutput(spark, output_dir, "fleet_csv_ingest")
    lines_df = deliveries.read_lines(spark, data_dir, landing_dir)
    parsed_df = materialize(deliveries.parse_lines(lines_df))
    fleet_df, _ = run_concurrently(
        spark,
        lambda: output.save(
            "fleet",
            deliveries.select_valid_lines(parsed_df).drop("line_no"),
            SUBFLEET_KEYS,
        ),
        lambda: output.save_all(
            quarantine=deliveries.select_rejected_lines(parsed_df),
            absent_files=deliveries.find_missing_files(lines_df, datasets),
        ),
    )
    return fleet_df


def quoted_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = "*.csv",
) -> DataFrame:
    """Load a directory of standard CSV files whose quoted fields may contain commas, quotes and line breaks.

    Recursively reads the files under `data_dir` whose names match `pattern`. Returns one row per record,
    with `issue` set if it cannot be loaded. Writes valid records to `fleet`, partitioned by dataset and split,
    and invalid records to `quarantine` with their file path and raw text.
    """
    output = JobOutput(spark, output_dir, "quoted_csv_ingest")
    records_df = materialize(
        standard_csv.parse_records(standard_csv.read_records(spark, data_dir, pattern))
    )
    valid_df = records_df.where("issue IS NULL")
    invalid_df = records_df.where("issue IS NOT NULL")
    run_concurrently(
        spark,
        lambda: output.save(
            "fleet", valid_df.drop("issue", "record_text"), SUBFLEET_KEYS
        ),
        lambda: output.save_all(
            quarantine=invalid_df.select(
                "file_path", *SUBFLEET_KEYS, "issue", "record_text"
            )
        ),
    )
    return records_df.drop(*SUBFLEET_KEYS, "record_text")


def fleet_load_errors(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """List every delivered line that cannot be loaded, with its rejection reason."""
    return deliveries.select_rejected_lines(
        deliveries.parse_lines(deliveries.read_lines(spark, data_dir, landing_dir))
    )
