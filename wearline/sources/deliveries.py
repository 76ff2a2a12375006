"""Parse delivered fleet CSV files from numbered lines into typed rows and rejected lines.

Every file has its own header, and columns may be reordered, missing or extra. Spark's CSV reader
applies one column order to all files, so lines are split here and mapped to their own file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.columns import (
    CHANNEL_COLUMNS,
    SENSOR_COLUMNS,
    SETTING_COLUMNS,
    SUBFLEET_KEYS,
)
from wearline.functions.scalar import array, is_finite, listed
from wearline.operators.groups import join_groups
from wearline.session import materialize, create_small_df
from wearline.sources.tables import read_table

# The delivery format: file names, header names and null markers.
FILE_NAME_TEMPLATE = "Processed_{split}_{dataset_id:03d}.csv"
FILE_PATTERN = r"\AProcessed_(Train|Test)_([0-9]{3})\.csv\z"
HEADERS_BY_COLUMN = {
    "engine_id": "ID",
    "cycle_no": "Cycle",
    **{name: name.replace("opset", "OpSet") for name in SETTING_COLUMNS},
    **{name: name.replace("sensor", "SensorMeasure") for name in SENSOR_COLUMNS},
    "rul": "RUL",
}
NULL_VALUES = ("", "NA", "NaN", "null")

_KEY_COLUMNS = ["engine_id", "cycle_no"]
_VALUE_COLUMNS = [*CHANNEL_COLUMNS, "rul"]
_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TRIM_CHARS = r"' \r'"
_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_IS_FLEET_FILE = f"{_FILE_NAME_EXPR} RLIKE r'{FILE_PATTERN}'"


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Tag each line of a batch or streaming text source with its file path and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert the output of `with_file_position` to (file_path, line_no, line_text).

    A large file is read in splits by many tasks. Lines are numbered within each split and then
    offset by the number of lines in the file's preceding splits.
    """
    indexed = materialize(lines.withColumn("serial", F.monotonically_increasing_id()))
    file_window = Window.partitionBy("file_path").orderBy("block_start")
    offsets = (
        indexed.groupBy("file_path", "block_start")
        .agg(F.count("*").alias("n"), F.max("serial").alias("last_serial"))
        .withColumn("shift", F.sum("n").over(file_window) - F.col("last_serial"))
    )
    return join_groups(indexed, offsets, ["file_path", "block_start"]).selectExpr(
        "file_path", "serial + shift AS line_no", "line_text"
    )


def read_delivered_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all files under `landing_dir` recursively as numbered lines."""
    text_df = spark.read.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    return with_line_numbers(with_file_position(text_df))


def read_lines(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    """Read lines from the files under `landing_dir` if given, otherwise from the `csv_lines` table."""
    if landing_dir is None:
        return read_table(spark, data_dir, "csv_lines")
    return read_delivered_lines(spark, landing_dir)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line of the fleet files into a typed row, with a rejection `reason` if it is invalid.

    The reason is the first of `field_count` (also used when the header is missing), `bad_key` and
    `bad_number` that applies, and only rejected lines keep their `line_text`. Blank lines and files whose
    names do not match `FILE_PATTERN` are ignored.
    """
    lines = lines.where(
        f"{_IS_FLEET_FILE} AND btrim(line_text, {_TRIM_CHARS}) != ''"
    ).distinct()
    fields_expr = "split(line_text, ',')"
    layouts = parse_header_layouts(lines.where("line_no = 1"), fields_expr)
    typed = with_typed_fields(
        join_groups(lines.where("line_no > 1"), layouts, ["file_path"], "left"),
        fields_expr,
    )
    return typed.selectExpr(
        "file_path",
        "line_no",
        *extract_subfleet_sql(_FILE_NAME_EXPR, FILE_PATTERN),
        *HEADERS_BY_COLUMN,
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
    )


def parse_header_layouts(
    headers: DataFrame, fields_expr: str, also: Sequence[str] = ()
) -> DataFrame:
    """Return each file's field count and the first index of each known header and each in `also` (-1 if missing).

    `fields_expr` is a SQL expression that splits a row of `headers` into fields.
    """
    positions = array(
        f"int(array_position(names, '{name}')) - 1"
        for name in [*HEADERS_BY_COLUMN.values(), *also]
    )
    names_df = headers.selectExpr(
        "file_path",
        f"transform({fields_expr}, name -> btrim(name, {_TRIM_CHARS})) AS names",
    )
    return names_df.selectExpr(
        "file_path", "size(names) AS n_fields", f"{positions} AS positions"
    )


def with_typed_fields(records: DataFrame, fields_expr: str) -> DataFrame:
    """Add `fields`, the typed columns and the rejection `reason` to records already joined with their file's layout."""
    n_keys = len(_KEY_COLUMNS)
    n_values = len(_VALUE_COLUMNS)
    key_expr = f"if(text RLIKE r'{_INTEGER_PATTERN}', bigint(text), NULL)"
    number_expr = f"""
        CASE WHEN text RLIKE r'{_DECIMAL_PATTERN}' THEN double(text)
             WHEN NOT {is_missing_sql("text")} THEN double('nan') END"""
    reason_expr = f"""
        CASE WHEN NOT size(fields) <=> n_fields THEN 'field_count'
             WHEN exists(ids, id -> id IS NULL) THEN 'bad_key'
             WHEN exists(numbers, number -> NOT {is_finite("number")}) THEN 'bad_number' END"""
    column_exprs = {
        "fields": fields_expr,
        "texts": f"transform(positions, position -> btrim(get(fields, position), {_TRIM_CHARS}))",
        "ids": f"transform(slice(texts, 1, {n_keys}), text -> {key_expr})",
        "numbers": f"transform(slice(texts, {n_keys + 1}, {n_values}), text -> {number_expr})",
    }
    for name, expr in column_exprs.items():
        # A single-row generator stops predicate pushdown from inlining the expression at every reference.
        records = records.selectExpr("*", f"explode_outer(array({expr})) AS {name}")
    return records.selectExpr(
        "*",
        *(f"ids[{index}] AS {column}" for index, column in enumerate(_KEY_COLUMNS)),
        *(
            f"numbers[{index}] AS {column}"
            for index, column in enumerate(_VALUE_COLUMNS)
        ),
        f"{reason_expr} AS reason",
    )


def is_missing_sql(text_expr: str) -> str:
    null_literals = listed(f"'{value}'" for value in NULL_VALUES)
    return f"({text_expr} IN ({null_literals}))"


def extract_subfleet_sql(path_expr: str, pattern: str) -> list[str]:
    """Build SQL that extracts `dataset_id` and `split` using the two capture groups of `pattern`; null if unmatched."""
    split, dataset = (
        f"nullif(regexp_extract({path_expr}, r'{pattern}', {group}), '')"
        for group in (1, 2)
    )
    return [
        f"bigint({dataset}) AS dataset_id",
        f"translate({split}, 'T', 't') AS split",
    ]


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NULL").drop("line_text", "reason")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NOT NULL").select(
        "file_path", "line_no", *SUBFLEET_KEYS, "reason", "line_text"
    )


def find_missing_files(lines: DataFrame, dataset_ids: Sequence[int]) -> DataFrame:
    """Return the undelivered train and test files for `dataset_ids`, along with the available file names.

    The naming convention allows only 2,000 names, which bounds the collected list.
    """
    expected = create_small_df(
        lines.sparkSession,
        (
            (FILE_NAME_TEMPLATE.format(split=split, dataset_id=dataset_id), False)
            for dataset_id in dataset_ids
            for split in ("Train", "Test")
        ),
        "file_name string, delivered boolean",
    )
    delivered = (
        lines.select("file_path")
        .distinct()
        .where(_IS_FLEET_FILE)
        .selectExpr(f"{_FILE_NAME_EXPR} AS file_name", "true AS delivered")
    )
    file_names = delivered.unionByName(expected).selectExpr(
        "collect_set(file_name) FILTER (WHERE NOT delivered) AS expected",
        "sort_array(collect_set(file_name) FILTER (WHERE delivered)) AS available_files",
    )
    return file_names.selectExpr(
        "explode(array_except(expected, available_files)) AS absent_file",
        "available_files",
    )
