"""Read fleet files in standard CSV (RFC 4180), where quoted fields may contain commas, quotes and line breaks.

Spark's CSV source detects record boundaries, but it applies one column order to all files and cannot distinguish
an empty field from a missing one. Reading with a single data column makes it return every wider record intact
in the corrupt record column, and the fields are then mapped to their own file's header.

Fields may contain line breaks, so files are not splittable: one task streams each file, a record at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators.groups import join_groups
from wearline.session import materialize
from wearline.sources import deliveries
from wearline.sources.files import Folder

NOTE_HEADER = "Note"

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "maxColumns": 1 << 20,
}
# The split and dataset are encoded in the name of the fleet file, or of the directory containing its part files.
_FLEET_PATH_PATTERN = r"(?:\A|[/=])Processed_(Train|Test)_([0-9]{3})\.csv(?:/[^/]+)?\z"
# Matches a field and its trailing comma. An unclosed quote consumes the rest of the record.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+(?=,)),?'
_IS_QUOTED = """length(field) > 1 AND startswith(field, '"') AND endswith(field, '"')"""
_UNQUOTED_FIELD_EXPR = f"""if({_IS_QUOTED}, replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
_FIELDS_EXPR = f"transform(regexp_extract_all(record_text || ',', '{_FIELD_PATTERN}', 1), field -> {_UNQUOTED_FIELD_EXPR})"


def read_records(
    spark: SparkSession, input_dir: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read raw records from the matching files under `input_dir`, skipping blank lines.

    Each row has a `file_path` relative to `input_dir`, its `record_text`, and a `serial` that increases within a file.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord="whole"
    )
    raw_df = reader.csv(
        input_dir,
        "lone string, whole string",
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    path_expr = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    requoted_expr = """if(btrim(lone, '\\r') RLIKE '[",\\n]', '"' || replace(lone, '"', '""') || '"', lone)"""
    records = raw_df.selectExpr(
        f"substr({path_expr}, {len(Folder(spark, input_dir).full_path.rstrip('/')) + 2}) AS file_path",
        f"ltrim('\\uFEFF', btrim(coalesce(whole, {requoted_expr}), '\\r\\n')) AS record_text",
        "lone",
        "monotonically_increasing_id() AS serial",
    )
    return materialize(records).where("btrim(record_text) != ''").drop("lone")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the output of `read_records` into typed rows, using each file's first record as its header.

    Columns are matched by exact name, and missing ones are null. The `issue` is null or the first of
    `field_count`, `bad_key` and `bad_number` that applies. An invalid record keeps its `record_text` and
    `note`, but its keys and values are null. `dataset_id` and `split` are null if the path does not encode them.
    """
    headers = materialize(
        records.groupBy("file_path")
        .agg(F.expr("min(struct(serial, record_text)) AS own"))
        .select("file_path", "own.*")
    )
    layouts = deliveries.parse_header_layouts(headers, _FIELDS_EXPR, also=[NOTE_HEADER])
    layouts = layouts.join(
        headers.selectExpr("file_path", "serial AS header_serial"), "file_path"
    )
    data_records = join_groups(records, layouts, ["file_path"]).where(
        "serial > header_serial"
    )
    note_expr = "get(fields, element_at(positions, -1))"
    return deliveries.with_typed_fields(data_records, _FIELDS_EXPR).selectExpr(
        "file_path",
        *deliveries.extract_subfleet_sql("file_path", _FLEET_PATH_PATTERN),
        f"if({deliveries.is_missing_sql(note_expr)}, NULL, {note_expr}) AS note",
        "reason AS issue",
        *(
            f"if(reason IS NULL, {column}, NULL) AS {column}"
            for column in deliveries.HEADERS_BY_COLUMN
        ),
        "if(reason IS NULL, NULL, record_text) AS record_text",
    )
