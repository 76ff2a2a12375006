"""Helpers for comparing a job's output against its SQL definition."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wearline.sources.store import Table
from wearline.sources.tables import SCHEMAS, table_path
from wearline.sql_definitions import sql_definitions


def read_output_table(spark: SparkSession, path: Path) -> DataFrame:
    """Read a table written by a job."""
    return Table(spark, str(path)).read()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(conn.sql(statement))


@cache
def expected_result(job: str, data_dir: str) -> pa.Table:
    return run_sql(sql_definitions()[job], data_dir)


def _is_floating_type(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype) or (
        pa.types.is_list(dtype) and _is_floating_type(dtype.value_type)
    )


def _normalize_type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{dtype.value_type}>"
        if pa.types.is_list(dtype)
        else str(dtype).split("[")[0]
    )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(scalar_fields, key=lambda field: _is_floating_type(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles are compared with a tolerance and must not be NaN."""
    actual, expected = (
        _sort_for_comparison(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert [
        (field.name, _normalize_type_name(field.type)) for field in actual.schema
    ] == [(field.name, _normalize_type_name(field.type)) for field in expected.schema]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if not _is_floating_type(left.type):
            assert left.cast(right.type).equals(right), name
            continue
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        np.testing.assert_allclose(
            left.to_numpy(), right.to_numpy(), 1e-7, 1e-7, err_msg=name
        )
        assert not pc.any(pc.is_nan(left)).as_py(), name
