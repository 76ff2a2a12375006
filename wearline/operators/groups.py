"""Skew-aware joins and per-group row selection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wearline.functions.scalar import listed, quoted
from wearline.session import BROADCAST_BYTES, HOT_KEY_ROWS, materialize

# Caps the broadcast list of hot keys. Any key beyond the cap holds less than
# 1/100,000 of the rows and is joined unsalted, which gives the same result.
_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 4096
# Up to this row count, a single task is faster than shuffling to several.
_SMALL_ROW_COUNT = 20_000
# Hot key detection samples about this many rows per task's worth of input.
_SAMPLES_PER_TASK = 100


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows per group by the SQL sort expressions in `order`, numbered from 1 in `rank_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark limits each group
    to `k` rows before the shuffle, so no single task receives all the rows of a hot key.
    """
    partition_clause = f"PARTITION BY {listed(keys)} " if keys else ""
    row_number = f"row_number() OVER ({partition_clause}ORDER BY {listed(order)})"
    return df.selectExpr("*", f"{row_number} AS {rank_col}").where(f"{rank_col} <= {k}")


def latest_per_key(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest row according to `version_cols`."""
    newest_first = [f"{column} DESC" for column in version_cols]
    return top_per_group(df, keys, newest_first, 1, "_age").drop("_age")


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame with observed statistics such as `n_rows` and `n_bytes`."""

    rows: DataFrame
    totals: Mapping[str, int | None]

    def __getitem__(self, name: str) -> int:
        return self.totals.get(name) or 0

    @property
    def fits_broadcast(self) -> bool:
        return self["n_bytes"] <= BROADCAST_BYTES.of(self.rows.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return self["n_rows"] <= HOT_KEY_ROWS.of(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def compact(self) -> DataFrame:
        """Return the DataFrame, coalesced to one partition if it is small, to avoid downstream shuffles."""
        return (
            self.rows.coalesce(1)
            if self.fits_one_task and self["n_rows"] <= _SMALL_ROW_COUNT
            else self.rows
        )


def materialize_with_stats(df: DataFrame, **totals: str) -> MeasuredFrame:
    """Materialize `df`, collecting its size and the SQL aggregates in `totals` in the same pass."""
    row_bytes = " + ".join(
        _row_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    totals = {"n_rows": "count(*)", "n_bytes": f"sum({row_bytes})", **totals}
    observation = Observation()
    aggregates = (F.expr(f"{expr} AS {name}") for name, expr in totals.items())
    return MeasuredFrame(
        materialize(df.observe(observation, *aggregates)), observation.get
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    in_task_func: Callable[[DataFrame], DataFrame],
    distributed_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `in_task_func` to groups that fit in one task, and the equivalent `distributed_func` to the rest."""
    measured = materialize_with_stats(df)
    if measured.fits_one_task:
        return in_task_func(measured.compact())
    if not keys:
        return distributed_func(measured.rows)
    group_sizes = measured.rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys = materialize_with_stats(
        group_sizes.where(f"_size > {HOT_KEY_ROWS.of(df.sparkSession)}"),
        held="sum(_size)",
    )
    if hot_keys["held"] in (0, measured["n_rows"]):
        return (distributed_func if hot_keys["held"] else in_task_func)(measured.rows)

    def filter_by_hot_keys(how: str) -> DataFrame:
        return measured.rows.join(hot_keys.for_join(), list(keys), how).select(
            df.columns
        )

    return in_task_func(filter_by_hot_keys("left_anti")).unionByName(
        distributed_func(filter_by_hot_keys("left_semi"))
    )


def join_groups(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the group-level table `group_df` to `df` on `keys` (any inner or left join).

    `group_df` is materialized once and measured. If it is small, it is broadcast and `df` is not
    shuffled. Otherwise the hot keys of `df` are salted to spread them across tasks.
    """
    measured = materialize_with_stats(group_df)
    if measured.fits_broadcast:
        return df.join(measured.for_join(), list(keys), how)
    return _salted_join(
        df,
        measured.rows,
        list(keys),
        how,
        _compute_salt_counts(df, measured.rows, list(keys)),
    )


def join_to_stored(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_groups`, for a stored `df` that is cheap to scan and a `group_df` nearly as large.

    Neither input is materialized or fully counted per key. Keys that would overload a task are detected
    from a sample of `df` and salted. Sampling affects only the plan, never the result.
    """
    spark = df.sparkSession
    avg_partition_rows = df.count() / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_task = max(
        min(avg_partition_rows, HOT_KEY_ROWS.of(spark)), _SAMPLES_PER_TASK
    )
    sample = df.select(*keys).sample(_SAMPLES_PER_TASK / rows_per_task, seed=0)
    salt_counts = sample.groupBy(*keys).agg(
        F.ceil(F.count("*") / _SAMPLES_PER_TASK).alias("_salts")
    )
    return _salted_join(df, group_df, list(keys), how, salt_counts)


def _row_size_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates the size of `expr` in bytes in Spark's row format, rounded up."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _row_size_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        accessors = {"map_keys": data_type.keyType, "map_values": data_type.valueType}
        return " + ".join(
            _row_size_sql(f"{func}({expr})", ArrayType(dtype))
            for func, dtype in accessors.items()
        )
    if not isinstance(data_type, ArrayType):
        return "8"
    if (element_size := _row_size_sql("_element", data_type.elementType)).isdigit():
        return f"24 + {element_size} * coalesce(array_size({expr}), 0)"
    return f"24 + coalesce(aggregate({expr}, 0L, (_sum, _element) -> _sum + {element_size}), 0)"


def _compute_salt_counts(
    df: DataFrame, group_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute each key's salt count, `_salts`, in proportion to its number of join output rows."""
    left_counts, right_counts = (
        side.groupBy(keys).agg(F.count("*").alias(name))
        for side, name in ((df, "_n"), (group_df, "_m"))
    )
    required_salts = (
        f"ceil(double(_n) * coalesce(_m, 1) / {HOT_KEY_ROWS.of(df.sparkSession)})"
    )
    return left_counts.join(right_counts, keys, "left").selectExpr(
        *keys, f"least(_n, {required_salts}) AS _salts"
    )


def _salted_join(
    df: DataFrame,
    group_df: DataFrame,
    keys: list[str],
    how: str,
    salt_counts: DataFrame,
) -> DataFrame:
    """Run a salted sort-merge join, splitting each key by its `_salts` value in `salt_counts`."""
    hot_keys = materialize(
        salt_counts.where("_salts > 1").orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS)
    )
    n_salts = f"least(coalesce(_salts, 1), {_MAX_SALTS})"

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.join(F.broadcast(hot_keys), keys, "left")
        return joined.selectExpr(*side.columns, f"{salt_expr} AS _salt")

    # Include the partition ID to spread duplicate rows, which a hash of the columns alone cannot separate.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    hashed = df.selectExpr(
        "*", f"xxhash64(spark_partition_id(), {listed(hashable_cols)}) AS _draw"
    )
    salted = add_salt(hashed, f"pmod(_draw, {n_salts})").drop("_draw")
    replicated = add_salt(group_df, f"explode(sequence(0L, {n_salts} - 1))")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
