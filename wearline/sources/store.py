"""Parquet result tables with atomic commits.

Every write goes to a new subdirectory and becomes visible only once its commit marker exists. A job that
fails midway therefore leaves the previous version readable, and reruns are idempotent. A writer deletes its
own superseded directories after a retention period, so streaming tables do not accumulate old commits. Data
from earlier runs is never touched; expiring it is left to the storage's retention policy.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearline.functions.scalar import listed
from wearline.operators.groups import join_groups, latest_per_key
from wearline.session import (
    run_concurrently,
    materialize,
    new_shared_path,
    enable_concurrent_writers,
)
from wearline.sources.files import Folder

COMMIT = "commit"
MAX_PARTS = 32
# Superseded directories are retained for this many more commits, so in-flight reads can finish.
RETENTION_COMMITS = 8
# A snapshot supersedes all earlier commits; a digest (minor compaction) supersedes all but the snapshot.
_SNAPSHOT, _DIGEST = "snapshot", "digest"
# Maximum number of key ranges pushed down to the scan for a key lookup.
_MAX_KEY_RANGES = 32
# A task buffers one row group per output directory, so partitioned tables use small row groups.
_PARTITIONED_ROW_GROUP_BYTES = 16 << 20
_SCHEMA_FILE = "_schema.json"
_MARKER_FILE = "_COMMITTED"
_COMMIT_DIR_PATTERN = re.compile(
    rf"{COMMIT}=(?P<number>\d{{10}})-(?P<part>[\w-]+)", re.ASCII
)


class Table:
    """A table consisting of its latest snapshot and the named parts appended since.

    Once `max_parts` is exceeded, parts are compacted before the next is appended, to keep reads fast. Only
    the latest part can then be replaced, which is sufficient because a stream only replays its last batch.
    Disable `dictionary` encoding for computed values, which rarely repeat, so it only adds overhead. Such tables
    are the largest: they use Zstandard compression instead, and skip the sort before partitioned writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        max_parts: int | None = None,
        dictionary: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.max_parts = max_parts
        self.dictionary = dictionary
        self._files = Folder(spark, self.path)
        # Maps each directory created by this writer to the last commit number at which it was live.
        self._own_folders: dict[str, int] = {}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._commit(df, _SNAPSHOT)

    def append(self, df: DataFrame, part: str) -> None:
        """Append `df`. Appending the same `part` again replaces it, so replays are idempotent."""
        if part in (_SNAPSHOT, _DIGEST) or not re.fullmatch(r"[\w-]+", part, re.ASCII):
            raise ValueError(f"Not a usable part name: {part!r}")
        if self.max_parts is not None:
            live_dirs = self._live_folders()
            if part not in live_dirs and len(live_dirs) > self.max_parts:
                self._compact(live_dirs)
        self._commit(df, part)

    def exists(self, without: str | None = None) -> bool:
        """Return whether any part other than `without` has been committed."""
        return bool(self._live_folders(without))

    def read(self, without: str | None = None) -> DataFrame:
        """Read the committed rows, excluding the part named by `without`."""
        return self._current(self._live_folders(without))

    def read_part(self, part: str) -> DataFrame:
        """Read a single appended part."""
        return self._scan([self._live_folders()[part]]).drop(COMMIT)

    def _compact(self, live_dirs: dict[str, str]) -> None:
        """Compact the parts into one. The snapshot is rewritten only once they are together at least as large."""
        part_dirs = [
            commit_dir for part, commit_dir in live_dirs.items() if part != _SNAPSHOT
        ]
        if _SNAPSHOT in live_dirs and sum(
            map(self._files.size, part_dirs)
        ) < self._files.size(live_dirs[_SNAPSHOT]):
            self._commit_folded(self._combined(self._scan(part_dirs)), _DIGEST)
        else:
            self._commit_folded(self._current(live_dirs), _SNAPSHOT)

    def _commit_folded(self, df: DataFrame, part: str) -> None:
        self._commit(df, part)

    def _current(self, live_dirs: dict[str, str]) -> DataFrame:
        return self._scan(list(live_dirs.values())).drop(COMMIT)

    def _combined(self, scanned_df: DataFrame) -> DataFrame:
        return scanned_df.drop(COMMIT)

    def _folders(self) -> list[re.Match[str]]:
        """List all commit directories, including incomplete ones, newest first."""
        matches = map(_COMMIT_DIR_PATTERN.fullmatch, reversed(self._files.children()))
        return [match for match in matches if match]

    def _live_folders(self, without: str | None = None) -> dict[str, str]:
        """Map each part to its latest committed directory, back to the latest snapshot."""
        live_dirs: dict[str, str] = {}
        for dir_match in self._folders():
            part = dir_match["part"]
            is_superseded = part in live_dirs or (
                _DIGEST in live_dirs and part != _SNAPSHOT
            )
            if not is_superseded and self._files.exists(
                f"{dir_match[0]}/{_MARKER_FILE}"
            ):
                live_dirs[part] = dir_match[0]
                if part == _SNAPSHOT:
                    break
        live_dirs.pop(without, None)
        return live_dirs

    def _commit(self, df: DataFrame, part: str) -> None:
        commit_no = (
            max((int(dir_match["number"]) for dir_match in self._folders()), default=0)
            + 1
        )
        commit_dir = f"{COMMIT}={commit_no:010d}-{part}"
        self._files.create(f"{commit_dir}/{_SCHEMA_FILE}", df.schema.json())
        writer = df.write.mode("append").option(
            "parquet.enable.dictionary", self.dictionary
        )
        if self.partition_by:
            writer = writer.option("parquet.block.size", _PARTITIONED_ROW_GROUP_BYTES)
            if not self.dictionary:
                enable_concurrent_writers(df.sparkSession)
        codec = None if self.dictionary else "zstd"
        writer.partitionBy(self.partition_by).parquet(
            f"{self.path}/{commit_dir}", compression=codec
        )
        self._files.create(f"{commit_dir}/{_MARKER_FILE}")
        self._own_folders[commit_dir] = commit_no
        if len(self._own_folders) > 1:
            self._retire_own_folders(commit_no)

    def _retire_own_folders(self, latest_commit: int) -> None:
        live_dirs = set(self._live_folders().values())
        for commit_dir, last_live_commit in list(self._own_folders.items()):
            if commit_dir in live_dirs:
                self._own_folders[commit_dir] = latest_commit
            elif latest_commit - last_live_commit > RETENTION_COMMITS:
                self._files.remove(commit_dir)
                del self._own_folders[commit_dir]

    def _schema(self, commit_dir: str) -> StructType:
        return StructType.fromJson(
            json.loads(self._files.read(f"{commit_dir}/{_SCHEMA_FILE}"))
        )

    def _scan(self, commit_dirs: list[str]) -> DataFrame:
        """Read `commit_dirs`, adding a `commit` column that sorts in write order."""
        if not commit_dirs:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        schema = self._schema(commit_dirs[0]).add(COMMIT, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{name}" for name in commit_dirs)
        ).selectExpr(*schema.names)


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows with the same key.

    Columns in `totals` use the named aggregate: sum, min or max. All others come from the row with
    the highest `version` columns, by default the latest commit. Null versions sort lowest.
    """

    version: Sequence[str] = (COMMIT,)
    totals: Mapping[str, str] = field(default_factory=dict)

    def reduce(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Reduce to one row per key. Map-side aggregation avoids collecting all duplicates in one task."""
        if not self.totals:
            return latest_per_key(df, keys, *self.version)
        version_expr = f"struct({listed(self.version)})"
        agg_exprs = {
            name: (
                f"{self.totals[name]}({name})"
                if name in self.totals
                else f"max_by({name}, {version_expr})"
            )
            for name in df.drop(*keys).columns
        }
        return (
            df.groupBy(*keys)
            .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
            .select(df.columns)
        )

    def overlay(
        self, old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Merge two DataFrames, each with one row per key, using a single full outer join."""
        value_columns = old_df.drop(*keys).columns
        old_version, new_version = (
            listed(f"{side}.{c}" for c in self.version) for side in ("_old", "_new")
        )
        keep_old = f"_new IS NULL OR struct({old_version}) > struct({new_version})"

        def merge_sql(name: str) -> str:
            a, b = f"_old.{name}", f"_new.{name}"
            aggs = {
                "sum": f"coalesce({a} + {b}, {a}, {b})",
                "min": f"least({a}, {b})",
                "max": f"greatest({a}, {b})",
            }
            return aggs.get(self.totals.get(name), f"if({keep_old}, {a}, {b})")

        joined = old_df.select(*keys, F.struct(*value_columns).alias("_old")).join(
            new_df.select(*keys, F.struct(*value_columns).alias("_new")),
            list(keys),
            "full",
        )
        return joined.selectExpr(
            *(
                name if name in keys else f"{merge_sql(name)} AS {name}"
                for name in old_df.columns
            )
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where appending is an upsert that writes only the new rows.

    Rows with the same key are merged by `rule`, within a part on write and across parts on read.
    With `is_sorted`, each part is stored in key order, so selective key lookups can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        rule: MergeRule = MergeRule(),
        partition_by: Sequence[str] = (),
        is_sorted: bool = False,
        max_parts: int = MAX_PARTS,
        dictionary: bool = True,
    ):
        super().__init__(spark, path, partition_by, max_parts, dictionary)
        self.keys = list(keys)
        self.rule = rule
        self.is_sorted = is_sorted

    def append(self, df: DataFrame, part: str) -> None:
        """Upsert `df`. The default rule cannot break ties within a part, so it requires unique keys."""
        if self.rule != MergeRule():
            df = self._combined(df.withColumn(COMMIT, F.lit(part)))
        super().append(df, part)

    def read(
        self,
        without: str | None = None,
        among: DataFrame | None = None,
        since: str | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to those matching `among` on its key columns.

        If `since` names a column, its value in `among` is an inclusive lower bound instead of an exact match.
        """
        live_dirs = self._live_folders(without)
        if among is None:
            return self._current(live_dirs)
        among = materialize(among)
        join_keys = [
            name for name in self.keys if name in among.columns and name != since
        ]
        in_range = _build_key_range_filter(among, join_keys, since)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if since is None:
                return join_groups(
                    df.where(in_range), among, join_keys, "left_semi"
                ).select(df.columns)
            joined = join_groups(
                df.where(in_range),
                among.groupBy(join_keys).agg(F.min(since).alias("_since")),
                join_keys,
            )
            return joined.where(F.col(since) >= F.col("_since")).select(df.columns)

        return self._current(live_dirs, filter_by_keys)

    def _commit(self, df: DataFrame, part: str) -> None:
        super()._commit(df.orderBy(self.keys) if self.is_sorted else df, part)

    def _current(
        self,
        live_dirs: dict[str, str],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        part_dirs = [
            commit_dir for part, commit_dir in live_dirs.items() if part != _SNAPSHOT
        ]
        if _SNAPSHOT not in live_dirs:
            return self._combined(filter_fn(self._scan(part_dirs)))
        snapshot = self._scan([live_dirs[_SNAPSHOT]])
        df = filter_fn(snapshot)
        if part_dirs:
            df = self.rule.overlay(
                df,
                self.rule.reduce(filter_fn(self._scan(part_dirs)), self.keys),
                self.keys,
            )
        return _restore_schema(snapshot, df)

    def _combined(self, scanned_df: DataFrame) -> DataFrame:
        return _restore_schema(scanned_df, self.rule.reduce(scanned_df, self.keys))


class SeriesTable(KeyedTable):
    """A `KeyedTable` for series whose rows are too wide to shuffle. The last key is the position in the series.

    A part must contain each of its series from some position to the end. The first rewritten position of each
    series then determines which snapshot rows are still current, so they can be filtered without a shuffle. Rows
    are stored in input order, which should be key order.
    """

    def read(
        self,
        without: str | None = None,
        among: DataFrame | None = None,
        since: str | None = None,
    ) -> DataFrame:
        return (
            self._spliced(self._live_folders(without))
            if among is None
            else super().read(without, among, since)
        )

    def _commit_folded(self, df: DataFrame, part: str) -> None:
        self._commit(df.orderBy(self.keys), part)

    def _spliced(self, live_dirs: dict[str, str]) -> DataFrame:
        part_dirs = [
            commit_dir for part, commit_dir in live_dirs.items() if part != _SNAPSHOT
        ]
        if _SNAPSHOT not in live_dirs or not part_dirs:
            return self._current(live_dirs)
        *series_keys, position = self.keys
        snapshot = self._scan([live_dirs[_SNAPSHOT]])
        updates = self._scan(part_dirs)
        joined = join_groups(
            snapshot,
            updates.groupBy(series_keys).agg(F.min(position).alias("_rewritten")),
            series_keys,
            "left",
        )
        unchanged = joined.where(
            f"_rewritten IS NULL OR {position} < _rewritten"
        ).select(snapshot.columns)
        return _restore_schema(
            snapshot,
            unchanged.unionByName(
                self.rule.reduce(updates, self.keys) if len(part_dirs) > 1 else updates
            ),
        )


def _build_key_range_filter(
    lookup_df: DataFrame, keys: list[str], since: str | None
) -> Column:
    """Build a bounded-size predicate that covers all keys in `lookup_df` and can be pushed down to Parquet."""
    ranges = lookup_df.repartitionByRange(_MAX_KEY_RANGES, *keys).withColumn(
        "_range", F.spark_partition_id()
    )
    lower_bounds = F.struct(
        *(F.min(name).alias(name) for name in [*keys, *filter(None, [since])])
    )
    upper_bounds = F.struct(*(F.max(name).alias(name) for name in keys))
    in_range = F.lit(False)
    for _, lower, upper in (
        ranges.groupBy("_range").agg(lower_bounds, upper_bounds).collect()
    ):
        lower_conditions = [
            F.col(name) >= value for name, value in lower.asDict().items()
        ]
        in_range |= reduce(
            operator.and_,
            [*lower_conditions, *(F.col(name) <= upper[name] for name in keys)],
        )
    return in_range


def _restore_schema(scanned_df: DataFrame, df: DataFrame) -> DataFrame:
    """Select the table's columns from `df` and restore the column metadata lost during merging."""
    schema = scanned_df.drop(COMMIT).schema
    return df.select(
        *(
            F.col(column.name).alias(column.name, metadata=column.metadata)
            for column in schema
        )
    )


class JobOutput:
    """The output directory for a job's tables. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None, job: str):
        self.spark = spark
        self.path = (path or new_shared_path(spark, job)).rstrip("/")

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def within(self, name: str) -> JobOutput:
        return JobOutput(self.spark, self.path_of(name), name)

    def table(self, name: str, partition_by: Sequence[str] = (), **options) -> Table:
        return Table(self.spark, self.path_of(name), partition_by, **options)

    def keyed_table(
        self, name: str, keys: Sequence[str], rule: MergeRule = MergeRule(), **options
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path_of(name), keys, rule, **options)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Overwrite the table `name` and read it back."""
        table = self.table(name, partition_by, **options)
        table.replace(df)
        return table.read()

    def save_all(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        """Overwrite independent tables concurrently, each from a DataFrame or a callable that returns one."""

        def write_table(name: str, source: DataFrame | Callable[[], DataFrame]) -> None:
            self.table(name).replace(
                source if isinstance(source, DataFrame) else source()
            )

        run_concurrently(
            self.spark,
            *(partial(write_table, name, source) for name, source in tables.items()),
        )
