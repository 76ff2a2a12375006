"""Repair the structure of chat transcripts with minimum-cost edits.

Spark orders the turns, detects faults and applies the edits; `turn_search` receives only a role code and a condition
code per turn, never the text. Conversations are split into chunks (the `part` column), and most fit in one. For longer
ones, each chunk is searched for every pair of start and goal states, and a tree aggregation resolves the states at
chunk boundaries. The result matches a single search over the full conversation, but no task has to load all of it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wearline.llm import turn_search
from wearline.llm.text_spans import record
from wearline.llm.turn_search import (
    DELETE,
    EMPTY,
    FINISHED,
    INSERT,
    VALID_ROLE_PAIRS,
    REROLE,
    Costs,
    Route,
)
from wearline.operators.groups import join_groups, materialize_with_stats
from wearline.operators.ranking import with_running_aggregates
from wearline.operators.running import (
    GROUP_SIZE,
    POSITION,
    WindowFrame,
    RunningAggregate,
)
from wearline.session import materialize

TURNS_PER_CHUNK = 64
FAULT_TYPES = ("blank", "duplicate", "truncated")
# Per-chunk metrics. Sum them to get conversation-level totals.
REPAIR_METRICS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_SORT_COLUMNS = ["turn", "role", "text"]
_WHITESPACE = " \t\n\x0b\x0c\r"
_REPAIR_SCHEMA = "struct<cost: long, edits: array<struct<initial: string, place: int, role: string>>>"
_ROUTES_SCHEMA = "array<struct<states: array<int>, cost: long>>"


def repair_conversations(
    turns: DataFrame, costs: Costs = Costs(), part_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Repair each conversation so that it is empty, or an optional system turn followed by user/assistant pairs.

    `turns` has `conv_id, turn, role, text`; other columns and rows with a null `conv_id` are ignored. Turns are
    ordered by turn number (nulls first), then by role and text. Roles are matched on their first letter, and a null
    role or text is treated as empty. Each turn gets the first fault that applies: `blank` (whitespace only),
    `duplicate` (same role and text as an earlier turn, including duplicate rows) or `truncated` (does not end in
    `.`, `!` or `?`). The first two force a Delete. Other turns also allow Keep or Rerole, and Insert adds an empty
    turn. `audit` encodes the minimum-cost edit sequence as one initial per edit, with ties broken lexicographically.

    Returns one row per `conv_id` and zero-based `part`, with `is_last`, `audit`, the repaired `turns`, the edit `log`
    and the REPAIR_METRICS: `gaps` in turn numbers, fault counts, `illegal` role transitions and `cost`. Empty input
    returns no rows. One task holds all texts of a chunk (up to `part_turns`) in memory, regardless of their length.
    """
    if min(costs) < 0 or costs.insert == 0 or not 2 <= part_turns <= 128:
        raise ValueError(
            "Costs must not be negative, inserting cannot be free, and a part has 2 to 128 turns"
        )
    df = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    long_ids = materialize_with_stats(
        df.groupBy("conv_id")
        .count()
        .where(F.col("count") > part_turns)
        .select("conv_id")
    )

    def to_single_chunks(short_df: DataFrame) -> DataFrame:
        return _parts(_add_turn_context(short_df), part_turns).withColumns(
            {"start": F.lit(EMPTY), "goal": F.lit(FINISHED)}
        )

    if not long_ids["n_rows"]:
        return _repair_chunks(to_single_chunks(df), costs)
    short_df, long_df = (
        join_groups(df, long_ids.rows, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    chunks = materialize(_parts(_add_turn_context_skew_safe(long_df), part_turns))
    routes_udf = _make_search_udf(
        lambda *args: turn_search.find_min_cost_routes(*args[:2], costs, *args[2:]),
        _ROUTES_SCHEMA,
    )
    with_routes = chunks.withColumn(
        "routes", routes_udf("roles", "conditions", F.col("part") == 0, "is_last")
    )
    with_boundaries = chunks.join(
        _resolve_boundary_states(with_routes, part_turns), ["conv_id", "part"]
    )
    return _repair_chunks(
        to_single_chunks(short_df).unionByName(with_boundaries), costs
    )


def extract_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Flatten the output of `repair_conversations` to `conv_id, turn, role, text`, renumbering turns from 0.

    `original_turn` is the turn number in the input, or null for an inserted turn.
    """
    exploded = _explode_with_index(repairs, "turns")
    return exploded.selectExpr(
        "conv_id", "number AS turn", "own.role", "own.text", "own.turn AS original_turn"
    )


def build_edit_log(repairs: DataFrame) -> DataFrame:
    """Flatten the output of `repair_conversations` to one row per edit, keyed by `conv_id` and zero-based `step`.

    `edit` is the step's letter in `audit`, and `cost` is the cost of the step, including any truncation penalty.
    `original_turn`, `fault` and `role_before` are null for an Insert, and `role_after` is null for a Delete.
    The log contains no message text, so it can be retained and shared even when the transcripts cannot.
    """
    return _explode_with_index(repairs, "log").selectExpr(
        "conv_id", "number AS step", "own.*"
    )


def _explode_with_index(repairs: DataFrame, column: str) -> DataFrame:
    """Explode the per-chunk array `column` into `own`, with each element's conversation-wide index as `number`."""
    offset_aggs = {
        "n_earlier": RunningAggregate("sum", f"size({column})", WindowFrame.BEFORE)
    }
    with_offsets = with_running_aggregates(
        repairs.select("conv_id", "part", column), ["conv_id"], ["part"], offset_aggs
    )
    exploded = with_offsets.selectExpr(
        "conv_id", "n_earlier", f"posexplode({column}) AS (place, own)"
    )
    return exploded.selectExpr(
        "conv_id", "coalesce(n_earlier, 0) + place AS number", "own"
    )


def _add_turn_context(df: DataFrame) -> DataFrame:
    """Add `position`, `n_turns`, the previous turn and role, and the `first_position` of the same role and text."""
    window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    context_cols = {
        "position": F.row_number().over(window) - 1,
        "n_turns": F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "previous_turn": F.lag("turn").over(window),
        "previous_role": F.lag("role").over(window),
    }
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    return df.withColumns(context_cols).withColumn("first_position", first_position)


def _add_turn_context_skew_safe(df: DataFrame) -> DataFrame:
    """Skew-safe variant of `_add_turn_context` for conversations that may be too large for one task."""
    context_aggs = {
        "position": POSITION,
        "n_turns": GROUP_SIZE,
        "previous_turn": RunningAggregate("nearest", "turn", WindowFrame.BEFORE),
        "previous_role": RunningAggregate("nearest", "role", WindowFrame.BEFORE),
    }
    indexed = materialize(
        with_running_aggregates(
            df, ["conv_id"], _SORT_COLUMNS, context_aggs
        ).withColumn("digest", F.sha2("text", 256))
    )
    dedup_keys = ["conv_id", "role", "digest"]
    first_positions = indexed.groupBy(dedup_keys).agg(
        F.min("position").alias("first_position"), F.count("*").alias("n")
    )
    return join_groups(
        indexed, first_positions.where("n > 1").drop("n"), dedup_keys, "left"
    )


def _parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Group turns with context columns into chunks, with metrics and the search inputs `roles` and `conditions`."""
    trimmed = F.rtrim("text", F.lit(_WHITESPACE))
    role_initial = F.substring("role", 1, 1)
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("first_position") < F.col("position"), "duplicate")
        .when(
            ~F.substring(trimmed.cast("binary"), -1, 1).isin(b".", b"!", b"?"),
            "truncated",
        )
    )
    condition = (
        F.when(F.col("fault").isNull(), turn_search.SOUND)
        .when(F.col("fault") == "truncated", turn_search.TRUNCATED)
        .otherwise(turn_search.USELESS)
    )
    role_code = F.when(role_initial.isin(*"sua"), role_initial).otherwise("?")
    turn_struct = F.struct(
        "position",
        *_SORT_COLUMNS,
        "fault",
        role_code.alias("letter"),
        condition.alias("condition"),
    )
    return (
        df.withColumn("fault", fault)
        .groupBy("conv_id", F.expr(f"position div {part_turns} AS part"))
        .agg(
            F.expr("bool_or(position = n_turns - 1) AS is_last"),
            F.expr("sum(greatest(turn - previous_turn - 1, 0)) AS gaps"),
            *(F.count_if(F.col("fault") == name).alias(name) for name in FAULT_TYPES),
            F.count_if(
                ~F.concat(F.substring("previous_role", 1, 1), role_initial).isin(
                    *VALID_ROLE_PAIRS
                )
            ).alias("illegal"),
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        )
        .selectExpr(
            "*",
            "array_join(turns.letter, '') AS roles",
            "array_join(turns.condition, '') AS conditions",
        )
    )


def _make_search_udf(search_fn: Callable, return_ddl: str) -> Callable[..., Column]:
    """Wrap `search_fn` in an Arrow UDF, memoized per batch because conversations share few distinct patterns."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(cache(search_fn), *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference to its result.
    return F.arrow_udf(run, return_type).asNondeterministic()


def _compose_routes(groups: pa.Array) -> pa.Array:
    def parse_routes(member: dict) -> list[Route]:
        return [
            Route(tuple(route["states"]), route["cost"]) for route in member["routes"]
        ]

    composed = [
        turn_search.chain_routes(map(parse_routes, members))
        for members in groups.to_pylist()
    ]
    return pa.array(composed, groups.type.value_type.field("routes").type)


def _resolve_boundary_states(chunks: DataFrame, fan_in: int) -> DataFrame:
    """Return each chunk's `start` and `goal` states on the best overall route, given its candidate `routes`."""
    members = F.sort_array(F.collect_list(F.struct("part", "routes"))).alias("members")
    groups = chunks.groupBy("conv_id", F.expr(f"part div {fan_in} AS parent")).agg(
        members
    )
    composed = groups.select(
        "conv_id", "parent", F.arrow_udf(_compose_routes, _ROUTES_SCHEMA)("members")
    )
    parents = materialize_with_stats(
        composed.toDF("conv_id", "part", "routes"), last="max(part)"
    )
    routes = parents.rows.selectExpr("conv_id", "part", "inline(routes)")
    if parents["last"]:
        with_boundaries = routes.join(
            _resolve_boundary_states(parents.rows, fan_in), ["conv_id", "part"]
        )
        routes = with_boundaries.where(
            "states[0] = start AND element_at(states, -1) = goal"
        )
    return routes.selectExpr(
        "conv_id", "part", "states", "explode(sequence(0, size(states) - 2)) AS child"
    ).selectExpr(
        "conv_id",
        f"part * {fan_in} + child AS part",
        "states[child] AS start",
        "states[child + 1] AS goal",
    )


def _repair_chunks(chunks: DataFrame, costs: Costs) -> DataFrame:
    """Find and apply the minimum-cost edits that take each chunk from its `start` state to its `goal` state."""

    def apply_edit(edit: Column) -> Column:
        source = F.get("turns", edit["place"])
        role = F.coalesce(edit["role"], source["role"])
        text = F.coalesce(source["text"], F.lit(""))
        return record(turn=source["turn"], role=role, text=text)

    def to_log_entry(edit: Column) -> Column:
        source = F.get("turns", edit["place"])
        edit_type = edit["initial"]
        base_cost = (
            F.when(edit_type == INSERT, costs.insert)
            .when(edit_type == REROLE, costs.rerole)
            .otherwise(0)
        )
        penalty = F.when(source["fault"] == "truncated", costs.truncated).otherwise(0)
        return record(
            edit=edit_type,
            original_turn=source["turn"],
            fault=source["fault"],
            role_before=source["role"],
            role_after=F.when(
                edit_type != DELETE, F.coalesce(edit["role"], source["role"])
            ),
            cost=F.when(edit_type == DELETE, costs.delete)
            .otherwise(base_cost + penalty)
            .cast("long"),
        )

    edits_udf = _make_search_udf(
        lambda *args: turn_search.find_min_cost_edits(*args[:2], costs, *args[2:]),
        _REPAIR_SCHEMA,
    )
    with_edits = chunks.withColumn(
        "repair", edits_udf("roles", "conditions", "start", "goal")
    ).select("*", "repair.*")
    return with_edits.select(
        "conv_id",
        "part",
        "is_last",
        *REPAIR_METRICS,
        F.array_join("edits.initial", "").alias("audit"),
        F.transform("edits", to_log_entry).alias("log"),
        F.transform(
            F.filter("edits", lambda edit: edit["initial"] != DELETE), apply_edit
        ).alias("turns"),
    )
