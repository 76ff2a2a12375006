"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import groupby

import pytest

from tests.comparison import get_physical_plan
from tests.llm import plain_repair
from tests.llm.corpora import with_conflicting_columns
from wearline.llm import jobs, turn_search
from wearline.llm.conversations import (
    REPAIR_METRICS,
    build_edit_log,
    repair_conversations,
    extract_repaired_turns,
)
from wearline.llm.tables import SCHEMAS
from wearline.session import create_small_df


def generate_noisy_turns(seed: int, n_turns: int) -> list[plain_repair.Turn]:
    rng = random.Random(seed)
    roles = rng.choices(
        ["user", "assistant", "system", "tool", "", "agent"],
        [8, 8, 2, 1, 1, 1],
        k=n_turns,
    )
    templates = rng.choices(
        ["Say {}.", "é{}? \n", "cut {}", " \t"],
        [rng.random() for _ in range(4)],
        k=n_turns,
    )
    turn_numbers = [
        None if rng.random() < 0.05 else rng.randrange(2 * n_turns) for _ in roles
    ]
    return [
        (n, role, fmt.format(rng.randrange(n_turns)))
        for n, role, fmt in zip(turn_numbers, roles, templates)
    ]


def run_edit_search(
    turns: list[plain_repair.Turn], costs: turn_search.Costs = turn_search.Costs()
) -> tuple[int, str]:
    fault_codes = {None: turn_search.SOUND, "truncated": turn_search.TRUNCATED}
    conditions = "".join(
        fault_codes.get(fault, turn_search.USELESS)
        for fault in plain_repair.detect_faults(turns)
    )
    cost, edits = turn_search.find_min_cost_edits(
        "".join(role[:1] or "?" for _, role, _ in turns), conditions, costs
    )
    return cost, "".join(edit.initial for edit in edits)


def table(spark, conversations: dict[int | None, list[plain_repair.Turn]]):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return create_small_df(spark, rows, SCHEMAS["conversations"]).repartition(3)


def reports(repairs_df) -> dict[int, tuple]:
    def merge_parts(parts: list) -> tuple:
        metrics = tuple(sum(part[name] for part in parts) for name in REPAIR_METRICS)
        return (
            metrics,
            "".join(part.audit for part in parts),
            [turn[1:] for part in parts for turn in part.turns],
        )

    rows = sorted(repairs_df.collect(), key=lambda row: (row.conv_id, row.part))
    return {
        conv_id: merge_parts(list(parts))
        for conv_id, parts in groupby(rows, lambda row: row.conv_id)
    }


def test_search_returns_lexicographically_first_min_cost_script():
    for seed in range(300):
        short = generate_noisy_turns(seed, seed % 5)
        long = generate_noisy_turns(seed, seed % 129)
        assert (
            run_edit_search(short)
            == plain_repair.find_best_edits_brute_force(short)
            == plain_repair.find_best_edits_dp(short)
        )
        assert run_edit_search(long) == plain_repair.find_best_edits_dp(long)


def test_costs_determine_selected_edits():
    turns = [(0, "user", "One."), (1, "user", "Two."), (2, "assistant", "Three.")]
    assert run_edit_search(turns) == (3, "KIKK")
    assert run_edit_search(turns, turn_search.Costs(delete=3)) == (3, "DKK")
    assert run_edit_search(turns[:2]) == (3, "KR")


@pytest.mark.parametrize(
    ("setting", "part_turns"), [("spark", 64), ("spark", 3), ("crowded", 16)]
)
def test_repair_matches_reference_for_any_conversation_length(
    request, setting, part_turns
):
    conversations = {n: generate_noisy_turns(n, 1 + n % 14) for n in range(150)}
    conversations[-1] = generate_noisy_turns(-1, 230) + [(7, "user", "Again.")] * (
        0 if part_turns == 3 else 300
    )
    conversations[-2] = [
        (n, "system", f"Rule {n}." * (n in (20, 70))) for n in range(90)
    ] + [(99, "user", "Go.")]
    repairs_df = repair_conversations(
        table(request.getfixturevalue(setting), conversations), part_turns=part_turns
    )
    assert reports(repairs_df) == {
        conv_id: plain_repair.build_repair_report(turns)
        for conv_id, turns in conversations.items()
    }


def reference_edit_log(turns: list[plain_repair.Turn]) -> Iterator[tuple]:
    _, edit_script, repaired = plain_repair.build_repair_report(turns)
    turns = sorted(
        turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
    )
    input_iter = zip(turns, plain_repair.detect_faults(turns))
    repaired_iter = iter(repaired)
    for step, edit in enumerate(edit_script):
        (turn_no, role, _), fault = (
            ((None,) * 3, None) if edit == "I" else next(input_iter)
        )
        yield step, edit, turn_no, fault, role, (
            None if edit == "D" else next(repaired_iter)[0]
        ), plain_repair.price(edit, fault)


def test_edit_log_records_turn_and_cost_of_each_edit_across_parts(spark):
    conversations = {n: generate_noisy_turns(n, 1 + n % 20) for n in range(60)}
    log_df = build_edit_log(
        repair_conversations(
            with_conflicting_columns(table(spark, conversations), "log", "fault"),
            part_turns=8,
        )
    )
    expected = [
        (conv_id, *step)
        for conv_id, turns in conversations.items()
        for step in reference_edit_log(turns)
    ]
    assert {step[2] for step in expected} == set("DIKR")
    assert list(map(tuple, log_df.orderBy("conv_id", "step").collect())) == expected
    assert build_edit_log(repair_conversations(table(spark, {}))).collect() == []


def test_short_conversations_use_one_shuffle_and_one_udf_pass(spark):
    plan = get_physical_plan(
        repair_conversations(table(spark, {1: generate_noisy_turns(0, 5)}))
    )
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and plan.count("ArrowEvalPython") == 1
    )


def test_handles_nulls_long_texts_and_empty_input(spark):
    long_text = "word " * 400_000 + "end."
    conversations = {
        1: [(None, None, None)] * 2,
        2: [(5, "assistant", long_text), (None, None, "Hi!")],
    }
    conversations |= {3: [(0, "assistant", "Hello.")], None: [(0, "user", "?")]}
    turns_df = with_conflicting_columns(
        table(spark, conversations),
        "position",
        "part",
        "turns",
        "cost",
        "count",
        "fault",
    )
    assert sorted(
        map(tuple, extract_repaired_turns(repair_conversations(turns_df)).collect())
    ) == [
        (2, 0, "user", "Hi!", None),
        (2, 1, "assistant", long_text, 5),
        (3, 0, "user", "", None),
        (3, 1, "assistant", "Hello.", 0),
    ]
    assert reports(repair_conversations(turns_df))[1] == ((0, 2, 0, 0, 1, 8), "DD", [])
    assert (
        extract_repaired_turns(repair_conversations(turns_df.limit(0))).collect() == []
    )


def test_job_outputs_well_formed_conversations(spark, tiny_dir):
    turns_pdf = (
        jobs.repaired_conversations(spark, tiny_dir)
        .toPandas()
        .sort_values(["conv_id", "turn"])
    )
    assert (
        len(turns_pdf)
        and (turns_pdf.turn == turns_pdf.groupby("conv_id").cumcount()).all()
    )
    assert (
        turns_pdf.role.str[0]
        .groupby(turns_pdf.conv_id)
        .sum()
        .str.fullmatch("s?(ua)+")
        .all()
    )
    edits_pdf = (
        jobs.conversation_edits(spark, tiny_dir)
        .toPandas()
        .sort_values(["conv_id", "step"])
    )
    assert edits_pdf.role_after.dropna().tolist() == turns_pdf.role.tolist()
