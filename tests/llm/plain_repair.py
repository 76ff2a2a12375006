"""Reference conversation repair: brute force over all edit scripts, and dynamic programming for longer inputs."""

from __future__ import annotations

import re
from itertools import pairwise, product

WHITESPACE = " \t\n\x0b\x0c\r"
Turn = tuple[int | None, str, str]


def detect_faults(turns: list[Turn]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(next((name for name, applies in checks.items() if applies), None))
        seen.add((role, text))
    return faults


def apply_edits(turns: list[Turn], edit_script: str) -> list[tuple[str, str]]:
    repaired, turn_iter = [], iter(turns)
    for edit in edit_script:
        _, role, text = (None, None, "") if edit == "I" else next(turn_iter)
        expected_role = (
            "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        )
        if edit != "D":
            repaired.append((role if edit == "K" else expected_role, text))
    return repaired


def price(edits: str, fault: str | None) -> float:
    penalty = 0 if "D" in edits else {"truncated": 3, None: 0}.get(fault, float("inf"))
    return sum({"D": 4, "I": 3, "K": 0, "R": 3}[edit] for edit in edits) + penalty


def find_best_edits_brute_force(turns: list[Turn]) -> tuple[int, str]:
    faults = [*detect_faults(turns), None]
    scripts = product(
        *[["D", "K", "R", "ID", "IK", "IR"]] * len(turns), ["", "I", "II"]
    )
    candidates = sorted(
        (sum(map(price, script, faults)), "".join(script)) for script in scripts
    )
    role_sequences = (
        "".join(role[:1] or "?" for role, _ in apply_edits(turns, script))
        for _, script in candidates
    )
    return next(
        candidate
        for candidate, roles in zip(candidates, role_sequences)
        if re.fullmatch("(s?(ua)+)?", roles)
    )


def find_best_edits_dp(turns: list[Turn]) -> tuple[int, str]:
    """Find the minimum-cost edit script by backward DP, using the previous turn's role initial as the state."""

    def get_next_role(state: str) -> str:
        return "a" if state == "u" else "u"

    best = {"^": (0, ""), "s": (6, "II"), "u": (3, "I"), "a": (0, "")}
    for (_, role, _), fault in reversed(list(zip(turns, detect_faults(turns)))):
        options = {state: [] for state in best}
        for state, prefix in product(best, ["", "I"]):
            prev_role = get_next_role(state) if prefix else state
            keep_option = (
                [("K", role[:1])]
                if prev_role + role[:1] in ("^s", "^u", "su", "ua", "au")
                else []
            )
            for edit, target in [
                ("D", prev_role),
                ("R", get_next_role(prev_role)),
                *keep_option,
            ]:
                options[state].append(
                    (
                        price(prefix + edit, fault) + best[target][0],
                        prefix + edit + best[target][1],
                    )
                )
        best = {state: min(candidates) for state, candidates in options.items()}
    return best["^"]


def build_repair_report(
    turns: list[Turn],
) -> tuple[tuple[int, ...], str, list[tuple[str, str]]]:
    """Return the repair metrics, edit script and repaired turns for one conversation."""
    turns = sorted(
        turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
    )
    turn_numbers = {turn_no for turn_no, _, _ in turns if turn_no is not None}
    faults = detect_faults(turns)
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, edit_script = find_best_edits_dp(turns)
    fault_counts = map(faults.count, ["blank", "duplicate", "truncated"])
    return (
        (n_gaps, *fault_counts, n_invalid_transitions, cost),
        edit_script,
        apply_edits(turns, edit_script),
    )
