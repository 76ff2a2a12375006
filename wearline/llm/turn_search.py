"""Find the minimum-cost edits that make a sequence of turns well formed, using iterative-deepening A* (Korf, 1985).

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Each turn is represented only by its role code (`s`, `u`, `a`, or `?` for any other role) and its condition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Edit operation codes, in the order the search tries them.
DELETE, INSERT, KEEP, REROLE = "DIKR"
# Turn condition codes. A USELESS turn must be deleted.
SOUND, TRUNCATED, USELESS = ".", "t", "x"
VALID_ROLE_PAIRS = ("su", "ua", "au")

# The state tracks the last role in the conversation repaired so far. The goal FINISHED matches any accepting state.
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)
_STATE_TRANSITIONS = {
    (EMPTY, "s"): AFTER_SYSTEM,
    (EMPTY, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}


class Costs(NamedTuple):
    """The cost of each edit operation, and the penalty for retaining a truncated turn."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3


class Edit(NamedTuple):
    """An edit's operation code (`initial`), turn index (`place`, None for inserts) and assigned `role`, if any."""

    initial: str
    place: int | None
    role: str | None


class Route(NamedTuple):
    """A path through consecutive segments of turns: its start, boundary and end `states`, and its total `cost`."""

    states: tuple[int, ...]
    cost: int


def find_min_cost_edits(
    roles: str,
    conditions: str,
    costs: Costs = Costs(),
    start: int = EMPTY,
    goal: int = FINISHED,
) -> tuple[int, list[Edit]]:
    """Return the minimum cost and the edits that consume all turns while moving from state `start` to `goal`.

    Each iteration runs a depth-first search within a cost bound, then raises the bound to the lowest cost that
    exceeded it. Edits are tried in operation code order, so ties between optimal paths are broken lexicographically.
    Failed states are memoized with a lower bound on their cost and pruned when the remaining budget is below it.
    """
    lower_bounds = _compute_lower_bounds(roles, conditions, costs)
    goal_states = (EMPTY, AFTER_ASSISTANT) if goal == FINISHED else (goal,)
    cached_bounds: dict[tuple[int, int], float] = {}
    path: list[Edit] = []

    def iter_successors(index: int, state: int) -> Iterator[tuple[Edit, int, int, int]]:
        role, next_state = (
            ("assistant", AFTER_ASSISTANT)
            if state == AFTER_USER
            else ("user", AFTER_USER)
        )
        has_turn = index < len(roles)
        if has_turn:
            yield Edit(DELETE, index, None), costs.delete, index + 1, state
        # An insertion at a segment boundary belongs to the later segment.
        if has_turn or goal == FINISHED:
            yield Edit(INSERT, None, role), costs.insert, index, next_state
        if has_turn and conditions[index] != USELESS:
            penalty = costs.truncated * (conditions[index] == TRUNCATED)
            if (state, roles[index]) in _STATE_TRANSITIONS:
                yield Edit(KEEP, index, None), penalty, index + 1, _STATE_TRANSITIONS[
                    state, roles[index]
                ]
            yield Edit(
                REROLE, index, role
            ), costs.rerole + penalty, index + 1, next_state

    def search(index: int, state: int, budget: float) -> float:
        """Complete `path` within `budget` and return the remaining cost, or return a lower bound above the budget."""
        if index == len(roles) and state in goal_states:
            return 0
        min_cost = cached_bounds.get(
            (index, state),
            lower_bounds[index] if _can_transition(state, goal) else math.inf,
        )
        if min_cost > budget:
            return min_cost
        min_cost = math.inf
        for edit, cost, next_index, next_state in iter_successors(index, state):
            path.append(edit)
            min_cost = min(
                min_cost, cost + search(next_index, next_state, budget - cost)
            )
            if min_cost <= budget:
                return min_cost
            path.pop()
        cached_bounds[index, state] = min_cost
        return min_cost

    if not _is_reachable(roles, conditions, start, goal):
        raise ValueError("No edits lead to that goal")
    bound = lower_bounds[0]
    while (cost := search(0, start, bound)) > bound:
        bound = cost
    return int(cost), path


def find_min_cost_routes(
    roles: str, conditions: str, costs: Costs, is_first: bool, is_last: bool
) -> list[Route]:
    """Return one segment's minimum-cost route for each reachable (start, goal) pair, sorted by edit sequence."""
    candidates = []
    for start in [EMPTY] if is_first else range(FINISHED):
        for goal in [FINISHED] if is_last else range(FINISHED):
            if _is_reachable(roles, conditions, start, goal):
                cost, edits = find_min_cost_edits(roles, conditions, costs, start, goal)
                candidates.append(
                    ([edit.initial for edit in edits], Route((start, goal), cost))
                )
    return [route for _, route in sorted(candidates)]


def chain_routes(routes_by_segment: Iterable[Sequence[Route]]) -> list[Route]:
    """Combine the `find_min_cost_routes` results of consecutive segments, recording the state at each boundary."""
    routes = [Route((state,), 0) for state in range(FINISHED)]
    for segment_routes in routes_by_segment:
        candidates = [
            Route((*route.states, step.states[-1]), route.cost + step.cost)
            for route in routes
            for step in segment_routes
            if step.states[0] == route.states[-1]
        ]
        best: dict[tuple[int, int], Route] = {}
        for route in sorted(candidates, key=lambda route: route.cost):
            best.setdefault((route.states[0], route.states[-1]), route)
        routes = [
            route
            for route in candidates
            if best[route.states[0], route.states[-1]] is route
        ]
    return routes


def _can_transition(state: int, goal: int) -> bool:
    """Check whether `state` can lead to `goal`. EMPTY and AFTER_SYSTEM cannot be re-entered."""
    return goal >= min(state, AFTER_USER)


def _is_reachable(roles: str, conditions: str, start: int, goal: int) -> bool:
    usable_roles = {
        role
        for role, condition in zip(roles, conditions, strict=True)
        if condition != USELESS
    }
    if goal in (start, FINISHED):
        return True
    return _can_transition(start, goal) and (
        "s" in usable_roles if goal == AFTER_SYSTEM else bool(usable_roles)
    )


def _compute_lower_bounds(roles: str, conditions: str, costs: Costs) -> list[int]:
    """Compute a cost lower bound for each suffix: per-turn minimum costs plus one edit per disjoint invalid role pair."""
    min_costs = {
        SOUND: 0,
        TRUNCATED: min(costs.truncated, costs.delete),
        USELESS: costs.delete,
    }
    turn_costs = [0] * (len(roles) + 1)
    pair_costs = [0] * (len(roles) + 1)
    next_index = None
    for i in reversed(range(len(roles))):
        turn_costs[i], pair_costs[i] = (
            turn_costs[i + 1] + min_costs[conditions[i]],
            pair_costs[i + 1],
        )
        if conditions[i] == USELESS:
            continue
        if (
            next_index is not None
            and roles[i] + roles[next_index] not in VALID_ROLE_PAIRS
        ):
            delete_cost = costs.delete - max(
                min_costs[conditions[i]], min_costs[conditions[next_index]]
            )
            pair_costs[i] = max(
                pair_costs[i],
                min(delete_cost, costs.insert, costs.rerole)
                + pair_costs[next_index + 1],
            )
        next_index = i
    return [
        turn_cost + pair_cost
        for turn_cost, pair_cost in zip(turn_costs, pair_costs, strict=True)
    ]
