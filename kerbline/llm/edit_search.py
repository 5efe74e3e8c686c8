"""Depth-first branch and bound search for the cheapest edits that make a conversation's roles alternate.

A valid conversation is either empty, or an optional system turn followed by pairs of user and
assistant turns. A four-state automaton tracks progress through it. A *step* lists the *moves*
(transitions) available from each state, and a move's *audit* string encodes its edits by initial:
Delete, Insert, Keep and Rerole. Each row is a step, as is the end of the conversation, and
`compose_steps` combines a sequence of steps into one.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from math import inf

EMPTY, PRIMED, ASKED, ANSWERED = STATES = range(4)
FINISHED = len(STATES)
# (audit, cost, target state)
Move = tuple[str, int, int]
Step = Sequence[Sequence[Move]]

_NO_REPAIR = (inf, "")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, and retaining a truncated row adds `truncated`."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )


def _next_state(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED


def _insertion_moves(state: int, costs: EditCosts) -> list[Move]:
    """Return the moves that insert 0, 1 or 2 turns; inserting 3 reaches the same state as 1."""
    next_state = _next_state(state)
    states = (state, next_state, _next_state(next_state))
    return [("I" * n, n * costs.insert, target) for n, target in enumerate(states)]


def _best_move_per_state(moves: list[Move]) -> list[Move]:
    """Return the cheapest move to each target state, sorted by audit."""
    worst_first = sorted(moves, key=lambda move: (move[1], move[0]), reverse=True)
    return sorted({move[2]: move for move in worst_first}.values())


def build_row_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build the step for a row from its role initial and fault, including insertions before the row."""
    truncation_cost = costs.truncated if fault == "truncated" else 0

    def row_moves(state: int) -> list[Move]:
        moves = [("D", costs.delete, state)]
        if fault in (None, "truncated"):
            moves.append(("R", costs.rerole + truncation_cost, _next_state(state)))
            if initial == ("a" if state == ASKED else "u"):
                moves.append(("K", truncation_cost, _next_state(state)))
            if initial == "s" and state == EMPTY:
                moves.append(("K", truncation_cost, PRIMED))
        return moves

    def moves_from(state: int) -> list[Move]:
        return [
            (insertions + edit, insertion_cost + cost, target)
            for insertions, insertion_cost, intermediate in _insertion_moves(
                state, costs
            )
            for edit, cost, target in row_moves(intermediate)
        ]

    return [_best_move_per_state(moves_from(state)) for state in STATES]


def build_closing_step(costs: EditCosts) -> Step:
    """Build the step that inserts any turns needed to complete a conversation after its last row."""
    closing_moves = (
        [
            (audit, cost, FINISHED)
            for audit, cost, target in moves
            if target in (EMPTY, ANSWERED)
        ]
        for moves in (_insertion_moves(state, costs) for state in STATES)
    )
    return list(map(_best_move_per_state, closing_moves))


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose a sequence of steps into one step with the best path between each pair of states.

    Every audit of a sequence ends with the edit of its last row, so none is a prefix of another, and
    a conversation's lexicographically smallest audit concatenates the smallest audits of its sequences.
    """
    paths_by_start = (
        [(find_min_cost_path(steps, start, goal), goal) for goal in STATES]
        for start in STATES
    )
    return [
        sorted((audit, cost, target) for (cost, audit), target in paths if cost < inf)
        for paths in paths_by_start
    ]


def find_min_cost_path(
    steps: Sequence[Step], start: int = EMPTY, goal: int = FINISHED
) -> tuple[int, str]:
    """Return the minimum (cost, audit) path through all steps; the cost is infinite if none exists.

    A prefix is pruned if its cost plus the lower bound for the remaining steps can't beat the
    incumbent, or if a better prefix has reached the same node. Moves are tried in audit order, so
    a node is re-expanded only for a lower cost.
    """
    # EMPTY and PRIMED can't be re-entered once left.
    max_state = goal if goal < ASKED else FINISHED
    bounds = _suffix_lower_bounds(steps)
    incumbent = _find_greedy_path(steps, start, goal, max_state)
    best_prefixes = [{} for _ in bounds]
    stack = [(0, start, 0, "")]
    while stack:
        depth, state, cost, audit = stack.pop()
        if state > max_state or (cost + bounds[depth], audit) >= incumbent:
            continue
        if (cost, audit) >= best_prefixes[depth].get(state, _NO_REPAIR):
            continue
        best_prefixes[depth][state] = cost, audit
        if depth < len(steps):
            moves = reversed(steps[depth][state])
            stack += [
                (depth + 1, target, cost + move_cost, audit + edits)
                for edits, move_cost, target in moves
            ]
        elif state == goal:
            incumbent = cost, audit
    return incumbent


def _find_greedy_path(
    steps: Sequence[Step], state: int, goal: int, max_state: int
) -> tuple[int, str]:
    """Find an initial incumbent by taking the cheapest allowed move at each step."""
    cost, audit = 0, ""
    for step_no, step in enumerate(steps, 1):
        allowed_states = (
            range(goal, goal + 1) if step_no == len(steps) else range(max_state + 1)
        )
        if not (moves := [move for move in step[state] if move[2] in allowed_states]):
            return _NO_REPAIR
        edits, move_cost, state = min(moves, key=lambda move: move[1])
        cost, audit = cost + move_cost, audit + edits
    return cost, audit


def _suffix_lower_bounds(steps: Sequence[Step]) -> list[int]:
    """Return a lower bound on the cost of each suffix of `steps`, valid from any state.

    The bound sums the minimum costs of single steps and adjacent pairs, so it accounts for forced
    deletions and for consecutive rows with the same role.
    """
    bounds = [0] * (len(steps) + 1)
    for i in reversed(range(len(steps))):
        moves = [move for state_moves in steps[i] for move in state_moves]
        bounds[i] = min(cost for _, cost, _ in moves) + bounds[i + 1]
        if i + 1 < len(steps):
            pair_cost = min(
                cost + next_cost
                for _, cost, target in moves
                for _, next_cost, _ in steps[i + 1][target]
            )
            bounds[i] = max(bounds[i], pair_cost + bounds[i + 2])
    return bounds
