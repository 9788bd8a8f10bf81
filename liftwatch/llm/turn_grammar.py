"""The grammar of a valid conversation, and the dynamic programming step for finding its minimum-cost repair.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn pairs.
Roles are identified by their initial.
"""

from __future__ import annotations

from collections.abc import Iterator

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
# Allowed pairs of consecutive role initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the next expected role, the resulting state, and the number of turns needed for a valid ending.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_MISSING_TURNS = (0, 2, 1, 0)

_EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
_TRUNCATION_COST = 1
TERMINAL_COSTS = tuple(_EDIT_COSTS[INSERT] * n_turns for n_turns in _MISSING_TURNS)

# Candidate moves for one turn, in ASCII order. Two insertions before a turn are never optimal. Inserting before
# a deletion is omitted because inserting after it costs the same and sorts first.
_MOVES = (DELETE, INSERT + KEEP, INSERT + REROLE, KEEP, REROLE)
_MOVE_BITS = 3


def step_back(
    costs: tuple[int, ...], initial: str, fault: str | None
) -> tuple[tuple[int, ...], int]:
    """Extend each state's minimum suffix repair cost backward by one turn, and return the new costs and pointers.

    The pointers pack the best move for every state into 12 bits. Ties go to the first move, so following
    them yields the lexicographically smallest edit sequence. Costs are normalized by subtracting the
    minimum, which keeps the number of distinct cost vectors small.
    """
    best = [min(_candidate_moves(state, costs, initial, fault)) for state in STATES]
    min_cost = min(best)[0]
    pointers = sum(move << _MOVE_BITS * state for state, (_, move) in enumerate(best))
    return tuple(cost - min_cost for cost, _ in best), pointers


def decode_edits(pointers: int, state: int) -> str:
    return _MOVES[(pointers >> _MOVE_BITS * state) % (1 << _MOVE_BITS)]


def closing_edits(state: int) -> str:
    return INSERT * _MISSING_TURNS[state]


def next_state(state: int, edit: str, initial: str) -> int | None:
    """Return the state after an edit, or None if a turn with this role can't be kept in the current state."""
    if edit == DELETE:
        return state
    if edit != KEEP or initial == EXPECTED_ROLE[state][0]:
        return _NEXT_STATE[state]
    return AFTER_SYSTEM if (state, initial) == (START, "s") else None


def edit_cost(edit: str, fault: str | None) -> int:
    return _EDIT_COSTS[edit] + _TRUNCATION_COST * (
        fault == TRUNCATED and edit in (KEEP, REROLE)
    )


def _candidate_moves(
    state: int, costs: tuple[int, ...], initial: str, fault: str | None
) -> Iterator[tuple[int, int]]:
    for move, edits in enumerate((DELETE,) if fault in (BLANK, DUPLICATE) else _MOVES):
        end_state = state
        for edit in edits:
            end_state = next_state(end_state, edit, initial)
        if end_state is not None:
            yield sum(edit_cost(edit, fault) for edit in edits) + costs[end_state], move
