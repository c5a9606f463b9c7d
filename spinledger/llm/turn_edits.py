"""Find the minimum-cost edits that make a conversation's roles alternate, by dynamic programming.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
After each row, the *frontier* lists the states of that state machine that can still be optimal,
each with its cost relative to the minimum, in lexicographic order of the edits that reach them.
Edit sequences covering the same rows are never prefixes of each other, so this order is stable and
breaks ties without storing the edits. There are few distinct frontiers, so each step is memoised.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
# Sentinel entry state for every row except the first of a part.
CONTINUES = -1

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Maps (current state, first letter of the turn's role) to the next state.
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# A third consecutive insertion would only reach the same state as the first.
_MAX_INSERTS = 2

Frontier = tuple[tuple[int, int], ...]
# A part's entry state, exit state, cost, and the rank of its edits among those from that entry.
PartAlignment = tuple[int, int, int, int]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit (keeping is free), and the penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost at least 1, and truncation at least 0")


class Move(NamedTuple):
    """A transition between states, with one-letter codes for its edits and the resulting roles."""

    source: int
    target: int
    cost: int
    edits: str
    roles: str = ""

    def then(self, other: "Move") -> "Move":
        """Return the composition of this move followed by ``other``."""
        edits = self.edits + other.edits
        roles = self.roles + other.roles
        return Move(self.source, other.target, self.cost + other.cost, edits, roles)


class Aligner:
    """Aligns conversation parts row by row, keeping state so that a part can span several calls."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._step = cache(self._work_out_step)
        self._frontier: Frontier = ()
        self._backpointers: list[tuple[dict[int, Move], bool]] = []

    def forward(self, rows: Iterable[tuple[int, int, str, str | None]]) -> np.ndarray:
        """Run the forward pass and return a two-byte backpointer code for each row.

        Rows are ``(entry_state, goal_state, role_code, fault)``. A part starts at a row whose
        ``entry_state`` is not ``CONTINUES``, and must end in its ``goal_state``.
        """
        codes, frontier = [], self._frontier
        for entry_state, goal_state, role_code, fault in rows:
            frontier, _, code = self._step(
                frontier, entry_state, goal_state, role_code, fault
            )
            codes.append(code)
        self._frontier = frontier
        return np.array(codes, np.uint16)

    def trace(self, codes: np.ndarray, state: int) -> tuple[list[Move], int]:
        """Backtrack from the final ``state`` and return each row's move and the initial state.

        The state between two parts is ``END``.
        """
        path = []
        for code in codes[::-1].tolist():
            moves, is_part_start = self._backpointers[code]
            path.append(moves[state])
            state = END if is_part_start else path[-1].source
        return path[::-1], state

    def crossings(
        self, rows: Sequence[tuple[str, str | None]]
    ) -> Iterator[PartAlignment]:
        """Yield the best alignments of a part's ``(role_code, fault)`` rows per entry state."""
        for entry_state in range(END):
            frontier, base_cost = ((entry_state, 0),), 0
            for role_code, fault in rows:
                frontier, min_cost, _ = self._step(
                    frontier, CONTINUES, END, role_code, fault
                )
                base_cost += min_cost
            for rank, (state, relative_cost) in enumerate(frontier):
                yield entry_state, state, base_cost + relative_cost, rank

    def route(self, parts: Iterable[Sequence[PartAlignment]]) -> list[int]:
        """Return the states at part boundaries on the best path, given each part's alignments."""
        frontier, backpointers = ((START, 0),), []
        part_moves = (
            [Move(*fields, edits=str(rank)) for *fields, rank in part] for part in parts
        )
        for candidates in chain(part_moves, [self._endings()]):
            frontier, _, moves = self._extend(frontier, candidates)
            backpointers.append(moves)
        states = [END]
        for moves in reversed(backpointers):
            states.append(moves[states[-1]].source)
        # The last part handles any trailing insertions itself.
        return [*states[:1:-1], END]

    def _work_out_step(
        self,
        frontier: Frontier,
        entry_state: int,
        goal_state: int,
        role_code: str,
        fault: str | None,
    ) -> tuple[Frontier, int, int]:
        current = frontier if entry_state == CONTINUES else ((entry_state, 0),)
        next_frontier, min_cost, moves = self._extend(
            current, list(self._moves(role_code, fault))
        )
        if goal_state == END:
            final_move = self._extend(next_frontier, self._endings())[2][END]
            moves[END] = moves[final_move.source].then(final_move)
        elif goal_state in moves:
            moves[END] = moves[goal_state]
        backpointers = moves, entry_state != CONTINUES
        if backpointers not in self._backpointers:
            self._backpointers.append(backpointers)
        return next_frontier, min_cost, self._backpointers.index(backpointers)

    def _extend(
        self, frontier: Frontier, moves: Sequence[Move]
    ) -> tuple[Frontier, int, dict[int, Move]]:
        """Return the next frontier, its minimum added cost, and the best move into each state."""
        candidates = sorted(
            (relative_cost + move.cost, rank, move.edits, move)
            for rank, (state, relative_cost) in enumerate(frontier)
            for move in moves
            if move.source == state
        )
        min_cost, best_by_state = candidates[0][0], {}
        # The cheapest state can match any other for this extra cost, so prune anything beyond it.
        prune_margin = self._costs.delete + _MAX_INSERTS * self._costs.insert
        for cost, rank, edits, move in candidates:
            if cost <= min_cost + prune_margin:
                best_by_state.setdefault(
                    move.target, (rank, edits, cost - min_cost, move)
                )
        ranked = sorted(best_by_state.values())
        next_frontier = tuple(
            (move.target, relative_cost) for *_, relative_cost, move in ranked
        )
        return next_frontier, min_cost, {move.target: move for *_, move in ranked}

    def _moves(self, role_code: str, fault: str | None) -> Iterator[Move]:
        """Yield every candidate move for one row, including any turns inserted before it."""
        penalty = self._costs.truncated * (fault == TRUNCATED)
        for prefix in self._insertions():
            state = prefix.target
            role = _expected_role(prefix.target)
            yield prefix.then(Move(state, state, self._costs.delete, "D", "-"))
            if fault in (BLANK, DUPLICATE):
                continue
            rerole = Move(
                state,
                _TRANSITIONS[state, role],
                self._costs.rerole + penalty,
                "R",
                role,
            )
            yield prefix.then(rerole)
            if (state, role_code) in _TRANSITIONS:
                yield prefix.then(
                    Move(state, _TRANSITIONS[state, role_code], penalty, "K", role_code)
                )

    def _endings(self) -> list[Move]:
        accepting = (START, AFTER_ASSISTANT)
        return [
            move._replace(target=END)
            for move in self._insertions()
            if move.target in accepting
        ]

    def _insertions(self) -> Iterator[Move]:
        for source in range(END):
            move = Move(source, source, 0, "")
            for _ in range(_MAX_INSERTS + 1):
                yield move
                state = move.target
                role = _expected_role(move.target)
                move = move.then(
                    Move(
                        state, _TRANSITIONS[state, role], self._costs.insert, "I", role
                    )
                )


def _expected_role(state: int) -> str:
    return "a" if state == AFTER_USER else "u"
