"""Find the minimum-cost edits that make a conversation valid.

A valid conversation is either empty or an optional system turn followed by complete user/assistant exchanges.

Dynamic programming tracks the cheapest edit script for each dialogue state, breaking ties in ASCII order. Scripts
are ``LinkedString``s of the edit codes below, so neither appending nor tie-breaking takes linear time.

Two equal-cost scripts for the same turns always differ before either ends, so later edits cannot change their order.
Segments of a conversation can therefore be solved independently and combined using only their ``SegmentTransition``s.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from tillgrid.llm.trails import LinkedString

DELETE, INSERT, KEEP, REROLE = "DIKR"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# Dialogue states: no turns yet, after a system turn, after a user turn, after an assistant turn, and finished.
START, BRIEFED, ASKED, ANSWERED, DONE = range(5)
# For each state, maps the initial of each allowed role to the next state.
_STATE_TRANSITIONS = {
    START: {"s": BRIEFED, "u": ASKED},
    BRIEFED: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit. Keeping a turn is free, but retaining a truncated turn adds the ``truncated`` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Path(NamedTuple):
    cost: int
    trail: LinkedString


class SegmentTransition(NamedTuple):
    """The minimum-cost path through a segment from state ``entry`` to state ``exit``.

    ``rank`` is the lexicographic rank of its edit script among transitions with the same ``entry``.
    """

    entry: int
    exit: int
    cost: int
    rank: int


def find_min_cost_paths(
    role_initials: str, faults: str, entry_state: int, costs: EditCosts
) -> dict[int, Path]:
    """Return the minimum-cost path to each reachable end state for turns with these ``role_initials`` and ``faults``."""
    paths = {entry_state: Path(0, LinkedString())}
    for role_initial, fault in zip(role_initials, faults, strict=True):
        prev_paths = _with_insertions(paths, costs)
        paths = {}
        penalty = costs.truncated if fault == TRUNCATED else 0
        for state, path in prev_paths.items():
            _relax_path(paths, state, path, DELETE, costs.delete)
            if fault not in (BLANK, DUPLICATE):
                _relax_path(
                    paths,
                    _next_role_and_state(state)[1],
                    path,
                    REROLE,
                    costs.rerole + penalty,
                )
                if role_initial in _STATE_TRANSITIONS[state]:
                    _relax_path(
                        paths,
                        _STATE_TRANSITIONS[state][role_initial],
                        path,
                        KEEP,
                        penalty,
                    )
    final_paths = _with_insertions(paths, costs)
    return paths | {
        DONE: min(
            final_paths[state] for state in (START, ANSWERED) if state in final_paths
        )
    }


def replay_edits(
    edit_script: str, role_initials: str, state: int
) -> Iterator[tuple[str, int | None, str | None]]:
    """Apply ``edit_script``, yielding each output turn's edit, original position (if any) and new role (if any)."""
    positions = iter(range(len(role_initials)))
    for edit in edit_script:
        position = None if edit == INSERT else next(positions)
        if edit == KEEP:
            state = _STATE_TRANSITIONS[state][role_initials[position]]
            yield edit, position, None
        elif edit != DELETE:
            role, state = _next_role_and_state(state)
            yield edit, position, role


def compute_segment_transitions(
    role_initials: str, faults: str, costs: EditCosts
) -> list[SegmentTransition]:
    """Summarize a segment of turns as its best transitions, which suffice to combine it with other segments."""
    return _paths_to_transitions(
        {
            entry_state: find_min_cost_paths(role_initials, faults, entry_state, costs)
            for entry_state in _STATE_TRANSITIONS
        }
    )


def compose_transitions(
    segments: Sequence[Sequence[SegmentTransition]],
) -> list[SegmentTransition]:
    """Compose the transitions of consecutive segments into those of the combined segment."""
    return _paths_to_transitions(
        {
            entry_state: _find_paths_across_segments(segments, entry_state)
            for entry_state in _STATE_TRANSITIONS
        }
    )


def select_best_transitions(
    segments: Sequence[Sequence[SegmentTransition]], entry_state: int, final_state: int
) -> Iterator[SegmentTransition]:
    """Yield each segment's transition on the minimum-cost path from ``entry_state`` to ``final_state``."""
    for transitions, rank in zip(
        segments,
        str(_find_paths_across_segments(segments, entry_state)[final_state].trail),
        strict=True,
    ):
        transition = next(
            transition
            for transition in transitions
            if (transition.entry, transition.rank) == (entry_state, int(rank))
        )
        entry_state = transition.exit
        yield transition


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the role required for an inserted or reassigned turn, and the resulting state."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _relax_path(
    paths: dict[int, Path], state: int, prev_path: Path, symbol: str, cost: int
) -> None:
    best = paths.get(state)
    cost = prev_path.cost + cost
    if best is None or cost <= best.cost:
        candidate = Path(cost, LinkedString(prev_path.trail, symbol))
        paths[state] = candidate if best is None else min(best, candidate)


def _with_insertions(paths: dict[int, Path], costs: EditCosts) -> dict[int, Path]:
    paths = dict(paths)
    for state in START, BRIEFED, ANSWERED, ASKED:
        if state in paths:
            _relax_path(
                paths,
                _next_role_and_state(state)[1],
                paths[state],
                INSERT,
                costs.insert,
            )
    return paths


def _find_paths_across_segments(
    segments: Sequence[Sequence[SegmentTransition]], entry_state: int
) -> dict[int, Path]:
    paths = {entry_state: Path(0, LinkedString())}
    for transitions in segments:
        prev_paths, paths = paths, {}
        for transition in transitions:
            if transition.entry in prev_paths:
                _relax_path(
                    paths,
                    transition.exit,
                    prev_paths[transition.entry],
                    str(transition.rank),
                    transition.cost,
                )
    return paths


def _paths_to_transitions(
    paths_by_entry: dict[int, dict[int, Path]],
) -> list[SegmentTransition]:
    return [
        SegmentTransition(entry_state, exit_state, path.cost, rank)
        for entry_state, paths in paths_by_entry.items()
        for rank, (exit_state, path) in enumerate(
            sorted(paths.items(), key=lambda item: item[1].trail)
        )
    ]
