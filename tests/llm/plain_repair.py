"""Pure-Python reference implementation of conversation repair, using plain strings."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def detect_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for i, (_, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif turns[i] in turns[:i]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def reference_repair(
    turns: list[tuple[str, str]], rerole=1, delete=2, insert=5, truncated=5
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and output lines of the minimum-cost edit script, solved from the last turn back."""
    faults = detect_turn_faults(turns)

    @cache
    def solve_suffix(index: int, role_prefix: str, num_inserted: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(role_prefix)
            else [(float("inf"), "", ())]
        )

        def try_edit(
            edit: str, cost: int, role: str | None = None, text: str = ""
        ) -> None:
            next_prefix = (
                role_prefix if role is None else role_prefix + (role[:1] or "?")
            )
            if VALID_ROLE_PREFIX.fullmatch(next_prefix):
                next_state = (
                    (index, num_inserted + 1) if edit == "I" else (index + 1, 0)
                )
                suffix_cost, audit, lines = solve_suffix(
                    next_state[0], next_prefix.replace("uaua", "ua"), next_state[1]
                )
                candidates.append(
                    (
                        cost + suffix_cost,
                        edit + audit,
                        lines if role is None else (f"{role}:{text}", *lines),
                    )
                )

        for new_role in ("user", "assistant") if num_inserted < 3 else ():
            try_edit("I", insert, new_role)
        if index < len(turns):
            try_edit("D", delete)
            if faults[index] in (None, "truncated"):
                penalty = truncated if faults[index] else 0
                try_edit("K", penalty, *turns[index])
                for new_role in "user", "assistant":
                    try_edit("R", rerole + penalty, new_role, turns[index][1])
        return min(candidates)

    for index in reversed(range(len(turns))):
        solve_suffix(index, "", 0)
        solve_suffix(index, "s", 0)
    return solve_suffix(0, "", 0)


def reference_report(rows: list[tuple], **costs: int) -> dict:
    """Build the expected repair report from ``(conv_id, turn, role, text)`` rows.

    Maps each id to its counts of gaps, faults and illegal role transitions, then its cost, audit string and checksum.
    """
    conversations, report = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turn_numbers = {turn for is_numbered, turn, _, _ in conv_rows if is_numbered}
        turns = [(role, text) for _, _, role, text in sorted(conv_rows)]
        cost, audit, lines = reference_repair(turns, **costs)
        report[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(detect_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
            cost,
            audit,
            sha256("\n".join(lines).encode()).hexdigest(),
        )
    return report
