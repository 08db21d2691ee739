"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from tests.llm.corpus import prose, table
from tests.llm.plain_repair import reference_repair, reference_report
from tillgrid.llm import conversation_repair, trails
from tillgrid.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tillgrid.llm.trails import LinkedString
from tillgrid.llm.turn_edits import DONE, START, EditCosts, find_min_cost_paths

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def report(spark, rows, **options) -> dict:
    result = build_repair_report(
        repair_conversations(table(spark, rows, TURNS_SCHEMA), **options)
    ).collect()
    assert len(result) == len({row.conv_id for row in result})
    return {row.conv_id: tuple(row)[1:] for row in result}


def generate_random_turns(seed: int, conv_id, count: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]

    def generate_text() -> str | None:
        text = f"{rng.randrange(count)}{rng.choice(['.', '!', '? ', '.\n', '', '…'])}"
        return rng.choice([text] * 9 + [None, " \t"])

    turn_numbers = [None, *range(2 * count)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), generate_text())
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "modulus",
    [trails.HASH_MODULUS, 3, 1],
    ids=["full hash", "weak hash", "constant hash"],
)
def test_linked_string_ordering_matches_str_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(trails, "HASH_MODULUS", modulus)
    rng = random.Random(0)
    linked_strings = [LinkedString()]
    for _ in range(600):
        linked_strings.append(
            LinkedString(rng.choice(linked_strings[-4:]), rng.choice("DK"))
        )
    for first, second in product(rng.sample(linked_strings, 70), repeat=2):
        assert (first < second) == (str(first) < str(second))


@pytest.mark.parametrize(
    "costs",
    [{}, {"rerole": 2, "insert": 1, "truncated": 0}, {"rerole": 0, "delete": 9}],
)
def test_finds_min_cost_edit_script_for_all_short_sequences(costs):
    text_templates = {"-": "{}.", "t": "{}", "b": " "}
    turn_types = [*product("sua?", "-t"), ("u", "b")]
    for sequence in (
        sequence
        for length in range(5)
        for sequence in product(turn_types, repeat=length)
    ):
        initials, faults = (
            "".join(turn_type[field] for turn_type in sequence) for field in (0, 1)
        )
        cost, edit_script = find_min_cost_paths(
            initials, faults, START, EditCosts(**costs)
        )[DONE]
        turns = [
            (initial, text_templates[fault].format(i))
            for i, (initial, fault) in enumerate(sequence)
        ]
        assert (cost, str(edit_script)) == reference_repair(turns, **costs)[:2]


def test_repaired_turns_include_edit_codes(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Rain?"),
        (1, 2, "user", "Rain?"),
        (1, 5, "user", "No."),
    ]
    rows.append((1, 6, "user", "Thanks!"))
    repairs_df = repair_conversations(
        table(spark, rows, TURNS_SCHEMA), EditCosts(rerole=3, delete=9)
    )
    assert repairs_df.select(
        "audit", "cost", "gaps", "duplicate", "illegal"
    ).first() == ("KKDIKR", 17, 2, 1, 3)
    assert [
        row[3:]
        for row in explode_repaired_turns(repairs_df).orderBy("position").collect()
    ] == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Rain?", "K"),
        (None, "assistant", "", "I"),
        (5, "user", "No.", "K"),
        (6, "assistant", "Thanks!", "R"),
    ]


def test_edge_case_rows_match_reference(spark):
    rows = [
        row
        for seed in range(200)
        for row in generate_random_turns(seed, seed or None, 1 + seed % 12)
    ]
    rows += [
        *rows[::7],
        (-1, 0, "user", f"{prose(0, 100_000)}."),
        (-1, 1, "assistant", "Too long!"),
    ]
    assert report(spark, rows) == reference_report(rows)
    assert report(spark, []) == {}
    assert (
        report(
            spark, [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "user", "Last.")]
        )[1][0]
        == 2**63 - 1
    )


def test_segmenting_skewed_conversation_preserves_result(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(conversation_repair, "CHAINED_AT_ONCE", 8)
    rows = [
        row
        for seed, count in enumerate([400, 60, 30, 9, 2])
        for row in generate_random_turns(seed, seed or None, count)
    ]
    rows += [(5, 3, "user", "Again?")] * 40 + [
        (6, turn, "user", f"{turn}.") for turn in range(41)
    ]
    rows += [
        (7, 0, "system", f"{prose(0, 900)}."),
        (7, 4, "user", "Well?"),
        (7, 9, "user", "Yes."),
    ]
    segments_df = repair_conversations(
        table(spark, rows, TURNS_SCHEMA), segment_bytes=1000
    )
    assert segments_df.selectExpr("max(size(turns))").first()[0] <= 5
    assert {
        row.conv_id: tuple(row)[1:]
        for row in build_repair_report(segments_df).collect()
    } == reference_report(rows)


def test_unskewed_conversations_are_shuffled_once(spark):
    turns_df = spark.createDataFrame(generate_random_turns(0, 1, 5), TURNS_SCHEMA)
    plan = (
        build_repair_report(repair_conversations(turns_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
