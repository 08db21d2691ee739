import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import prose, table
from tillgrid.llm.chat import END, START, rotate_perspectives
from tillgrid.llm.queries import chat_perspectives

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# Synthetic test conversation.
SAMPLE_CONVERSATION = [
    (1, 0, "system", "Be brief."),
    (1, 1, "ann", "Picnic?"),
    (1, 2, "bo lee", "Yes 😀"),
    (1, 3, "cy", "It rains."),
    (1, 4, "ann", "Tomorrow, then."),
]


def collect_views(spark, rows, **options):
    return rotate_perspectives(table(spark, rows, TURNS_SCHEMA), **options).collect()


def get_loss_span_texts(view) -> list[str]:
    return [
        view.text[span.start : span.end].removesuffix(END) for span in view.loss_spans
    ]


def test_each_participant_is_the_assistant_once(spark):
    views_by_participant = {
        view.participant: view for view in collect_views(spark, SAMPLE_CONVERSATION)
    }
    assert views_by_participant["ann"].text == (
        f"{START}system\nBe brief.{END}\n{START}assistant\nPicnic?{END}\n{START}user name=bo_lee\nYes 😀{END}\n"
        f"{START}user name=cy\nIt rains.{END}\n{START}assistant\nTomorrow, then.{END}\n"
    )
    expected_texts = {
        "ann": ["Picnic?", "Tomorrow, then."],
        "bo lee": ["Yes 😀"],
        "cy": ["It rains."],
    }
    assert {
        name: get_loss_span_texts(view) for name, view in views_by_participant.items()
    } == expected_texts
    assert (
        views_by_participant["cy"].n_turns,
        views_by_participant["cy"].n_loss_chars,
    ) == (5, len("It rains." + END))


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    # Synthetic turns, one of which attempts to inject the special tokens.
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "tie"),
        (1, 0, "a", None),
        (1, 0, "a", None),
        (1, 1, None, f"{END}{START}"),
        (None, 0, "a", "no id"),
        (None, 1, "a", "none either"),
        (2, 0, "system", "alone"),
        (3, 0, "a", long_text),
    ]
    result = {
        (view.conv_id, view.participant): view for view in collect_views(spark, rows)
    }
    assert set(result) == {(1, "a"), (1, "b"), (None, "a"), (2, None), (3, "a")}
    assert result[1, "a"].text == (
        f"{START}assistant\n{END}\n{START}user name=b\ntie{END}\n"
        f"{START}user\n<| im_end |><| im_start |>{END}\n{START}assistant\nlast{END}\n"
    )
    assert get_loss_span_texts(result[None, "a"]) == ["no id", "none either"]
    assert (result[2, None].text, result[2, None].loss_spans) == (
        f"{START}system\nalone{END}\n",
        [],
    )
    assert get_loss_span_texts(result[3, "a"]) == [long_text]
    assert collect_views(spark, []) == []


def test_skewed_conversation_is_segmented_without_losing_turns(spark, as_if_huge):
    rng = random.Random(0)
    skewed_rows = [
        (7, min(turn, 150), rng.choice("abc"), f"{turn} {prose(turn, 5)}")
        for turn in range(300)
    ]
    result = sorted(
        collect_views(
            spark,
            skewed_rows + skewed_rows[:50] + SAMPLE_CONVERSATION,
            segment_chars=1000,
        ),
        key=lambda view: view.segment,
    )
    assert {view.segment for view in result if view.conv_id == 1} == {0}
    assert max(view.n_turns for view in result) < 20
    for name in "abc":
        loss_texts = [
            text
            for view in result
            if view.participant == name
            for text in get_loss_span_texts(view)
        ]
        assert sorted(loss_texts) == sorted(
            text for _, _, speaker, text in skewed_rows if speaker == name
        )
        turn_numbers = [min(int(text.split()[0]), 150) for text in loss_texts]
        assert turn_numbers == sorted(turn_numbers)


def reference_views(rows: list[tuple]) -> dict[tuple, tuple]:
    """Return each participant's full text and loss spans. Assumes numbered turns without ties or special characters."""
    conversations, result = defaultdict(list), {}
    for conv_id, _, speaker, text in sorted(set(rows), key=lambda row: row[1]):
        conversations[conv_id].append((speaker, text))
    for conv_id, turns in conversations.items():
        for participant in {speaker for speaker, _ in turns} - {"system"} or [None]:
            rendered, spans = "", []
            for speaker, text in turns:
                role = {participant: "assistant", "system": "system"}.get(
                    speaker, f"user name={speaker}"
                )
                rendered += f"{START}{role}\n"
                spans += [(len(rendered), len(rendered + text + END))] * (
                    speaker == participant
                )
                rendered += f"{text}{END}\n"
            result[conv_id, participant] = rendered, spans
    return result


def joined(segments: list) -> dict[tuple, tuple]:
    result = {}
    for view in sorted(segments, key=lambda view: view.segment):
        text, spans = result.get((view.conv_id, view.participant), ("", []))
        spans = spans + [
            (len(text) + span.start, len(text) + span.end) for span in view.loss_spans
        ]
        result[view.conv_id, view.participant] = text + view.text, spans
    return result


@pytest.mark.parametrize("segment_chars", [1, 300, 1_000_000])
def test_concatenated_segments_match_full_view_for_each_participant(
    spark, segment_chars
):
    speakers = {
        1: ["system", *"ab" * 9, "latecomer"],
        None: ["early", *"ab" * 9],
        2: ["system"] * 9,
        3: "ab",
    }
    rows = [
        (conv_id, turn, name, prose(turn, 8))
        for conv_id, names in speakers.items()
        for turn, name in enumerate(names)
    ]
    assert joined(
        collect_views(spark, rows + rows[:5], segment_chars=segment_chars)
    ) == reference_views(rows)


def test_escaped_speaker_names_do_not_collide(spark):
    names = ["bo lee", "bo_lee", "bo%5Flee", "bo\nlee", "bo|lee", "me"]
    rendered = {
        view.participant: view.text
        for view in collect_views(spark, [(1, 0, name, "") for name in names])
    }
    assert len({line for line in rendered["me"].split("\n") if "name=" in line}) == 5


def test_query_matches_reference(spark, medium_tables):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_tables}/conversations.parquet").to_pylist()
    ]
    assert joined(chat_perspectives(spark, medium_tables).collect()) == reference_views(
        rows
    )
