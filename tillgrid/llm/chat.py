"""Turning dialogues into training examples, once from the point of view of each participant.

The participant's own turns become the assistant's and carry the loss; everyone else is a named user::

    <|im_start|>user name=ann
    Is it raining?<|im_end|>
    <|im_start|>assistant
    Not yet.<|im_end|>

Only built-in functions are used, and the texts of ordinary conversations are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.functions.columns import named
from tillgrid.llm.frames import prepare_for_skew_join, store, sanitize_text
from tillgrid.operators.ranking import add_running_count

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT_HEADER = f"{START}assistant\n"
# What a turn's markers count for when a conversation is cut into segments.
TURN_OVERHEAD = 32

_TURN_ORDER_COLUMNS = ["unnumbered", "turn", "speaker", "digest"]
_SEGMENT_KEYS = ["conv_id", "segment"]


def rotate_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    system_speaker: str = "system",
    segment_chars: int = 1_000_000,
) -> DataFrame:
    """One row per ``conv_id``, ``segment`` and ``participant``, with the rendered ``text`` and its loss mask.

    ``loss_spans`` are the half-open character spans of the participant's turns with their end markers;
    ``n_turns`` and ``n_loss_chars`` count the turns shown and the characters trained on. A conversation goes on
    in a new segment after every ``segment_chars`` characters, without cutting a turn, so no task holds an endless
    one. Every segment is rendered for every participant, so that a participant's segments join up to the whole.
    In a user's name, a space becomes ``_``, and any of ``%_<|>`` or other white space is percent-encoded.

    The ``system_speaker`` is no participant, and neither is a null speaker, who is shown as an unnamed user. A
    conversation without participants is rendered once, for a null one. A null text is empty, and markers inside a
    text are spaced out. Turns without a number come last; ties go by speaker and then by a digest of the text.
    Repeated rows count once, and null ids form one conversation. Other columns are ignored, and an empty table
    gives an empty one.
    """
    rows = turns.select(
        named(conversation_column).alias("conv_id"),
        named(turn_column).isNull().alias("unnumbered"),
        named(turn_column).alias("turn"),
        named(speaker_column).cast("string").alias("speaker"),
        F.md5(sanitize_text(text_column)).alias("digest"),
        sanitize_text(text_column).alias("text"),
    )
    views = _build_participant_views(rows, system_speaker, segment_chars)

    def is_own(turn: Column) -> Column:
        return turn["speaker"] == F.col("participant")

    def rendered(turn: Column) -> Column:
        return F.concat(
            F.when(is_own(turn), ASSISTANT_HEADER).otherwise(turn["header"]),
            turn["body"],
            F.lit("\n"),
        )

    def loss_span(turn: Column, own_turns_before: Column) -> Column:
        # Offsets assume user headers throughout, and each earlier own turn has the assistant's instead.
        start = (
            turn["offset"]
            - own_turns_before * (F.length(turn["header"]) - len(ASSISTANT_HEADER))
            + len(ASSISTANT_HEADER)
        )
        return F.struct(
            start.alias("start"), (start + F.length(turn["body"])).alias("end")
        )

    masked = views.select(
        *_SEGMENT_KEYS,
        "participant",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", rendered), "").alias("text"),
        F.transform(F.filter("turns", is_own), loss_span).alias("loss_spans"),
    )
    trained = F.aggregate(
        "loss_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return masked.withColumn("n_loss_chars", trained)


def _build_participant_views(
    rows: DataFrame, system_speaker: str, segment_chars: int
) -> DataFrame:
    """Each segment's ``turns`` once per ``participant``. Only long conversations go through the distributed ranking."""
    weight = F.length("text").cast("long") + TURN_OVERHEAD
    sizes = rows.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(weight).alias("weight")
    )
    long_ids = store(sizes.filter(F.col("weight") > segment_chars).select("long_id"))
    same_id = F.col("conv_id").eqNullSafe(F.col("long_id"))
    # This is 0 for every short conversation. A literal would be folded into the keys and cost two more shuffles.
    short = rows.join(long_ids, same_id, "left_anti").withColumn(
        "segment", F.floor((weight - 1) / segment_chars)
    )
    everyone = F.explode_outer("participants").alias("participant")
    views = _build_dialogues(short, system_speaker).select(
        *_SEGMENT_KEYS, "turns", everyone
    )
    if long_ids.isEmpty():
        return views

    long = (
        rows.join(long_ids, same_id, "left_semi")
        .distinct()
        .withColumn("weight", weight)
    )
    segment = F.floor(F.col("preceding") / segment_chars).alias("segment")
    placed = store(
        add_running_count(long, _TURN_ORDER_COLUMNS, ["conv_id"], "weight").select(
            *rows.columns, segment
        )
    )
    speakers = (
        placed.filter(F.col("speaker") != system_speaker)
        .select("conv_id", "speaker")
        .distinct()
    )
    # Participants meet the numbers of the segments first, so that texts are joined by segment and not by conversation.
    key = F.struct(*_SEGMENT_KEYS).alias("key")
    cast = prepare_for_skew_join(placed.select(_SEGMENT_KEYS).distinct()).join(
        speakers.toDF("long_id", "participant"), same_id, "left"
    )
    dialogues = (
        _build_dialogues(placed, system_speaker)
        .select(key, "turns")
        .join(cast.select(key, "participant"), "key")
    )
    return views.union(dialogues.select("key.*", "turns", "participant"))


def _sanitize_speaker_name(speaker: Column) -> Column:
    """The speaker as one word that is no marker. Different speakers keep different names."""
    for character in "%_<|>\t\n\v\f\r":
        speaker = F.replace(speaker, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.replace(speaker, F.lit(" "), F.lit("_"))


def _build_dialogues(rows: DataFrame, system_speaker: str) -> DataFrame:
    """Each segment's participants and ordered turns, laid out as if nobody were the assistant."""
    speaker = F.col("speaker")
    name = F.concat(F.lit(" name="), _sanitize_speaker_name(speaker))
    role = F.when(speaker == system_speaker, "system").otherwise(
        F.concat_ws("", F.lit("user"), name)
    )
    escaped = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<| $1 |>")
    length = F.length("header").cast("long") + F.length("body") + 1
    so_far = (
        Window.partitionBy(*_SEGMENT_KEYS)
        .orderBy(*_TURN_ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.repartition(*_SEGMENT_KEYS)
        .distinct()
        .withColumns(
            {
                "header": F.concat(F.lit(START), role, F.lit("\n")),
                "body": F.concat(escaped, F.lit(END)),
            }
        )
        .withColumn("offset", F.sum(length).over(so_far) - length)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "speaker", "header", "body"))
            ).alias("turns"),
            F.collect_set(F.when(speaker != system_speaker, speaker)).alias(
                "participants"
            ),
        )
    )
