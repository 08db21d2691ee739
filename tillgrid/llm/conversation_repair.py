"""Finding the faults in the structure of conversations and mending them with the cheapest edits.

Faults are found and edits applied by built-in functions; the dynamic programme of ``turn_edits`` sees only two
letters per turn. The texts of ordinary conversations are shuffled once. A long conversation is cut into segments
that many tasks solve for every state in which they could begin. A tree of bounded groups then picks the states at
the cuts, so the result is that of the uncut conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillgrid.functions.columns import named
from tillgrid.llm.frames import annotate, prepare_for_skew_join, store, sanitize_text
from tillgrid.llm.turn_edits import (
    BLANK,
    DONE,
    DUPLICATE,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    SegmentTransition,
    compose_transitions,
    find_min_cost_paths,
    select_best_transitions,
    replay_edits,
    compute_segment_transitions,
)
from tillgrid.llm.words import WHITESPACE
from tillgrid.operators.duplicates import (
    COPY_COUNT,
    count_duplicates,
    expand_duplicates,
)
from tillgrid.operators.ranking import add_running_count

DEFAULT_COSTS = EditCosts()
METRIC_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
# The role initials that may stand side by side.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# What a turn counts for beside its text, which bounds the turns of a segment.
TURN_OVERHEAD_BYTES = 256
# The routes of this many segments are chained in one group.
CHAINED_AT_ONCE = 1_000

_MAX_LONG = (1 << 63) - 1
_SEGMENT_KEYS = ["conversation", "segment"]
_ROUTES_SCHEMA = "routes array<struct<entry int, exit int, cost long, rank int>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    segment_bytes: int = 1_000_000,
) -> DataFrame:
    """One row per ``conv_id`` and ``segment`` with the repaired ``turns``, the ``audit`` of edits, and the ``FIGURES``.

    A turn's fault is the first that applies: ``blank`` (white space only), ``duplicate`` (its role and text came
    before) or ``truncated`` (it ends in none of ``.!?``). The first two must be deleted. ``gaps`` counts unused turn
    numbers, up to the largest long, and ``illegal`` the neighbours whose roles may not follow each other. Roles are
    known by their first letter. Inserted turns have no number and an empty text.

    A conversation of up to ``segment_bytes`` is one row, marked ``whole``. For longer ones, the rows in order of
    ``segment`` add up to the uncut repair, and ``repair_report`` adds the gaps and illegal neighbours between them.

    Turns go by number, nulls first, then by role and text. A null role or text is empty, a repeated row is a
    duplicate, no text is cut, and null ids form one conversation. Other columns are ignored, and no rows give none.
    """
    rows = turns.select(
        F.struct(named(conversation_column).alias("id")).alias("conversation"),
        named(turn_column).cast("long").alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    sizes = rows.groupBy("conversation").agg(F.sum(_turn_size_bytes()).alias("bytes"))
    long_ones = store(sizes.where(F.col("bytes") > segment_bytes))
    longest = long_ones.agg(F.max("bytes")).first()[0]

    short = rows.join(long_ones, "conversation", "left_anti") if longest else rows
    repaired = _repair_segments(
        _with_terminal_states(_collect_segments(_prepare_short_conversations(short))),
        costs,
    ).withColumn("whole", F.lit(True))
    if not longest:
        return repaired

    def summarise(shape: dict) -> tuple[list[SegmentTransition]]:
        return (compute_segment_transitions(shape["initials"], shape["faults"], costs),)

    segments = store(
        _collect_segments(
            _split_long_conversations(
                rows.join(long_ones, "conversation", "left_semi"), segment_bytes
            )
        )
    )
    routes = annotate(
        segments.select(*_SEGMENT_KEYS, "shape"),
        F.col("shape"),
        summarise,
        _ROUTES_SCHEMA,
    )
    placed = segments.join(
        store(_resolve_boundary_states(routes, longest // segment_bytes)), _SEGMENT_KEYS
    )
    return repaired.union(
        _repair_segments(placed, costs).withColumn("whole", F.lit(False))
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """The result of ``repair_conversations`` with one row per turn, ordered by ``segment`` and ``position``."""
    numbered = repairs.select(
        "conv_id", "segment", F.posexplode("turns").alias("position", "repaired")
    )
    return numbered.select("conv_id", "segment", "position", "repaired.*")


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Per conversation its ``FIGURES``, its ``audit``, and the SHA-256 of its repaired turns as lines ``role:text``.

    That checksum can only be taken in order, so the segments of a long conversation stream past it one at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    rendered = repairs.withColumn("transcript", F.array_join(lines, "\n")).drop("turns")
    digest = F.sha2("transcript", 256).alias("repaired_sha256")
    report = rendered.where("whole").select("conv_id", *METRIC_COLUMNS, "audit", digest)
    schema = report.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            batch.slice(at, 1).to_pylist()[0]
            for batch in batches
            for at in range(len(batch))
        )
        totals = (
            {"conv_id": key, **_aggregate_segments(group)}
            for key, group in groupby(segments, itemgetter("conv_id"))
        )
        for rows in batched(totals, 100):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    in_order = (
        rendered.where(~F.col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return report.union(in_order.mapInArrow(fold, schema))


def _aggregate_segments(segments: Iterable[dict]) -> dict:
    figures = dict.fromkeys(METRIC_COLUMNS, 0)
    audits = []
    digest = sha256()
    before = None
    line_end = b""
    for segment in segments:
        for name in METRIC_COLUMNS:
            figures[name] += segment[name]
        if before:
            figures["illegal"] += (
                before["initial"] + segment["opening"]["initial"]
                not in VALID_ROLE_TRANSITIONS
            )
            if before["turn"] is not None:
                figures["gaps"] += max(
                    segment["opening"]["turn"] - before["turn"] - 1, 0
                )
        if segment["transcript"]:
            digest.update(line_end + segment["transcript"].encode())
            line_end = b"\n"
        audits.append(segment["audit"])
        before = segment["closing"]
    gaps = min(figures["gaps"], _MAX_LONG)
    return figures | {
        "gaps": gaps,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def _turn_size_bytes() -> Column:
    return (
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + TURN_OVERHEAD_BYTES
    )


def _prepare_short_conversations(rows: DataFrame) -> DataFrame:
    """The turns of short conversations, each with whether it was ``seen`` before."""
    copy = F.row_number().over(
        Window.partitionBy("conversation", "role", "text").orderBy("turn")
    )
    return rows.repartition("conversation").withColumns(
        {"segment": F.lit(0).cast("long"), "seen": copy > 1}
    )


def _split_long_conversations(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """The same for conversations of any length, and with any number of equal turns, with each turn's ``segment``."""
    distinct = count_duplicates(rows).withColumn(
        "bytes", F.col(COPY_COUNT) * _turn_size_bytes()
    )
    placed = store(
        add_running_count(distinct, ["turn", "role", "text"], ["conversation"], "bytes")
    )
    utterance = ["conversation", "role", "text"]
    firsts = prepare_for_skew_join(
        placed.groupBy(utterance).agg(F.min("preceding").alias("first"))
    )
    offset = F.col("preceding") + F.col("copy") * _turn_size_bytes()
    copies = expand_duplicates(placed.join(firsts, utterance), "copy")
    return copies.withColumns(
        {"segment": F.floor(offset / segment_bytes), "seen": offset > F.col("first")}
    )


def _collect_segments(rows: DataFrame) -> DataFrame:
    """Each segment's ``turns`` in order, and its ``shape``: their role initials and their faults as two strings."""
    body = F.rtrim("text", F.lit(WHITESPACE))
    initial = F.left("role", F.lit(1))
    fault = (
        F.when(body == "", BLANK)
        .when(F.col("seen"), DUPLICATE)
        .when(body.endswith(".") | body.endswith("!") | body.endswith("?"), SOUND)
        .otherwise(TRUNCATED)
    )
    judged = rows.withColumns(
        {
            "fault": fault,
            "initial": F.when(initial.isin(*"sua"), initial).otherwise("?"),
        }
    )
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "seen", "initial", "fault"))
    )
    shape = F.struct(
        *(
            F.array_join(f"turns.{name}", "").alias(f"{name}s")
            for name in ("initial", "fault")
        )
    )
    return (
        judged.groupBy(_SEGMENT_KEYS)
        .agg(turns.alias("turns"))
        .withColumn("shape", shape)
    )


def _with_terminal_states(stretches: DataFrame) -> DataFrame:
    return stretches.withColumns({"entry": F.lit(START), "exit": F.lit(DONE)})


def _resolve_boundary_states(routes: DataFrame, last_segment: int) -> DataFrame:
    """The ``entry`` and ``exit`` of each segment on the best way through its whole conversation."""

    def unpacked(parts: list[dict]) -> list[list[SegmentTransition]]:
        return [
            [SegmentTransition(**route) for route in part["routes"]] for part in parts
        ]

    def choose(group: dict) -> tuple[list[tuple]]:
        chosen = select_best_transitions(
            unpacked(group["parts"]), group["entry"], group["exit"]
        )
        return (
            [
                (part["segment"], way.entry, way.exit)
                for part, way in zip(group["parts"], chosen, strict=True)
            ],
        )

    parts = F.sort_array(F.collect_list(F.struct("segment", "routes")))
    groups = routes.groupBy(
        "conversation", F.floor(F.col("segment") / CHAINED_AT_ONCE)
    ).agg(parts)
    groups = groups.toDF(*_SEGMENT_KEYS, "parts")
    if last_segment < CHAINED_AT_ONCE:
        groups = _with_terminal_states(groups)
    else:
        groups = store(
            annotate(
                groups,
                F.col("parts"),
                lambda parts: (compose_transitions(unpacked(parts)),),
                _ROUTES_SCHEMA,
            )
        )
        groups = groups.join(
            _resolve_boundary_states(groups, last_segment // CHAINED_AT_ONCE),
            _SEGMENT_KEYS,
        )
    schema = "states array<struct<segment long, entry int, exit int>>"
    chosen = annotate(groups, F.struct("parts", "entry", "exit"), choose, schema)
    return chosen.select("conversation", F.inline("states"))


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def mended(step: Column) -> Column:
        old = F.get("turns", step["position"])
        return F.struct(
            old["turn"].alias("turn"),
            F.coalesce(step["role"], old["role"]).alias("role"),
            F.coalesce(old["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
        )

    def edge(position: int) -> Column:
        return F.struct(
            *(
                F.element_at("turns", position)[name].alias(name)
                for name in ("turn", "initial")
            )
        )

    numbers = F.array_distinct(F.array_compact("turns.turn"))
    gaps = (
        F.array_max("turns.turn").cast("decimal(20, 0)")
        - F.array_min("turns.turn")
        + 1
        - F.size(numbers)
    )
    return annotate(
        segments,
        F.struct("shape.*", "entry", "exit"),
        _SegmentSolver(costs),
        _SegmentSolver.SCHEMA,
    ).select(
        F.col("conversation.id").alias("conv_id"),
        "segment",
        F.transform("steps", mended).alias("turns"),
        "audit",
        F.least(F.zeroifnull(gaps), F.lit(_MAX_LONG)).cast("long").alias("gaps"),
        *METRIC_COLUMNS[1:],
        edge(1).alias("opening"),
        edge(-1).alias("closing"),
    )


class _SegmentSolver:
    """Solves one segment. Most conversations have one of a few short shapes, whose results are remembered."""

    SCHEMA = """audit string, cost long, blank long, duplicate long, truncated long, illegal long,
        steps array<struct<edit string, position int, role string>>"""
    REMEMBERED_TURNS, REMEMBERED_SHAPES = 16, 20_000

    def __init__(self, costs: EditCosts):
        self._costs, self._known = costs, {}

    def __call__(self, segment: dict) -> tuple:
        key = segment["initials"], segment["faults"], segment["entry"], segment["exit"]
        result = self._known.get(key) or self._solve(*key)
        if (
            len(segment["faults"]) <= self.REMEMBERED_TURNS
            and len(self._known) < self.REMEMBERED_SHAPES
        ):
            self._known[key] = result
        return result

    def _solve(self, initials: str, faults: str, entry: int, last_state: int) -> tuple:
        cost, trail = find_min_cost_paths(initials, faults, entry, self._costs)[
            last_state
        ]
        audit = str(trail)
        counts = map(faults.count, (BLANK, DUPLICATE, TRUNCATED))
        illegal = sum(
            initials[at : at + 2] not in VALID_ROLE_TRANSITIONS
            for at in range(len(initials) - 1)
        )
        return audit, cost, *counts, illegal, list(replay_edits(audit, initials, entry))
