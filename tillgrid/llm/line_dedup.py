"""Deleting runs of lines that already occurred, by winnowing line hashes (Schleimer, Wilkerson and Aiken, 2003).

1. A window is the shortest run from a line on that is long enough to delete. Its line with the smallest hash is a
   fingerprint. Every repeated run holds a whole window, so all its occurrences share a fingerprint.
2. Positions are joined on their fingerprints, and those that occur once are done with.
3. The others are extended to the left and to the right, and each extension is joined to its first occurrence.
   Extensions stop at the length that suffices for deletion; longer matches are chains of them that overlap. That
   finds what extending every pair of positions would, at a constant cost per position.
4. The lines of the later occurrences are deleted.

Only built-in functions are used. Hot lines are pre-aggregated and their joins split, and hardly any text is
shuffled but those that lose lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.llm.frames import (
    pack_and_join_findings,
    select_keyed_texts,
    prepare_for_skew_join,
    store,
)
from tillgrid.llm.words import WHITESPACE


@dataclass(frozen=True)
class RunThreshold:
    """A repeated run is deleted if it has ``min_lines`` lines or ``min_words`` words, be they all in one line."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("a run has at least one line and one word")

    @property
    def reach(self) -> int:
        """How many lines an extension adds. At least one, so that the blank lines between repeats are spanned."""
        return max(self.min_lines - 1, 1)

    def reached_by(self, lines: Sequence[Column]) -> Column:
        """Whether these neighbouring lines all exist and make a run that is long enough."""
        exist = lines[0].isNotNull() & lines[-1].isNotNull()
        words = sum(line["words"] for line in lines)
        return (
            exist if len(lines) >= self.min_lines else exist & (words >= self.min_words)
        )


DEFAULT_RUN_THRESHOLD = RunThreshold()


def remove_repeated_runs(
    docs: DataFrame,
    length: RunThreshold = DEFAULT_RUN_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Delete from each text the runs of lines that begin earlier in it or occur in a document with a smaller id.

    Adds ``n_removed_lines`` and ``removed_lines``, their numbers from 0. Lines end at a line feed and are compared
    without the white space around them. Blank lines neither count nor break a run, and go only from inside one.
    The first occurrence of every line stays, and a text that loses all its lines is empty.

    Null and empty texts stay as they are, and long texts are searched whole. Rows with the same id and text are
    one document and share its result. Other rows with a repeated or null id are ordered by a hash of the text,
    null ids last. All rows and columns are returned, except columns named like a new one, which are replaced.
    An empty table stays empty.
    """
    fingerprints = store(
        _select_fingerprints(
            _hash_lines(select_keyed_texts(docs, id_column, text_column), length),
            length,
        )
    )
    repeated = prepare_for_skew_join(
        fingerprints.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    runs = store(
        _extend_runs(fingerprints.join(repeated, "fingerprint", "left_semi"), length)
    )
    joined = pack_and_join_findings(
        docs, store(_find_duplicate_lines(runs)), id_column, text_column, "left"
    )
    results = {
        text_column: F.col("text"),
        "removed_lines": F.col("removed"),
        "n_removed_lines": F.col("n_removed"),
    }
    carried = [
        name
        for name in docs.columns
        if name == text_column or name.lower() not in results
    ]
    columns = {name: F.col("row")[name] for name in carried} | results
    return _remove_lines(joined, text_column).select(
        *(value.alias(name) for name, value in columns.items())
    )


def _hash_lines(texts: DataFrame, length: RunThreshold) -> DataFrame:
    """Each ``line`` that is not blank, as its hash, its number, and its words as far as they matter."""
    numbered = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "content")
    )
    trimmed = numbered.withColumn("content", F.btrim("content", F.lit(WHITESPACE)))
    words = F.when(
        F.col("content") != "", F.size(F.split("content", r"\s+", length.min_words))
    )
    line = F.struct(F.xxhash64("content").alias("hash"), "number", words.alias("words"))
    # The filter follows an aggregate, since the planner would otherwise trim every line a second time for it.
    once = (
        trimmed.select("doc", "number", line.alias("line"))
        .repartition("doc")
        .dropDuplicates(["doc", "number"])
    )
    return once.filter(F.col("line.words").isNotNull())


def _select_fingerprints(lines: DataFrame, length: RunThreshold) -> DataFrame:
    """The lines that are the minimum of some window, each in the middle of its ``context`` of neighbours."""
    in_order = Window.partitionBy("doc").orderBy("number")
    reach = length.reach
    context = F.array(
        *(F.lead("line", offset).over(in_order) for offset in range(-reach, reach + 1))
    )
    ahead = [F.col("context")[reach + offset] for offset in range(length.min_lines)]
    windows = [ahead[:size] for size in range(1, length.min_lines + 1)]
    minimum = F.coalesce(
        *(
            F.when(length.reached_by(window), F.array_min(F.array(*window)))
            for window in windows
        )
    )
    minima = F.array(
        *(F.lag("minimum", offset).over(in_order) for offset in range(length.min_lines))
    )
    return (
        lines.withColumn("context", context)
        .withColumn("minimum", minimum["number"])
        .withColumn("minima", minima)
        .filter(F.array_contains("minima", F.col("number")))
        .select("doc", F.col("line.hash").alias("fingerprint"), "context")
    )


def _extend_runs(positions: DataFrame, length: RunThreshold) -> DataFrame:
    """Every ``run`` around a position that is long enough, with its ``first`` and ``last`` line."""
    reach = length.reach

    def extension(left: int, right: int) -> Column:
        lines = [F.col("context")[reach + offset] for offset in range(-left, right + 1)]
        run = F.xxhash64(
            F.lit(left), *(line[part] for line in lines for part in ("hash", "words"))
        )
        extent = F.struct(
            run.alias("run"),
            lines[0]["number"].alias("first"),
            lines[-1]["number"].alias("last"),
        )
        return F.when(length.reached_by(lines), extent)

    extensions = [
        extension(left, right)
        for left in range(reach + 1)
        for right in range(reach + 1 - left)
    ]
    return positions.select(
        "doc", "fingerprint", F.inline(F.array_compact(F.array(*extensions)))
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """For each document that has any, the sorted numbers of the lines in runs that began somewhere earlier."""
    position = F.struct("doc", "first")
    earliest = prepare_for_skew_join(
        runs.groupBy("fingerprint", "run").agg(F.min(position).alias("earliest"))
    )
    later = runs.join(earliest, ["fingerprint", "run"]).filter(
        position > F.col("earliest")
    )
    numbers = later.select(
        "doc", F.explode(F.sequence("first", "last")).alias("number")
    )
    return numbers.groupBy("doc").agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )


def _remove_lines(joined: DataFrame, text_column: str) -> DataFrame:
    """Each ``row`` with its ``text`` less the ``removed`` lines. Other texts are not even split."""
    text = F.col("row")[text_column]
    lines = F.col("lines")
    removed = F.col("removed")
    remaining = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed),
        lambda at: lines[at],
    )
    return joined.withColumn(
        "lines", F.when(removed.isNotNull(), F.split(text, "\n"))
    ).select(
        "row",
        F.when(removed.isNull(), text)
        .otherwise(F.array_join(remaining, "\n"))
        .alias("text"),
        F.coalesce(removed, F.array()).alias("removed"),
        F.zeroifnull(F.array_size(removed)).cast("long").alias("n_removed"),
    )
