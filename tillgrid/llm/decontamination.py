"""Detect benchmark items in documents, including variants with different numbers, names or units.

Items and documents are split into token windows (n-grams), both verbatim and as templates, and joined on the window
hash. Matches at the same offset form a passage, which counts only if it maps the item's names and units one-to-one.
A size-bounded Bloom filter removes nearly all corpus windows before the join, so document text is not shuffled and
the benchmark can be of any size. Text shared by many items, such as a preamble or template, is matched once per
group, and individual document-item links are derived from group membership.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.llm.frames import (
    annotate,
    pack_and_join_findings,
    select_keyed_texts,
    prepare_for_skew_join,
    store,
)
from tillgrid.llm.templates import LITERAL, NUMBER, Canonicaliser, get_line_spans

_WINDOW_SCHEMA = "hash long, verbatim boolean, position int, slots array<long>"
# An item group is keyed by its representative item and its size.
_GROUP_KEYS = ["item", "branch"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: windows of ``window`` tokens must cover ``min_words`` or ``min_share`` of an item's words.

    An item shorter than ``window`` forms a single window. Its template is used only if it has at least ``min_window``
    tokens. A window needs ``min_literals`` literal words, which prevents unrelated numeric tables from matching. An
    item with fewer words than that matches only if it spans an entire line.
    """

    window: int = 8
    min_window: int = 5
    min_literals: int = 3
    min_words: int = 13
    min_share: float = 0.8

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_share <= 1
            or not 0 < self.min_literals <= self.window
            or self.min_words < 1
        ):
            raise ValueError(
                "min_share must be in (0, 1], min_literals from 1 to window, and min_words positive"
            )

    def is_reached(self, n_matched: Column, n_words: Column) -> Column:
        return (n_matched >= self.min_words) | (n_matched / n_words >= self.min_share)


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


@dataclass(frozen=True)
class ContaminationResult:
    """The result of ``search_benchmark``, with methods that build contamination reports.

    ``hits`` holds the number of words each ``doc`` ``matched`` in an item group's shared text, and ``members`` lists
    each group's items. Groups are nested or disjoint, and an item is scored by its smallest matched group.
    """

    docs: DataFrame
    items: DataFrame
    hits: DataFrame
    members: DataFrame
    overlap: OverlapConfig

    def by_document(self) -> DataFrame:
        """Return the per-document report described in ``find_contamination``."""
        return self.docs.join(self.findings(), "doc", "left").select(
            F.col("doc.id").alias("doc_id"),
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.zeroifnull("n_items").alias("n_items"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
            "numbers_consistent",
        )

    def by_item(self) -> DataFrame:
        """Return every ``item_id``, flagged ``leaked`` if any document matches enough of its own or shared text."""
        best_hits_df = self.hits.groupBy(_GROUP_KEYS).agg(
            F.max("matched").alias("matched")
        )
        leaked_df = (
            self.members.join(prepare_for_skew_join(best_hits_df), _GROUP_KEYS)
            .filter(self._holds_member())
            .select("member")
            .distinct()
        )
        joined_df = self.items.join(leaked_df, F.col("doc") == F.col("member"), "left")
        return joined_df.select(
            F.col("doc.id").alias("item_id"),
            F.col("member").isNotNull().alias("leaked"),
        )

    def links(self) -> DataFrame:
        """Return every matching ``doc_id`` and ``item_id`` pair with its ``coverage``: ``n_items`` rows per document."""
        grouped_pairs = self.hits.join(self.members, _GROUP_KEYS).groupBy(
            "doc", "member", "member_words"
        )
        matched_df = grouped_pairs.agg(
            F.min_by("matched", "branch").alias("matched")
        ).filter(self._holds_member())
        coverage = F.col("matched") / F.col("member_words")
        return matched_df.select("doc.id", "member.id", coverage).toDF(
            "doc_id", "item_id", "coverage"
        )

    def findings(self) -> DataFrame:
        """Return the ``by_document`` metrics for each contaminated ``doc``, counting links without materialising them."""

        def count_matched_members(matched_column: str) -> Column:
            matched_buckets = F.filter(
                "lengths",
                lambda bucket: self.overlap.is_reached(
                    F.col(matched_column), bucket["words"]
                ),
            )
            return F.aggregate(
                matched_buckets,
                F.lit(0).cast("long"),
                lambda acc, bucket: acc + bucket["count"],
            )

        def when_threshold_met(value: Column) -> Column:
            return F.when(
                self.overlap.is_reached(F.col("matched"), F.col("n_words")), value
            )

        hits_df = self.hits.join(self._lengths(), _GROUP_KEYS).join(
            self._enclosing_hits(), ["doc", *_GROUP_KEYS], "left"
        )
        findings_df = hits_df.groupBy("doc").agg(
            F.array_distinct(
                F.sort_array(F.collect_list(when_threshold_met(F.col("item"))))["id"]
            ).alias("item_ids"),
            # Subtract members already counted by the enclosing group's hit to avoid double counting.
            F.sum(
                count_matched_members("matched") - count_matched_members("enclosing")
            ).alias("n_items"),
            F.max(when_threshold_met(F.col("matched") / F.col("n_words"))).alias(
                "coverage"
            ),
            F.bool_or(
                when_threshold_met(F.col("matched") > F.col("matched_verbatim"))
            ).alias("reparameterised"),
            F.bool_or(when_threshold_met(F.col("numbers_consistent"))).alias(
                "numbers_consistent"
            ),
        )
        return findings_df.filter(F.col("n_items") > 0)

    def _holds_member(self) -> Column:
        return self.overlap.is_reached(F.col("matched"), F.col("member_words"))

    def _lengths(self) -> DataFrame:
        """Build a histogram of member lengths per group, capped where length no longer affects the threshold."""
        capped_length = F.least(
            "member_words",
            F.lit(math.ceil(self.overlap.min_words / self.overlap.min_share)),
        )
        counts_df = self.members.groupBy(
            *_GROUP_KEYS, capped_length.alias("words")
        ).count()
        return prepare_for_skew_join(
            counts_df.groupBy(_GROUP_KEYS).agg(
                F.collect_list(F.struct("words", "count")).alias("lengths")
            )
        )

    def _enclosing_hits(self) -> DataFrame:
        """For each hit, return the matched word count of the smallest enclosing group that the same document matches."""
        members_df, hits_df = (
            df.filter(F.col("branch") > 1) for df in (self.members, self.hits)
        )
        groups_df = members_df.select("member", *_GROUP_KEYS).toDF(
            "item", "leader", "size"
        )
        group_hits_df = hits_df.select("doc", *_GROUP_KEYS, "matched").toDF(
            "doc", "leader", "size", "enclosing"
        )
        ancestors_df = (
            self.hits.select("doc", *_GROUP_KEYS)
            .join(groups_df, "item")
            .filter(F.col("size") > F.col("branch"))
        )
        nearest_enclosing = F.min_by("enclosing", "size").alias("enclosing")
        return (
            ancestors_df.join(group_hits_df, ["doc", "leader", "size"])
            .groupBy("doc", *_GROUP_KEYS)
            .agg(nearest_enclosing)
        )


def search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ContaminationResult:
    """Search ``docs`` for the items in ``benchmark`` (``item_id``, ``text``), ignoring case and punctuation.

    Null and empty texts on either side never match, and long texts are searched in full. Rows with a null or duplicate
    id are evaluated on their own text, and benchmark items are deduplicated. Other columns are ignored. Empty ``docs``
    produces no document rows, and an empty benchmark leaves every document uncontaminated.
    """
    items_df = select_keyed_texts(benchmark, "item_id", "text").distinct()
    item_windows_df = store(
        _build_prefix_tree(store(_build_item_windows(items_df, overlap)))
    )
    candidates_df = store(
        _find_candidate_windows(
            select_keyed_texts(docs, id_column, text_column),
            item_windows_df.filter("leads"),
            overlap,
        )
    )
    doc_windows_df = candidates_df.select(
        "doc", F.inline("windows")
    ).withColumnsRenamed({"position": "place", "slots": "fillers"})
    hits_df = store(
        _compute_item_coverage(
            _chain_passages(_match_windows(doc_windows_df, item_windows_df))
        )
    )
    members_df = (
        item_windows_df.select("leader", "sharers", "item", "n_words")
        .toDF(*_GROUP_KEYS, "member", "member_words")
        .distinct()
    )
    return ContaminationResult(
        candidates_df.select("doc"),
        items_df.select("doc"),
        hits_df,
        members_df,
        overlap,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report whether each row of ``docs`` is ``contaminated``, using the matching rules of ``search_benchmark``.

    ``n_items`` counts all matched items. ``item_ids`` lists them, except that items matched on the same shared text
    are represented by the shortest, with ties broken by id; use ``ContaminationResult.links`` for the full list.
    ``coverage`` is the highest fraction of any item's words matched. ``reparameterised`` is true if an item matches
    more words as a template than verbatim. ``numbers_consistent`` indicates whether numbers that are equal in an item
    are also equal in the document. A match does not require this, as they may be equal by coincidence. It is null for
    uncontaminated documents.
    """
    result = search_benchmark(docs, benchmark, overlap, id_column, text_column)
    return result.by_document().withColumnRenamed("doc_id", id_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    findings_df = search_benchmark(
        docs, benchmark, overlap, id_column, text_column
    ).findings()
    return pack_and_join_findings(
        docs, store(findings_df.select("doc")), id_column, text_column, "left_anti"
    ).select("row.*")


def _build_item_windows(items_df: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per item window, with the indices of the words it covers.

    Slots are numbered by first occurrence, with non-negative ids for names and units and negative ids for numbers.
    """
    canonicalise = Canonicaliser()

    def extract_windows(text: str) -> tuple[int, list[tuple]]:
        verbatim, template = canonicalise(text)
        windows, slot_ids = [], {}

        def get_slot_id(token_index: int) -> int:
            slot_id = slot_ids.setdefault(template.values[token_index], len(slot_ids))
            return ~slot_id if template.kinds[token_index] == NUMBER else slot_id

        for sequence, min_width in (verbatim, 1), (template, overlap.min_window):
            width = max(min_width, min(overlap.window, len(sequence.tokens)))
            for start, window_hash in enumerate(sequence.windows(width).tolist()):
                if np.count_nonzero(
                    sequence.kinds[start : start + width] == LITERAL
                ) >= min(overlap.min_literals, width):
                    word_indices = range(
                        sequence.first_words[start], sequence.first_words[start + width]
                    )
                    slots = list(map(get_slot_id, sequence.slots(start, width)))
                    windows.append(
                        (
                            window_hash,
                            sequence is verbatim,
                            start,
                            slots,
                            width,
                            list(word_indices),
                        )
                    )
        return len(verbatim.tokens), windows

    schema = f"n_words int, windows array<struct<{_WINDOW_SCHEMA}, width int, words array<int>>>"
    annotated_df = annotate(items_df, F.col("text"), extract_windows, schema)
    return annotated_df.select(
        F.col("doc").alias("item"), "n_words", F.inline("windows")
    )


def _build_prefix_tree(windows_df: DataFrame) -> DataFrame:
    """Merge items into a prefix tree, ordering each item's windows from most to least frequent.

    A window's ``stem`` hashes the prefix ending at it. The items with that prefix, counted in ``sharers``, are
    indistinguishable to a document whose rarest match is that window. Only the shortest is flagged ``leads`` and used
    in the join, since no other can have higher coverage.
    """
    frequencies_df = prepare_for_skew_join(
        windows_df.groupBy("hash", "verbatim").count()
    )
    frequency_window = Window.partitionBy("item").orderBy(
        F.desc("count"), "verbatim", "position"
    )
    cumulative_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Use positions relative to the root, so that a passage has the same prefix hash wherever it appears in an item.
    relative_positions = (
        position - F.first(position).over(cumulative_window)
        for position in (F.col("position"), F.col("words")[0])
    )
    prefixed_df = store(
        windows_df.join(frequencies_df, ["hash", "verbatim"])
        .withColumn(
            "step",
            F.xxhash64(
                "hash", "verbatim", "slots", F.size("words"), *relative_positions
            ),
        )
        .select(
            *windows_df.columns, F.bit_xor("step").over(cumulative_window).alias("stem")
        )
    )
    shortest_item = F.min(F.struct("n_words", "item"))["item"]
    prefix_groups_df = prepare_for_skew_join(
        prefixed_df.groupBy("stem").agg(
            F.count("*").alias("sharers"), shortest_item.alias("leader")
        )
    )
    is_representative = F.col("item") == F.col("leader")
    return prefixed_df.join(prefix_groups_df, "stem").select(
        *windows_df.columns, "sharers", "leader", is_representative.alias("leads")
    )


def _find_candidate_windows(
    texts_df: DataFrame, item_windows_df: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each document's windows that pass a Bloom filter built from ``item_windows_df``."""
    counts_by_width = dict(item_windows_df.groupBy("width").count().collect())
    bloom_filter = _BloomFilter(item_windows_df, sum(counts_by_width.values()))
    canonicalise = Canonicaliser()

    def extract_candidates(text: str) -> tuple[list[tuple]]:
        verbatim, template = canonicalise(text)
        windows, line_spans = [], None
        for sequence, min_width in (verbatim, 1), (template, overlap.min_window):
            slot_values = sequence.values.view(np.int64)
            for width in (width for width in counts_by_width if width >= min_width):
                hashes = sequence.windows(width)
                for start in bloom_filter.passing(hashes):
                    if width >= overlap.min_literals or (start, width) in (
                        line_spans := line_spans or get_line_spans(text)
                    ):
                        windows.append(
                            (
                                hashes[start],
                                sequence is verbatim,
                                start,
                                slot_values[sequence.slots(start, width)],
                            )
                        )
        return (windows,)

    return annotate(
        texts_df,
        F.col("text"),
        extract_candidates,
        f"windows array<struct<{_WINDOW_SCHEMA}>>",
    ).drop("text")


def _match_windows(doc_windows_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """For each prefix tree ``branch`` that a document matches, return its matches on that branch and its ancestors."""
    hits_df = doc_windows_df.join(
        item_windows_df.filter("leads"), ["hash", "verbatim"]
    ).withColumn("branch", F.col("sharers"))
    branches_df = hits_df.select("doc", "item", "branch").distinct()
    ancestors_df = branches_df.join(
        item_windows_df.filter(F.col("sharers") > 1), "item"
    ).filter(F.col("sharers") > F.col("branch"))
    return hits_df.unionByName(
        ancestors_df.join(doc_windows_df, ["doc", "hash", "verbatim"])
    )


def _chain_passages(matches_df: DataFrame) -> DataFrame:
    """Group window matches with the same offset into passages and validate their slot bindings.

    A passage is ``consistent`` if its name and unit slots map one-to-one to document values. ``numbers_consistent``
    records whether each number slot maps to a single value.
    """

    def count_distinct_bindings(is_numeric: bool) -> list[Column]:
        bindings = F.filter(
            "bindings", lambda binding: (binding["slots"] < 0) == is_numeric
        )
        return [
            F.size(F.array_distinct(values))
            for values in (bindings, bindings["slots"], bindings["fillers"])
        ]

    passages_df = matches_df.groupBy(
        "doc", *_GROUP_KEYS, "n_words", "verbatim", F.col("place") - F.col("position")
    ).agg(
        _collect_array_union(F.col("words")).alias("words"),
        _collect_array_union(F.arrays_zip("slots", "fillers")).alias("bindings"),
    )
    (n_bindings, n_slots, n_values), (n_number_bindings, n_number_slots, _) = (
        count_distinct_bindings(False),
        count_distinct_bindings(True),
    )
    return passages_df.withColumns(
        {
            "consistent": (n_slots == n_bindings) & (n_values == n_bindings),
            "numbers_consistent": n_number_slots == n_number_bindings,
        }
    )


def _compute_item_coverage(passages_df: DataFrame) -> DataFrame:
    """Count the words of each item covered by a document's consistent passages, both in total and verbatim."""
    return passages_df.groupBy("doc", *_GROUP_KEYS, "n_words").agg(
        F.size(_collect_array_union(F.when(F.col("consistent"), F.col("words")))).alias(
            "matched"
        ),
        F.size(_collect_array_union(F.when(F.col("verbatim"), F.col("words")))).alias(
            "matched_verbatim"
        ),
        F.bool_and(F.col("numbers_consistent") | ~F.col("consistent")).alias(
            "numbers_consistent"
        ),
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


class _BloomFilter:
    """A blocked Bloom filter capped at 32 MB. Exceeding its capacity only raises the false positive rate."""

    MIN_INDEX_BITS, MAX_INDEX_BITS = 16, 22
    # Offsets within a hash from which its three bit positions are read.
    SHIFTS = (8, 14, 20)

    def __init__(self, windows_df: DataFrame, count: int):
        index_bits = min(
            max(self.MIN_INDEX_BITS, count.bit_length() + 1), self.MAX_INDEX_BITS
        )
        bit_masks = [
            F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
            for shift in self.SHIFTS
        ]
        grouped_by_block = windows_df.groupBy(
            F.shiftrightunsigned("hash", 64 - index_bits)
        )
        block_indices, block_values = (
            grouped_by_block.agg(
                F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks))
            )
            .toArrow()
            .columns
        )
        self._index_shift = 64 - index_bits
        self._cells = np.zeros(1 << index_bits, np.int64)
        self._cells[block_indices.to_numpy()] = block_values.to_numpy()

    def passing(self, hashes: np.ndarray) -> list[int]:
        """Return the indices of the ``hashes`` that may be in the filter."""
        blocks = self._cells.take(hashes >> self._index_shift)
        maybe_present = 1
        for shift in self.SHIFTS:
            maybe_present = maybe_present & (blocks >> (hashes >> shift & 63))
        return np.flatnonzero(maybe_present).tolist()
