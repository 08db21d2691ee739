"""Quality rules with adaptive thresholds per language and source.

Typical values vary by group: German words are long, and code has many symbols. Each metric is therefore sketched
per language and source, and a document fails a rule if it is an outlier relative to its group's quartiles. Texts
are read once; only their counts are materialized, sketched and joined to the thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.columns import explode_rows, named
from tillgrid.llm import quantiles
from tillgrid.llm.frames import (
    annotate,
    document_key,
    pack_and_join_findings,
    store,
    sanitize_text,
)
from tillgrid.llm.words import (
    UPPERCASE_PATTERN,
    NON_WHITESPACE_PATTERN,
    WHITESPACE,
    WordTokenizer,
    build_char_class_table,
    code_points,
    hash_windows,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
COUNT_COLUMNS = [
    *BASE_COUNT_COLUMNS,
    "n_letters",
    "n_capitals",
    "line_chars",
    "dup_line_chars",
]
REPEAT_WINDOW = 3


class QualityRule(NamedTuple):
    """An outlier check on the ratio of two ``COUNT_COLUMNS``. ``too_low`` and ``too_high`` select the bounds to check.

    ``min_spread`` is a floor on the interquartile range. Without it, a single symbol would be an outlier in a group
    where most documents have none.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    too_low: bool = False
    too_high: bool = True

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.3, too_low=True),
    QualityRule(
        "letters", "n_letters", "word_chars", 0.03, too_low=True, too_high=False
    ),
    QualityRule("capitals", "n_capitals", "n_letters", 0.03),
    QualityRule("symbols", "n_symbols", "word_chars", 0.01),
    QualityRule("duplicate_lines", "dup_line_chars", "line_chars", 0.06),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.12),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality filter settings.

    Thresholds are ``spreads`` interquartile ranges outside the quartiles, so they are robust to a minority of junk.
    A source with fewer than ``min_group`` documents in a language falls back to that language's quartiles, and a
    language below ``min_group`` falls back to the corpus quartiles. Regardless of group, a document needs at least
    ``min_words`` words, of which at most ``max_repeat_percent`` percent may be in repeated n-grams.
    """

    rules: Sequence[QualityRule] = RULES
    spreads: float = 3.0
    min_group: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


DEFAULT_POLICY = QualityPolicy()


def evaluate_quality(
    docs: DataFrame,
    policy: QualityPolicy = DEFAULT_POLICY,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, str] = ("lang", "source"),
) -> DataFrame:
    """Return each row's id, ``COUNT_COLUMNS``, ``base_failed`` flag, ``failed_rules`` and ``kept`` flag.

    A null or empty text has no words and fails the base rule; long texts are not truncated. A value equal to a
    threshold passes, as does a ratio with a zero denominator. A null language or source forms its own group. Every
    row is counted and evaluated regardless of its id, including duplicates. Other columns are ignored, and empty
    input gives empty output.
    """
    verdicts = _compute_verdicts(docs, policy, id_column, text_column, group_columns)
    return verdicts.select(
        F.col("doc.id").alias(id_column),
        *COUNT_COLUMNS,
        "base_failed",
        "failed_rules",
        "kept",
    )


def drop_low_quality(
    docs: DataFrame,
    policy: QualityPolicy = DEFAULT_POLICY,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, str] = ("lang", "source"),
) -> DataFrame:
    """Drop rows whose id and text match any row rejected by ``evaluate_quality``, preserving all columns."""
    rejected = (
        _compute_verdicts(docs, policy, id_column, text_column, group_columns)
        .filter(~F.col("kept"))
        .select("doc")
    )
    return pack_and_join_findings(
        docs, store(rejected), id_column, text_column, "left_anti"
    ).select("row.*")


def build_metric_sketches(
    counts_df: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Build one quantile sketch per ``lang``, ``source`` and ``rule``. Sketches of several corpora can be unioned."""
    metrics = explode_rows(
        *({"rule": F.lit(rule.name), "value": rule.value()} for rule in rules)
    )
    return quantiles.sketch(
        counts_df.select("lang", "source", metrics), ["lang", "source", "rule"], "value"
    )


def compute_group_quartiles(sketches: DataFrame, min_group_size: int) -> DataFrame:
    """Map each rule to its ``quartiles`` per ``lang`` and ``source``, falling back to language, then corpus level."""

    def group_key(level: int) -> Column:
        keys = (
            F.when(F.lit(level > depth), F.col(key)).alias(key)
            for depth, key in enumerate(["lang", "source"])
        )
        return F.struct(F.lit(level).alias("level"), *keys)

    groups = F.explode(F.array(*map(group_key, range(3)))).alias("group")
    merged = quantiles.merge(
        sketches.select(groups, "rule", "bucket", "count"), ["group", "rule"]
    )
    summaries = quantiles.estimate_quantiles(
        merged, ["group", "rule"], {"lower": 0.25, "upper": 0.75}
    )
    eligible = store(
        summaries.filter(
            (F.col("count") >= min_group_size) | (F.col("group.level") == 0)
        )
    )
    return (
        sketches.select("lang", "source", "rule")
        .distinct()
        .select("*", groups)
        .join(eligible, ["group", "rule"])
        .groupBy("lang", "source", "rule")
        .agg(F.max_by(F.struct("lower", "upper"), "group.level").alias("nearest"))
        .groupBy("lang", "source")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "nearest"))).alias(
                "quartiles"
            )
        )
    )


def _compute_verdicts(
    docs: DataFrame,
    policy: QualityPolicy,
    id_column: str,
    text_column: str,
    group_columns: tuple[str, str],
) -> DataFrame:
    columns = (
        document_key(id_column, text_column),
        *map(named, group_columns),
        sanitize_text(text_column),
    )
    texts = docs.select(*columns).toDF("doc", "lang", "source", "text")
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_df = store(
        annotate(texts, F.col("text"), _TextStatsCounter(), schema).drop("text")
    )
    quartiles = store(
        compute_group_quartiles(
            store(build_metric_sketches(counts_df, policy.rules)), policy.min_group
        )
    )

    def name_if_failed(rule: QualityRule) -> Column:
        lower, upper = (
            F.try_element_at("quartiles", F.lit(rule.name))[bound]
            for bound in ("lower", "upper")
        )
        margin = policy.spreads * F.greatest(upper - lower, F.lit(rule.min_spread))
        is_outlier = ((rule.value() < lower - margin) & rule.too_low) | (
            (rule.value() > upper + margin) & rule.too_high
        )
        return F.when(is_outlier, rule.name)

    group_key = F.struct("lang", "source").alias("group")
    too_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        counts_df.select("doc", group_key, *COUNT_COLUMNS)
        .join(quartiles.select(group_key, "quartiles"), "group", "left")
        .withColumn(
            "base_failed", (F.col("n_words") < policy.min_words) | too_repetitive
        )
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(name_if_failed, policy.rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


class _TextStatsCounter:
    """Computes the ``COUNT_COLUMNS`` values for a single text."""

    def __init__(self):
        self._alphabet = WordTokenizer(NON_WHITESPACE_PATTERN)

    @cached_property
    def _classes(self) -> np.ndarray:
        return build_char_class_table(r"[#*$%&|<>]", r"[\p{L}\p{M}]", UPPERCASE_PATTERN)

    def __call__(self, text: str) -> tuple[int, ...]:
        hashes, starts, ends = self._alphabet.words(text)
        _, n_symbols, n_non_uppercase, n_uppercase = np.bincount(
            self._classes.take(code_points(text)), minlength=4
        )
        lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
        distinct_lines = set(lines)
        line_chars = sum(map(len, lines))

        ngram_hashes = hash_windows(hashes, REPEAT_WINDOW)
        _, ngram_ids, ngram_counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        is_repeated = np.zeros(len(hashes), bool)
        is_repeated[
            np.flatnonzero(ngram_counts[ngram_ids] > 1)[:, None]
            + np.arange(REPEAT_WINDOW)
        ] = True
        return (
            len(hashes),
            (ends - starts).sum(),
            n_symbols,
            len(lines) - len(distinct_lines),
            np.count_nonzero(is_repeated),
            n_non_uppercase + n_uppercase,
            n_uppercase,
            line_chars,
            line_chars - sum(map(len, distinct_lines)),
        )
