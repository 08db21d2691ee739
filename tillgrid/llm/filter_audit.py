"""Audit overlap between document filters: removals under every filter order, and Shapley attribution per filter.

Filters are evaluated once per document, and documents are counted by the set of filters they fail. These few counts
give the removals for every coalition (subset) of filters. Each step of an order is the difference between two
coalitions, and the Shapley values are the exact least-squares fit of those differences. No text is shuffled,
nothing is collected to the driver, and tasks run only built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.columns import named
from tillgrid.llm.frames import constant, store, sanitize_text
from tillgrid.llm.shapley import compute_shapley_coefficients

# Output grows factorially: seven filters produce 35,280 rows per ``part`` value.
MAX_FILTERS = 7


def evaluate_standard_filters(
    docs: DataFrame,
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
    symbols: str = "[#$%&*|]",
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``part`` with a failure flag for each of five common filters.

    The flags are ``short``, ``repetitive`` (too few distinct words), ``shouting`` (too many uppercase A-Z),
    ``marked_up`` (matches the ``symbols`` regex) and ``copied`` (a row with a smaller id, in any ``part``, has the
    same SHA-256 text hash).

    Words are split on ASCII whitespace. Null text is treated as empty, and long text is not truncated. Null ids sort
    last, and duplicate rows get identical flags. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts_df = docs.select(
        named(id_column), named(part_column), sanitize_text(text_column)
    ).toDF("doc_id", "part", "text")
    n_words = F.size("words").cast("long")
    n_capitals = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    failure_flags = {
        "short": n_words < min_words,
        "repetitive": 100 * F.size(F.array_distinct("words")).cast("long")
        < min_distinct_percent * n_words,
        "shouting": 100 * n_capitals
        > max_capital_percent * F.length("text").cast("long"),
        "marked_up": F.col("text").rlike(symbols),
    }
    flagged_df = store(
        texts_df.withColumn("words", F.array_remove(F.split("text", r"\s+"), ""))
        .withColumns({**failure_flags, "digest": F.unhex(F.sha2("text", 256))})
        .drop("text", "words")
    )
    # Include the id in the join key to avoid skew: duplicates of one text are spread across all tasks.
    first_ids_df = (
        flagged_df.groupBy("digest")
        .agg(F.min("doc_id"))
        .toDF("first_digest", "first_id")
    )
    is_first = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(
        F.col("first_id")
    )
    is_duplicate = F.col("first_digest").isNull().alias("copied")
    return flagged_df.join(first_ids_df.hint("merge"), is_first, "left").select(
        "doc_id", "part", *failure_flags, is_duplicate
    )


def audit_filters(
    flagged_df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return removal statistics with one row per ``part``, ``filter_order`` and ``step``.

    ``filters`` maps a single-character filter name to its failure condition.

    ``kept`` counts the rows remaining after the step, and ``removed`` the rows it drops. ``redundant`` counts rows
    that fail the step's ``filter`` but were dropped earlier, and ``unique_fails`` rows that fail only that filter.
    Each entry in ``loss_conditions`` adds a column counting the removed rows that meet the condition. ``shapley`` is
    the filter's Shapley value times the number of orders, an integer equal to its total removals across all orders.

    Null conditions are treated as false, and a null ``part`` as the empty string. Duplicate rows are counted
    separately. Empty input returns an empty DataFrame.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"there must be 1 to {MAX_FILTERS} filters, each named by one character"
        )
    loss_conditions, all_filters_mask = loss_conditions or {}, (1 << len(filters)) - 1
    removals_df = _count_coalition_removals(
        flagged_df,
        list(filters.values()),
        part,
        [F.lit(True), *loss_conditions.values()],
    )
    steps_df = removals_df.withColumn(
        "shares", _scaled_shapley_values(len(filters))
    ).select("*", F.inline(_permutation_steps(filters)))

    def marginal_removals(coalition: Column, measure_idx: int = 0) -> Column:
        removals = F.col("removals")[measure_idx]
        return removals[coalition + F.col("bit")] - removals[coalition]

    preceding_mask = F.col("before")
    return steps_df.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.col("removals")[0][preceding_mask + F.col("bit")]).alias(
            "kept"
        ),
        marginal_removals(preceding_mask).alias("removed"),
        (marginal_removals(F.lit(0)) - marginal_removals(preceding_mask)).alias(
            "redundant"
        ),
        marginal_removals(all_filters_mask - F.col("bit")).alias("unique_fails"),
        *(
            marginal_removals(preceding_mask, measure_idx).alias(name)
            for measure_idx, name in enumerate(loss_conditions, 1)
        ),
        F.col("shares")[F.col("player")].alias("shapley"),
        "filter",
    )


def _count_coalition_removals(
    flagged_df: DataFrame,
    failure_conditions: Sequence[Column],
    part: Column,
    measures: Sequence[Column],
) -> DataFrame:
    """Return the ``total`` row count and the removal counts of every coalition for each ``part``.

    ``removals[measure][coalition]`` counts the rows that satisfy the measure and fail any filter in the coalition.
    """
    failure_mask = sum(
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(failure_conditions)
    )
    grouped = flagged_df.groupBy(
        F.coalesce(part.cast("string"), F.lit("")), failure_mask
    )
    mask_counts_df = grouped.agg(F.array(*map(F.count_if, measures))).toDF(
        "part", "failed", "counts"
    )

    def removals_per_coalition(measure_idx: int) -> Column:
        def count_removed(coalition: Column) -> Column:
            matching_cells = F.filter(
                "cells", lambda cell: cell["failed"].bitwiseAND(coalition) != 0
            )
            return _array_sum(
                F.transform(matching_cells, lambda cell: cell["counts"][measure_idx])
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit((1 << len(failure_conditions)) - 1)),
            count_removed,
        )

    by_part_df = mask_counts_df.groupBy("part").agg(
        F.sum(F.col("counts")[0]).alias("total"),
        F.collect_list(F.struct("failed", "counts")).alias("cells"),
    )
    return by_part_df.select(
        "part",
        "total",
        F.array(*map(removals_per_coalition, range(len(measures)))).alias("removals"),
    )


def _scaled_shapley_values(n_filters: int) -> Column:
    """Return the Shapley values scaled by the number of orders, so that tasks can use exact integer arithmetic."""
    scaled_coefs = [
        [int(coef * factorial(n_filters)) for coef in row]
        for row in compute_shapley_coefficients(n_filters)
    ]
    return F.transform(
        constant(scaled_coefs, "array<array<long>>"),
        lambda row: _array_sum(
            F.zip_with(
                row, F.col("removals")[0], lambda coef, n_removed: coef * n_removed
            )
        ),
    )


def _permutation_steps(filter_names: Sequence[str]) -> Column:
    """Return every step of every order, with its filter's ``bit`` and the bitmask of the filters ``before`` it."""
    index_by_name = {name: i for i, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": position + 1,
            "filter": name,
            "player": index_by_name[name],
            "bit": 1 << index_by_name[name],
            "before": sum(
                1 << index_by_name[prev_name] for prev_name in order[:position]
            ),
        }
        for order in permutations(index_by_name)
        for position, name in enumerate(order)
    ]
    step_schema = (
        "filter_order string, step int, filter string, player int, bit int, before int"
    )
    return constant(steps, f"array<struct<{step_schema}>>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
