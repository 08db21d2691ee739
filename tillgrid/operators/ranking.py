"""Ranks and running counts that scale to groups of any size.

A window function processes each group in a single task, or the whole table if it is unpartitioned. Here the rows
are range-partitioned instead, counted per partition, and offset by the counts of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.functions.columns import (
    named,
    with_positional_names,
    restore_column_names,
)
from tillgrid.sizing import fits_one_task, num_tasks_for
from tillgrid.sources.workspace import materialize


def add_running_count(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``preceding``, the number of rows before each row in its group, and the group's ``group_size``.

    Rows must be unique on ``within`` and ``order_by``, which sorts ascending. If a ``weight`` column is given,
    each row counts as that many rows (at least 1); otherwise ``preceding`` is the zero-based rank.
    """
    added_columns = {"preceding": "preceding", "group_size": "group_size"}
    return restore_column_names(
        _compute_running_count(df, order_by, within, weight), df, added_columns
    )


def _compute_running_count(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Compute the result of ``add_running_count`` with the input columns renamed by position."""
    renamed_df, to_positional = with_positional_names(df)
    order_by = list(map(to_positional, order_by))
    within = list(map(to_positional, within))
    count = F.col(to_positional(weight)) if weight else F.lit(1)
    if fits_one_task(renamed_df):
        return renamed_df.withColumns(
            {
                "preceding": _preceding_sum(count, within, order_by),
                "group_size": _group_total(count, within),
            }
        )

    # Range boundaries are sampled, so materialize the partition ids to keep them consistent across both uses.
    partitioned_df = materialize(
        renamed_df.repartitionByRange(*within, *order_by).withColumn(
            "part", F.spark_partition_id()
        )
    )
    segment_keys = [*within, "part"]
    # Only groups that span a partition boundary need an offset, so there are at most two rows per partition.
    offsets_df = (
        partitioned_df.groupBy(segment_keys)
        .agg(F.sum(count).alias("size"))
        .withColumns(
            {
                "shift": _preceding_sum(F.col("size"), within, ["part"]),
                "whole": _group_total(F.col("size"), within),
            }
        )
        .filter(F.col("whole") != F.col("size"))
        .select(F.struct(*segment_keys).alias("piece"), "shift", "whole")
    )
    local_counts_df = partitioned_df.repartitionById(
        num_tasks_for(partitioned_df), "part"
    ).withColumns(
        {
            "piece": F.struct(*segment_keys),
            "preceding": _preceding_sum(count, segment_keys, order_by),
            "size": _group_total(count, segment_keys),
        }
    )
    return local_counts_df.join(F.broadcast(offsets_df), "piece", "left").select(
        *renamed_df.columns,
        (F.col("preceding") + F.zeroifnull("shift")).alias("preceding"),
        F.coalesce("whole", "size").alias("group_size"),
    )


def add_rank(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based rank in its group as ``output_column``. Rows must be unique on ``within`` and ``order_by``."""
    return restore_column_names(
        _compute_running_count(df, order_by, within), df, {output_column: "preceding"}
    )


def exact_median(
    df: DataFrame, value_column: str, within: Sequence[str], output_column: str
) -> DataFrame:
    """Return the median of ``value_column`` per group, ignoring nulls and averaging the middle two for an even count."""
    keys = [f"key_{position}" for position in range(len(within))]
    values_df = (
        df.select(*map(named, within), named(value_column))
        .toDF(*keys, "value")
        .filter(F.col("value").isNotNull())
    )
    ranked_df = add_running_count(
        values_df.groupBy(*keys, "value").count(), ["value"], keys, "count"
    )
    first_rank = F.col("preceding")
    last_rank = F.col("preceding") + F.col("count") - 1
    group_size = F.col("group_size")
    middle_df = ranked_df.filter(
        (2 * first_rank <= group_size) & (2 * last_rank >= group_size - 2)
    )
    return (
        middle_df.groupBy(*keys)
        .agg(F.min("value") / 2 + F.max("value") / 2)
        .toDF(*within, output_column)
    )


def top_n_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_column``.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(F.col(output_column) <= n)


def _preceding_sum(
    count: Column, within: Sequence[str], order_by: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(count).over(running_window) - count


def _group_total(count: Column, within: Sequence[str]) -> Column:
    return F.sum(count).over(Window.partitionBy(*within))
