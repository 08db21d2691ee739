"""Collapse duplicate rows into distinct rows with counts, and expand them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.columns import named
from tillgrid.functions.numeric import replace_nan_with_null
from tillgrid.sizing import aggregate_by, max_tasks

COPY_COUNT = "_copies"
COPIES_PER_PIECE = 100_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count. Nulls compare equal, and NaN is treated as null."""
    return aggregate_by(
        replace_nan_with_null(df),
        list(map(named, df.columns)),
        F.count("*").alias(COPY_COUNT),
    )


def expand_duplicates(counts_df: DataFrame, position: str | None = None) -> DataFrame:
    """Invert ``count_duplicates``. Rows with very high counts are expanded across multiple tasks to avoid skew.

    If ``position`` is given, add a column of that name with each copy's zero-based index.
    """
    copy_count = F.col(COPY_COUNT)
    offset = F.col("_first")
    chunks_df = (
        counts_df.filter(copy_count > COPIES_PER_PIECE)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), copy_count - 1, F.lit(COPIES_PER_PIECE))),
        )
        .repartition(max_tasks(counts_df.sparkSession))
        .withColumn(COPY_COUNT, F.least(copy_count - offset, F.lit(COPIES_PER_PIECE)))
    )
    bounded_df = (
        counts_df.filter(copy_count <= COPIES_PER_PIECE)
        .withColumn("_first", F.lit(0))
        .unionByName(chunks_df)
    )
    exploded_df = bounded_df.filter(copy_count > 0).withColumn(
        "_copy", F.explode(F.sequence(offset, offset + copy_count - 1))
    )
    result_df = exploded_df.drop(COPY_COUNT, "_first")
    return (
        result_df.withColumnRenamed("_copy", position)
        if position
        else result_df.drop("_copy")
    )
