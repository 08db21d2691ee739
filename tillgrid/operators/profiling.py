"""Column profiling: types, value ranges and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.columns import named
from tillgrid.functions.numeric import replace_nan_with_null, total

# Maps Spark's integer and float types to the names used in contracts and reports.
NUMERIC_TYPE_NAMES = {
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "bigint": "int64",
    "float": "float32",
    "double": "float64",
}

ValueRange = tuple[float | None, float | None]


def column_types(table: DataFrame) -> dict[str, str]:
    """Return each column's type name: int8 to float64 for integers and floats, Spark's own name otherwise."""
    return {name: NUMERIC_TYPE_NAMES.get(dtype, dtype) for name, dtype in table.dtypes}


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the integer and float columns, in schema order."""
    return [name for name, dtype in table.dtypes if dtype in NUMERIC_TYPE_NAMES]


def value_ranges(table: DataFrame) -> dict[str, ValueRange]:
    """Return the min and max of each numeric column, or ``(None, None)`` if it has no values."""
    columns = numeric_columns(table)
    if not columns:
        return {}
    min_max_row = (
        replace_nan_with_null(table)
        .agg(*(F.array(F.min(named(name)), F.max(named(name))) for name in columns))
        .first()
    )
    return {
        name: tuple(bounds) for name, bounds in zip(columns, min_max_row, strict=True)
    }


def range_violations(
    table: DataFrame, name: str, bounds: ValueRange
) -> tuple[Column, Column]:
    """Return conditions for a column being below and above its inclusive bounds. Both are null for a null value.

    For a 32-bit float column the bounds are also cast to float, so that a value equal to a bound passes.
    """
    low, high = map(F.lit, bounds)
    if dict(table.dtypes)[name] == "float":
        low, high = low.cast("float"), high.cast("float")
    return named(name) < low, named(name) > high


def profile_columns(table: DataFrame) -> DataFrame:
    """Return row, missing and exact distinct counts per column, plus min, max and negative count for numeric ones.

    Each column is aggregated separately. A columnar table is still read only once, and this is far cheaper
    than multiple distinct counts in one aggregation, which replicates every row once per column.
    """
    numeric_names = numeric_columns(table)
    cleaned_df = replace_nan_with_null(table)
    value = F.col("value")

    def profile_column(name: str) -> DataFrame:
        numeric_value = value if name in numeric_names else F.lit(None).cast("double")
        value_counts_df = cleaned_df.groupBy(named(name).alias("value")).count()
        return value_counts_df.agg(
            F.lit(name).alias("column_name"),
            total("count").alias("row_count"),
            total("count", value.isNull()).alias("missing"),
            F.count(value).alias("distinct_values"),
            F.min(numeric_value).cast("double").alias("min_value"),
            F.max(numeric_value).cast("double").alias("max_value"),
            F.when(
                F.lit(name in numeric_names), total("count", numeric_value < 0)
            ).alias("negative"),
        )

    return reduce(DataFrame.unionByName, map(profile_column, table.columns))


def profile_against_ranges(
    table: DataFrame, ranges: Mapping[str, ValueRange], group_by: str
) -> DataFrame:
    """Profile each column in ``ranges`` against its bounds, per value of ``group_by``. Supports streaming input."""

    def profile_column(name: str) -> Column:
        column = named(name)
        is_below, is_above = range_violations(table, name, ranges[name])
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("missing"),
            F.count_if(is_below).alias("below"),
            F.count_if(is_above).alias("above"),
            F.count_if(column < 0).alias("negative"),
            F.min(column).cast("double").alias("min_value"),
            F.max(column).cast("double").alias("max_value"),
        )

    profiles_df = (
        replace_nan_with_null(table)
        .groupBy(group_by)
        .agg(F.array(*map(profile_column, ranges)).alias("columns"))
    )
    return profiles_df.select(group_by, F.inline("columns"))
