"""Downcast numeric columns to the narrowest types that can hold their values.

A type qualifies only if the values lie strictly within its bounds, so a column containing 127 needs int16. Floats
are checked by range only. Spark has no half-precision type, so a float16 column is stored as a 32-bit float.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from tillgrid.functions.columns import first_matching_label, named
from tillgrid.functions.numeric import FLOAT16_MAX, FLOAT32_MAX, replace_nan_with_null
from tillgrid.operators.profiling import column_types, numeric_columns
from tillgrid.sources.workspace import literal_table


@dataclass(frozen=True)
class NumericType:
    spark_type: str
    width: int
    low: float
    high: float


# Ordered narrowest first. Each entry gives the backing Spark type, its width in bytes, and the value bounds.
INTEGER_TYPES = {
    "int8": NumericType("tinyint", 1, -(2**7), 2**7 - 1),
    "int16": NumericType("smallint", 2, -(2**15), 2**15 - 1),
    "int32": NumericType("int", 4, -(2**31), 2**31 - 1),
    "int64": NumericType("bigint", 8, -(2**63), 2**63 - 1),
}
FLOAT_TYPES = {
    "float16": NumericType("float", 4, -FLOAT16_MAX, FLOAT16_MAX),
    "float32": NumericType("float", 4, -FLOAT32_MAX, FLOAT32_MAX),
    "float64": NumericType("double", 8, float("-inf"), float("inf")),
}
NUMERIC_TYPES = {**INTEGER_TYPES, **FLOAT_TYPES}

_TYPE_CHOICES_SCHEMA = "array<struct<column_name:string,source_type:string,min_value:double,max_value:double,narrow_type:string>>"


def narrowest_integer(low: Column, high: Column, otherwise: str = "int64") -> Column:
    """Return the name of the narrowest integer type whose range strictly contains ``low`` and ``high``."""
    return _narrowest_type(INTEGER_TYPES, low, high, otherwise)


def narrowest_float(low: Column, high: Column) -> Column:
    """Return the name of the narrowest float type whose range strictly contains ``low`` and ``high``, else float64."""
    return _narrowest_type(FLOAT_TYPES, low, high, "float64")


def _narrowest_type(
    types: Mapping[str, NumericType], low: Column, high: Column, otherwise: str
) -> Column:
    type_name = first_matching_label(
        (name, (low > dtype.low) & (high < dtype.high)) for name, dtype in types.items()
    )
    return F.coalesce(type_name, F.lit(otherwise))


def choose_types(table: DataFrame) -> DataFrame:
    """Return one row with the ``row_count`` and, in ``choices``, the min, max and chosen type of each numeric column."""
    return replace_nan_with_null(table).agg(
        F.count("*").alias("row_count"), type_choices(table).alias("choices")
    )


def type_choices(table: DataFrame) -> Column:
    """Build the ``choices`` aggregate for the schema of ``table``. The aggregated rows must not contain NaN."""
    types = column_types(table)

    def build_choice(name: str) -> Column:
        low = F.min(named(name))
        high = F.max(named(name))
        source_type = types[name]
        if source_type == "int8":
            narrow_type = F.lit(source_type)
        elif source_type in INTEGER_TYPES:
            narrow_type = narrowest_integer(low, high, otherwise=source_type)
        else:
            narrow_type = narrowest_float(low, high)
        return F.struct(
            F.lit(name),
            F.lit(source_type),
            low.cast("double"),
            high.cast("double"),
            narrow_type,
        )

    return F.array(*map(build_choice, numeric_columns(table))).cast(
        _TYPE_CHOICES_SCHEMA
    )


def type_report(choices_df: DataFrame) -> DataFrame:
    """Explode the result of ``choose_types`` into one row per numeric column."""
    return choices_df.select(F.inline("choices"))


def estimate_memory_footprint(choices_df: DataFrame) -> DataFrame:
    """Estimate the size of the numeric columns (row count times width) before and after applying ``choose_types``."""
    widths = F.create_map(
        *(
            F.lit(item)
            for name, dtype in NUMERIC_TYPES.items()
            for item in (name, dtype.width)
        )
    )

    def estimate_bytes(type_field: str) -> Column:
        row_width = F.aggregate(
            "choices", F.lit(0), lambda acc, choice: acc + widths[choice[type_field]]
        )
        return F.col("row_count") * row_width

    bytes_before = estimate_bytes("source_type")
    bytes_after = estimate_bytes("narrow_type")
    return choices_df.select(
        "row_count",
        bytes_before.alias("bytes_before"),
        bytes_after.alias("bytes_after"),
        F.try_divide(100.0 * (bytes_before - bytes_after), bytes_before).alias(
            "percent_saved"
        ),
    )


def cast_numeric_columns(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns in ``types`` to the named numeric types, leaving other columns unchanged."""
    return table.withColumns(
        {
            name: named(name).cast(NUMERIC_TYPES[dtype].spark_type)
            for name, dtype in types.items()
        }
    )


@dataclass(frozen=True)
class NarrowingResult:
    """The downcast table, the type name chosen for each numeric column, and the result of ``choose_types``."""

    table: DataFrame
    types: dict[str, str]
    chosen: DataFrame


def observe_extremes(table: DataFrame, observation: Observation) -> DataFrame:
    """Replace NaN with null and attach ``observation``, so that writing the result collects the metrics ``narrow`` needs.

    Types are chosen later because an observation would recompute each min and max for every reference in ``type_choices``.
    """
    columns = numeric_columns(table)
    extremes = (
        F.struct(*(agg_function(named(name)).alias(name) for name in columns))
        for agg_function in (F.min, F.max)
    )
    return replace_nan_with_null(table).observe(
        observation, F.count("*").alias("rows"), F.array(*extremes).alias("extremes")
    )


def narrow(
    table: DataFrame,
    min_types: Mapping[str, str] | None = None,
    seen: Observation | None = None,
) -> NarrowingResult:
    """Profile ``table`` in one pass and downcast it to the narrowest types.

    ``min_types`` sets the narrowest allowed type per column, which keeps a declared schema stable when a batch
    contains only small values, or none. The profiling pass is skipped if ``seen`` holds the ``observe_extremes``
    metrics from writing these rows, unless more columns have become numeric since.
    """
    columns = numeric_columns(table)
    metrics = seen.get if seen else None
    if metrics and columns and list(metrics["extremes"][0].asDict()) == columns:
        schema = table.select(*map(named, columns)).schema.toNullable()
        profile_df = choose_types(
            literal_table(table.sparkSession, metrics["extremes"], schema).coalesce(1)
        )
        row_count, choices = metrics["rows"], profile_df.first().choices
    else:
        profile_df = choose_types(table)
        row_count, choices = profile_df.first()
    choices = [
        {**choice.asDict(), "narrow_type": _apply_type_floor(choice, min_types or {})}
        for choice in choices
    ]
    types = {choice["column_name"]: choice["narrow_type"] for choice in choices}
    choices_df = literal_table(
        table.sparkSession, [(row_count, choices)], profile_df.schema
    )
    return NarrowingResult(cast_numeric_columns(table, types), types, choices_df)


def _apply_type_floor(choice: Row, min_types: Mapping[str, str]) -> str:
    type_family = list(
        INTEGER_TYPES if choice.narrow_type in INTEGER_TYPES else FLOAT_TYPES
    )
    min_type = min_types.get(choice.column_name)
    if min_type not in type_family:
        return choice.narrow_type
    return (
        min_type
        if choice.max_value is None
        else max(choice.narrow_type, min_type, key=type_family.index)
    )
