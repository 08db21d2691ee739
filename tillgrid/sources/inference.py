"""Schema inference for CSV files whose columns may differ from file to file.

A lightweight pass groups the files by header. Spark's reader parses each group with its own header, and the groups
are unioned by column name. Fields are written to Parquet as strings, and the same write collects the statistics used
to infer types. The number of jobs therefore depends only on the number of layouts, and no line is parsed twice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.errors import BadValueError
from tillgrid.functions.columns import named
from tillgrid.operators.narrowing import FLOAT_TYPES, INTEGER_TYPES, NUMERIC_TYPES
from tillgrid.session import run_in_parallel
from tillgrid.sources.csv import (
    CORRUPT_RECORD,
    MALFORMED_LINE_SCHEMA,
    read_fields,
    null_if_missing,
)
from tillgrid.sources.headers import group_files_by_header
from tillgrid.sources.listing import batched_listing
from tillgrid.sources.workspace import literal_table, materialize_with_metrics

TEXT_TYPE = "string"

# Field kinds in promotion order: a column takes the highest kind among its fields. ENDLESS_INTEGER overflows 64 bits.
MISSING, INTEGER, ENDLESS_INTEGER, DECIMAL, TEXT = range(5)

_NAN_MARKERS = ["NaN", "nan"]
_INTEGER_PATTERN = r"\A\s*+[-+]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[-+]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?|(?i:inf|infinity))\s*+\z"


class ColumnStats(NamedTuple):
    """Type inference statistics for a column: its kind, non-missing, numeric and negative counts, and min and max."""

    kind: int = MISSING
    fields: int = 0
    numbers: int = 0
    negative: int = 0
    low: float | None = None
    high: float | None = None

    def joined(self, other: ColumnStats) -> ColumnStats:
        """Merge these statistics with those of another set of rows."""
        bounds = [
            value
            for value in (self.low, self.high, other.low, other.high)
            if value is not None
        ]
        counts = (
            self.fields + other.fields,
            self.numbers + other.numbers,
            self.negative + other.negative,
        )
        return ColumnStats(
            max(self.kind, other.kind),
            *counts,
            min(bounds, default=None),
            max(bounds, default=None),
        )

    @property
    def narrow_type(self) -> str:
        """The narrowest type that strictly contains the values. Integers over 64 bits stay strings to keep precision."""
        if self.kind in (ENDLESS_INTEGER, TEXT):
            return TEXT_TYPE
        if self.kind == MISSING:
            return "float64"
        candidates = INTEGER_TYPES if self.kind == INTEGER else FLOAT_TYPES
        fitting_types = (
            name
            for name, dtype in candidates.items()
            if dtype.low < self.low and self.high < dtype.high
        )
        return next(fitting_types, list(candidates)[-1])


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed CSV ``fields`` materialized as strings, with the ``row_count`` and per-column statistics in ``evidence``.

    Quarantined malformed lines are held in ``ragged`` and excluded from both the row count and the statistics.
    """

    fields: DataFrame
    row_count: int
    evidence: dict[str, ColumnStats]
    ragged: DataFrame
    ragged_count: int

    def typed(self, types: Mapping[str, str]) -> DataFrame:
        """Select and cast the columns in ``types``, using its names and order. Columns found in no file are null."""
        available = {name.lower(): named(name) for name in self.fields.columns}
        fields = {
            name: available.get(name.lower(), F.lit(None).cast("string"))
            for name in types
        }
        return self.fields.select(
            *(
                _cast_field(field, types[name]).alias(name)
                for name, field in fields.items()
            )
        )


def infer_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV file, or all files under a folder, as one DataFrame. See ``parse_files`` for how columns are matched.

    Integer columns become int, or bigint if needed, and other numeric columns become double. The rest stay strings.
    """
    parsed = parse_files(spark, path, multi_line)
    promotions = {
        "int8": "int32",
        "int16": "int32",
        "float16": "float64",
        "float32": "float64",
    }
    narrow_types = {name: stats.narrow_type for name, stats in parsed.evidence.items()}
    return parsed.typed(
        {
            name: promotions.get(type_name, type_name)
            for name, type_name in narrow_types.items()
        }
    )


def parse_files(
    spark: SparkSession,
    paths: str | list[str],
    multi_line: bool = False,
    renames: Mapping[str, str] | None = None,
    set_aside_ragged: bool = False,
) -> ParsedFiles:
    """Parse all files under ``paths``, matching each file's columns by header name, regardless of order and case.

    Columns are named and ordered as they first appear in path order, and are null for files that lack them.
    ``renames`` maps header names to target column names. Empty fields and NA are treated as missing, as is NaN in
    numeric columns. Blank lines and files are skipped. A line whose field count differs from its header's is
    malformed: it is quarantined if ``set_aside_ragged`` is set, and raises ``BadValueError`` otherwise.
    """
    with batched_listing(spark):
        options = {
            "multi_line": multi_line,
            "check_headers": multi_line,
            "keep_ragged": set_aside_ragged,
        }
        layout_dfs = run_in_parallel(
            spark,
            partial(read_fields, spark, **options),
            group_files_by_header(spark, paths),
        )
    if not layout_dfs:
        return ParsedFiles(
            spark.range(0).select(),
            0,
            {},
            literal_table(spark, [], MALFORMED_LINE_SCHEMA),
            0,
        )
    renamed_dfs = (_rename_columns(df, renames or {}) for df in layout_dfs)
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), renamed_dfs
    )
    if set_aside_ragged:
        return _materialize_with_stats(
            union_df, union_df.drop(CORRUPT_RECORD).columns, F.col(CORRUPT_RECORD)
        )
    try:
        return _materialize_with_stats(
            union_df,
            union_df.columns,
            F.lit(None).cast(f"struct<{MALFORMED_LINE_SCHEMA}>"),
        )
    except Py4JJavaError as error:
        if file_match := re.search(
            r"reading file (\S+)\..*MALFORMED_RECORD", str(error), re.DOTALL
        ):
            raise BadValueError(
                f"a line of {file_match[1]} does not fit its header", "malformed", "*"
            ) from error
        raise


def _rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    name_mapping = {source.lower(): target for source, target in renames.items()}
    names = [name_mapping.get(name.lower(), name) for name in df.columns]
    for name, count in Counter(map(str.lower, names)).items():
        if count > 1:
            raise BadValueError(
                f"{count} columns of one header stand for '{name}'", "malformed", name
            )
    return df.toDF(*names)


def _materialize_with_stats(
    df: DataFrame, columns: Sequence[str], corrupt_record: Column
) -> ParsedFiles:
    """Materialize ``columns`` and collect their statistics in one pass, separating out rows with a ``corrupt_record``."""
    names = [f"column_{index}" for index in range(len(columns))]
    aliased_df = df.select(
        *(F.when(corrupt_record.isNull(), named(name)) for name in columns),
        corrupt_record,
    ).toDF(*names, "ragged")
    kind_cols = {f"kind_{name}": _classify_field(F.col(name)) for name in names}
    number_cols = {
        f"number_{name}": F.when(
            F.col(f"kind_{name}").between(INTEGER, DECIMAL),
            F.col(name).try_cast("double"),
        )
        for name in names
    }
    metrics = (
        _aggregate_column_stats(
            F.col(name), F.col(f"kind_{name}"), F.col(f"number_{name}")
        )
        for name in names
    )
    classified_df = aliased_df.withColumns(kind_cols).withColumns(number_cols)
    is_valid = F.col("ragged").isNull()
    counts = F.count_if(is_valid), F.count_if(~is_valid)
    stored_df, (valid_count, malformed_count, *stats_rows) = materialize_with_metrics(
        classified_df, *counts, *metrics, columns=aliased_df.columns
    )
    column_stats = {
        name: ColumnStats(*values)
        for name, values in zip(columns, stats_rows, strict=True)
    }
    fields_df = stored_df.filter(is_valid).select(names).toDF(*columns)
    return ParsedFiles(
        fields_df,
        valid_count,
        column_stats,
        stored_df.filter(~is_valid).select("ragged.*"),
        malformed_count,
    )


def infer_numeric_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the string ``columns`` to a numeric type if it has values and all non-missing ones are numbers.

    Uses bigint if all are 64-bit integers, and double if any is a non-integer. All columns are inferred in one pass.
    """
    if not columns:
        return df
    kinds = df.agg(*(F.max(_classify_field(named(name))) for name in columns)).first()
    types = zip(
        columns, map({INTEGER: "int64", DECIMAL: "float64"}.get, kinds), strict=True
    )
    return df.withColumns(
        {
            name: _cast_field(named(name), type_name)
            for name, type_name in types
            if type_name
        }
    )


def _classify_field(field: Column) -> Column:
    return (
        F.when(_null_if_missing_or_nan(field).isNull(), MISSING)
        .when(
            field.rlike(_INTEGER_PATTERN),
            F.when(field.try_cast("bigint").isNull(), ENDLESS_INTEGER).otherwise(
                INTEGER
            ),
        )
        .when(field.rlike(_DECIMAL_PATTERN), DECIMAL)
        .otherwise(TEXT)
    )


def _aggregate_column_stats(field: Column, kind: Column, number: Column) -> Column:
    counts = F.count(null_if_missing(field)), F.count(number), F.count_if(number < 0)
    return F.struct(
        F.coalesce(F.max(kind), F.lit(MISSING)), *counts, F.min(number), F.max(number)
    )


def _null_if_missing_or_nan(field: Column) -> Column:
    return F.when(~field.isin(_NAN_MARKERS), null_if_missing(field))


def _cast_field(field: Column, type_name: str) -> Column:
    if type_name == TEXT_TYPE:
        return null_if_missing(field)
    wide_value = _null_if_missing_or_nan(field).cast(
        "bigint" if type_name in INTEGER_TYPES else "double"
    )
    return wide_value.cast(NUMERIC_TYPES[type_name].spark_type)
