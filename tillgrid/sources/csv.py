"""Read and write CSV tables: UTF-8, a header row, fields quoted with '"', inner quotes doubled, no trimming."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.errors import WrongTypeError
from tillgrid.functions.columns import named, quoted
from tillgrid.session import log
from tillgrid.sizing import fits_one_split, split_bytes
from tillgrid.sources.listing import FILE, list_files
from tillgrid.sources.records import split_records
from tillgrid.sources.workspace import materialize

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MISSING_MARKERS = ["", "NA"]
CORRUPT_RECORD = "_ragged_line"
MALFORMED_LINE_SCHEMA = f"{FILE} string, line_text string"

# A Unicode noncharacter. Using it as nullValue makes only empty unquoted fields null, while "" stays an empty string.
_NULL_SENTINEL = "\uffff"


def null_if_missing(field: Column) -> Column:
    """Return null if ``field`` is one of ``MISSING_MARKERS``, otherwise its value."""
    return F.when(~field.isin(MISSING_MARKERS), field)


def read_fields(
    spark: SparkSession,
    paths: str | list[str],
    multi_line: bool = False,
    check_headers: bool = True,
    keep_ragged: bool = False,
) -> DataFrame:
    """Read CSV files that share a header as string columns. A wrong field count or header mismatch fails the read.

    ``multi_line`` allows line breaks inside quotes. Files larger than one split are then split into records first,
    which requires a copy but keeps the read parallel. With ``keep_ragged``, a wrong field count does not fail the
    read; the line's file and text go in a trailing ``CORRUPT_RECORD`` column instead. Spark only checks the field
    count when all columns are used.
    """
    mode_options = (
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}
        if keep_ragged
        else {"mode": "FAILFAST"}
    )
    options = {**CSV_OPTIONS, "nullValue": _NULL_SENTINEL, **mode_options}
    extra_names = [CORRUPT_RECORD] if keep_ragged else []
    read = partial(
        spark.read.options(**options).csv,
        paths,
        multiLine=multi_line,
        enforceSchema=not check_headers,
    )
    df = read()
    names = df.columns
    needs_splitting = (
        multi_line and not fits_one_split(df) and _has_large_file(spark, paths)
    )
    if keep_ragged:
        df = read(_string_schema([*names, CORRUPT_RECORD])).withColumn(
            CORRUPT_RECORD,
            _with_source_file(F.col(CORRUPT_RECORD), "_metadata.file_path"),
        )
    if not needs_splitting:
        return df
    if (records := split_records(spark, paths)) is None:
        log.warning(
            "stray or unclosed quotes in %s: each file has to be read by one task",
            paths,
        )
        return df

    positional_names = [f"field_{position}" for position in range(len(names))]
    parsed = records.withColumn(
        "fields",
        F.from_csv(
            "record",
            _string_schema(positional_names + extra_names),
            options | {"header": False},
        ),
    )
    values = [F.col("fields")[name] for name in positional_names]
    header_matches = F.lower(F.concat_ws(",", *values)) == F.lower(
        F.lit(",".join(names).removeprefix("\ufeff"))
    )
    header_error = F.raise_error(
        F.format_string("the header of %s differs from that of the other files", FILE)
    )
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(header_matches | (not check_headers), False)
        .otherwise(header_error)
    )
    corrupt_record_cols = [
        _with_source_file(F.col("fields")[name], FILE) for name in extra_names
    ]
    return (
        parsed.filter(is_data)
        .select(*values, *corrupt_record_cols)
        .toDF(*names, *extra_names)
    )


def _string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in names)


def _with_source_file(line: Column, file_col: str) -> Column:
    return F.when(
        line.isNotNull(),
        F.struct(F.col(file_col), line).cast(f"struct<{MALFORMED_LINE_SCHEMA}>"),
    )


def _has_large_file(spark: SparkSession, paths: str | list[str]) -> bool:
    return (
        not list_files(spark, paths)
        .filter(F.col("length") > split_bytes(spark))
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    numeric_types: Mapping[str, str],
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder in one pass, matching columns by header name regardless of order or case.

    Columns in ``numeric_types`` are cast to that Spark type, with empty and NA as null; the others remain
    unchanged strings. A wrong field count or an invalid number fails the read. ``multi_line`` allows
    line breaks inside quotes, as in ``read_fields``.
    """
    raw = read_fields(spark, path, multi_line)
    return raw.select(
        *(
            (
                _strict_cast(name, numeric_types[name.lower()]).alias(name.lower())
                if name.lower() in numeric_types
                else named(name)
            )
            for name in raw.columns
        )
    )


def load_csv(
    spark: SparkSession,
    path: str,
    numeric_types: Mapping[str, str],
    multi_line: bool = False,
    observe: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Materialize the result of ``read_csv`` in columnar form, so that the CSV is parsed only once.

    Raises ``WrongTypeError`` if a field cannot be cast to its column's numeric type. ``observe`` may attach metrics
    to the parsed rows, which are collected during materialization without an extra pass.
    """
    try:
        parsed = read_csv(spark, path, numeric_types, multi_line)
        return materialize(observe(parsed) if observe else parsed)
    except SparkRuntimeException as error:
        if error_match := re.search(
            r"column '(.+?)' must be \w+ but holds '.*'", str(error)
        ):
            raise WrongTypeError(error_match[0], "type", error_match[1]) from error
        raise


def _strict_cast(name: str, spark_type: str) -> Column:
    field = null_if_missing(named(name))
    error_message = F.format_string(
        "column '%s' must be %s but holds '%s'", F.lit(name), F.lit(spark_type), field
    )
    return F.coalesce(
        field.try_cast(spark_type),
        F.when(field.isNotNull(), F.raise_error(error_message)),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files that round-trip losslessly through ``read_csv``."""
    df.write.options(**CSV_OPTIONS).csv(path)
