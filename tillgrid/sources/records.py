"""Split multiline CSV files, whose quoted fields contain line breaks, into records in parallel.

A task that starts mid-file cannot know whether it is inside quotes, which is why Spark reads such a file in a single
task. However, only a line with an odd number of quotes toggles the quote state. Those lines are counted per split,
and the sum over earlier splits gives each split's initial state. The lines of each multiline record are then rejoined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgrid.sources.listing import FILE
from tillgrid.sources.workspace import materialize, materialize_with_metrics

# Quoting only begins at the start of a field. Spark's readers would end a record at a lone carriage return or U+FFFF.
_OPEN_FIELD_PATTERN = r'"(?:[^"\uFFFF]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|[^",\r\uFFFF][^,\r\uFFFF]*+|)'
_ENDS_OUTSIDE_QUOTES = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_ENDS_INSIDE_QUOTES = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z"

_SPLIT_KEY = [FILE, "split"]


def split_records(spark: SparkSession, paths: str | list[str]) -> DataFrame | None:
    """Return each non-empty CSV ``record`` as a string, with its ``file`` and an ``is_header`` flag.

    Every line is validated against its computed quote state. Returns None if a stray or unclosed quote makes that
    state unreliable, in which case the files must be read sequentially.
    """
    lines_df = materialize(_read_lines(spark, paths))
    splits_df, (unclosed_count,) = materialize_with_metrics(
        _summarize_splits(lines_df), F.count_if(F.col("in_file") % 2 == 1)
    )
    if unclosed_count:
        return None
    joined_df = lines_df.join(splits_df, _SPLIT_KEY).withColumn(
        "is_header", F.col("row").eqNullSafe(F.col("header_row"))
    )
    is_simple_split = F.col("all_whole") & (F.col("carried") % 2 == 0)
    quote_state_df, (mismatch_count,) = materialize_with_metrics(
        _with_quote_state(joined_df.filter(~is_simple_split)),
        F.count_if(~F.col("fits")),
    )
    if mismatch_count:
        return None

    columns = FILE, "is_header", F.col("line").alias("record")
    single_line_df = (
        joined_df.filter(is_simple_split)
        .select(*columns)
        .union(quote_state_df.filter(F.col("broken").isNull()).select(*columns))
    )
    ordered_lines = F.sort_array(F.collect_list(F.struct("split", "row", "line")))[
        "line"
    ]
    lines_by_record = quote_state_df.filter(F.col("broken").isNotNull()).groupBy(
        FILE, "broken"
    )
    multiline_df = lines_by_record.agg(
        F.bool_or("is_header"), F.array_join(ordered_lines, "\n")
    ).drop("broken")

    # Match Spark's reader: normalize CRLF to LF inside fields if the record itself ends with CRLF.
    record = F.col("record")
    normalized_record = F.when(
        record.endswith("\r"), F.regexp_replace(record, r"\r(\n|\z)", "$1")
    ).otherwise(record)
    return (
        single_line_df.union(multiline_df)
        .withColumn("record", normalized_record)
        .filter(record != "")
    )


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each ``line`` with its position and whether it ``toggles`` the quote state or could be a ``whole`` record."""
    line = F.col("value")
    quote_parity = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2
    return spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias(FILE),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        line.alias("line"),
        quote_parity.alias("toggles"),
        ((quote_parity == 0) & line.rlike(_ENDS_OUTSIDE_QUOTES)).alias("whole"),
        line.isin("", "\r").alias("empty"),
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Per split, count toggles in earlier splits (``carried``) and the file (``in_file``), and find any header row."""
    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(
        F.sum("toggles").alias("in_split"),
        F.bool_and("whole").alias("all_whole"),
        F.min(F.when(~F.col("empty"), F.col("row"))).alias("first_row"),
    )
    preceding_window = (
        Window.partitionBy(FILE)
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits_df.withColumns(
        {
            "carried": F.coalesce(F.sum("in_split").over(preceding_window), F.lit(0)),
            "in_file": F.sum("in_split").over(Window.partitionBy(FILE)),
            "header_row": F.when(
                F.count("first_row").over(preceding_window) == 0, F.col("first_row")
            ),
        }
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add a per-file multiline record ID (``broken``) and whether each line matches its quote state (``fits``)."""
    running_window = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    toggles_after = F.col("after")
    toggles_before = F.col("after") - F.col("toggles")
    requoted_line = F.when(
        _is_inside_quotes(toggles_before), F.concat(F.lit('"'), "line")
    ).otherwise(F.col("line"))
    return lines_df.withColumn(
        "after", F.col("carried") + F.sum("toggles").over(running_window)
    ).select(
        *_SPLIT_KEY,
        "row",
        "line",
        "is_header",
        F.when(
            _is_inside_quotes(toggles_before) | _is_inside_quotes(toggles_after),
            F.shiftright(toggles_before, 1),
        ).alias("broken"),
        F.when(
            _is_inside_quotes(toggles_after), requoted_line.rlike(_ENDS_INSIDE_QUOTES)
        )
        .otherwise(requoted_line.rlike(_ENDS_OUTSIDE_QUOTES))
        .alias("fits"),
    )


def _is_inside_quotes(toggle_count: Column) -> Column:
    return toggle_count % 2 == 1
