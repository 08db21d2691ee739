"""Ingest delivered CSV files of sales and catalog changes.

A landing folder holds one sub-folder ``file_id=<n>`` per delivery, with one or more CSV files that each
start with a header. Deliveries come from external sources, so a malformed line must neither fail the load
nor be silently coerced: each line is read whole, validated against a strict grammar, and only then split
into typed fields. A line that fails validation is kept verbatim in ``bad_line``. So is every line of a file
that does not start with the expected header, since its schema is unknown.

Spark's CSV reader drops whitespace-only lines and truncates others, so the files are read as text. A lazy
read validates headers in a separate lightweight pass; a load reads each file once and validates them on the
materialized copy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.numeric import total
from tillgrid.model import CATEGORY, ITEM, ITEM_NAME, MONTH, PRICE, SHOP, UNITS
from tillgrid.operators.duplicates import COPY_COUNT, expand_duplicates
from tillgrid.sources.csv import null_if_missing
from tillgrid.sources.listing import FILE, batched_listing, list_files
from tillgrid.sources.workspace import materialize, materialize_with_metrics

FILE_ID = "file_id"
LINE_NO = "line_no"
LINE = "line_text"
BAD_LINE = "bad_line"
POSITION = "position"

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'

_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


@dataclass(frozen=True)
class DeliveryLayout:
    """The schema of a delivery type: field names mapped to Spark types, and whether fields may be quoted."""

    fields: dict[str, str]
    quoted: bool = False

    @property
    def header(self) -> str:
        return ",".join(self.fields)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {spark_type}" for name, spark_type in self.fields.items()
        )

    @property
    def grammar(self) -> str:
        """A regular expression for a well-formed line, with one capture group per field."""
        return (
            r"\A"
            + ",".join(
                f"({self._field_grammar(spark_type)})"
                for spark_type in self.fields.values()
            )
            + r"\z"
        )

    def _field_grammar(self, spark_type: str) -> str:
        if spark_type == "string":
            return (
                f"{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN}"
                if self.quoted
                else _UNQUOTED_FIELD_PATTERN
            )
        number_pattern = (
            f"(?:{INTEGER_PATTERN if spark_type == 'bigint' else DECIMAL_PATTERN}|NA|)"
        )
        return f'"{number_pattern}"|{number_pattern}' if self.quoted else number_pattern


SALES_LAYOUT = DeliveryLayout(
    {MONTH: "bigint", SHOP: "bigint", ITEM: "bigint", PRICE: "double", UNITS: "double"}
)
ITEM_LAYOUT = DeliveryLayout(
    {ITEM_NAME: "string", ITEM: "bigint", CATEGORY: "bigint"}, quoted=True
)


def parse_lines(
    lines: DataFrame, layout: DeliveryLayout, is_readable: Column | bool = True
) -> DataFrame:
    """Add the typed fields of ``layout`` and ``bad_line`` to a batch or stream of ``line_text``.

    All fields are null if a line is malformed or ``is_readable`` is false; otherwise ``bad_line`` is null.
    """
    line = F.col(LINE)
    fields = F.when(
        line.rlike(layout.grammar) & is_readable, _split_fields(line, layout)
    )
    # Exploding a single-element array stops the optimizer from inlining the regex match into every downstream filter.
    tokenized = lines.withColumn("tokens", F.explode(F.array(fields)))
    raw_values = {
        name: null_if_missing(F.get("tokens", index))
        for index, name in enumerate(layout.fields)
    }
    values = {
        name: raw_values[name].try_cast(spark_type)
        for name, spark_type in layout.fields.items()
    }
    bigint_range_checks = (
        raw_values[name].isNull() | values[name].isNotNull()
        for name, spark_type in layout.fields.items()
        if spark_type == "bigint"
    )
    validated = tokenized.withColumn(
        "well_formed", reduce(and_, bigint_range_checks, F.col("tokens").isNotNull())
    )
    return validated.select(
        *lines.columns,
        *(
            F.when(F.col("well_formed"), value).alias(name)
            for name, value in values.items()
        ),
        F.when(~F.col("well_formed"), line).alias(BAD_LINE),
    )


def _split_fields(line: Column, layout: DeliveryLayout) -> Column:
    if not layout.quoted:
        return F.split(line, ",")
    groups = range(1, len(layout.fields) + 1)
    return F.array(
        *(_unquote(F.regexp_extract(line, layout.grammar, group)) for group in groups)
    )


def _unquote(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def _extract_file_id(path_col: str) -> Column:
    return (
        F.substring_index(F.substring_index(path_col, f"/{FILE_ID}=", -1), "/", 1)
        .try_cast("bigint")
        .alias(FILE_ID)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Strip line endings from a text source and add each line's file id, file path and split offset."""
    line = F.col("value")
    return text_df.select(
        _extract_file_id("_metadata.file_path"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias(LINE),
        F.col("_metadata.file_path").alias(FILE),
        F.col("_metadata.file_block_start").alias("split"),
    )


def _read_raw_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    with batched_listing(spark):
        return _with_file_metadata(
            spark.read.options(**_TEXT_READ_OPTIONS).format("text").load(paths)
        )


def _number_lines(raw_lines: DataFrame, layout: DeliveryLayout) -> DataFrame:
    is_header = F.col(LINE) == layout.header
    is_data = ~is_header & (F.col(LINE) != "")
    return raw_lines.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "is_header": is_header,
            "is_data": is_data,
        }
    )


def _find_header_anomalies(numbered_lines: DataFrame) -> DataFrame:
    """Return the files that do not start with the header (flagged ``refused``) or that repeat it."""
    first_split_row = F.when(F.col("split") == 0, F.col("row"))
    starts_with_header = F.min(first_split_row).eqNullSafe(
        F.min(F.when(F.col("is_header"), first_split_row))
    )
    header_stats = numbered_lines.groupBy(FILE_ID, FILE).agg(
        (~starts_with_header).alias("refused"),
        (F.count_if("is_header") - starts_with_header.cast("int")).alias(COPY_COUNT),
    )
    return header_stats.filter(F.col("refused") | (F.col(COPY_COUNT) > 0))


def _filter_data_lines(
    numbered_lines: DataFrame, header_anomalies: DataFrame, layout: DeliveryLayout
) -> DataFrame:
    """Drop empty lines and each file's leading header, and add a ``readable`` flag to the remaining lines."""
    lines = numbered_lines.filter("is_data").join(
        header_anomalies.select(FILE, "refused"), FILE, "left"
    )
    # The filter drops every line matching the header. Add back those that are not a first line, to count as malformed.
    extra_headers = expand_duplicates(header_anomalies).withColumns(
        {LINE: F.lit(layout.header), "readable": F.lit(False)}
    )
    is_readable = ~F.col("refused").eqNullSafe(True)
    return lines.withColumn("readable", is_readable).unionByName(
        extra_headers, allowMissingColumns=True
    )


def parse_deliveries(
    raw_lines: DataFrame, layout: DeliveryLayout, with_position: bool = False
) -> DataFrame:
    """Parse raw lines of whole files, such as a ``stream_deliveries`` micro-batch, into ``read_deliveries`` rows."""
    numbered_lines = _number_lines(raw_lines, layout)
    parsed = parse_lines(
        _filter_data_lines(
            numbered_lines, materialize(_find_header_anomalies(numbered_lines)), layout
        ),
        layout,
        F.col("readable"),
    )
    position = F.struct(
        F.length(FILE).alias("name_length"), FILE, "split", "row"
    ).alias(POSITION)
    return parsed.select(
        FILE_ID, LINE, *([position] if with_position else []), *layout.fields, BAD_LINE
    )


def read_deliveries(
    spark: SparkSession,
    landing_path: str | list[str],
    layout: DeliveryLayout,
    with_position: bool = False,
) -> DataFrame:
    """Return one row per data line in ``landing_path``: ``file_id``, ``line_text``, typed fields and ``bad_line``.

    Headers and empty lines are skipped, and large files are split across tasks. ``with_position`` adds
    a ``position`` sort key that restores the original order of the well-formed lines within a delivery.
    """
    return parse_deliveries(_read_raw_lines(spark, landing_path), layout, with_position)


class DeliveryLoadResult(NamedTuple):
    """The materialized ``lines`` with their ``file``, the ``malformed`` line count, and the requested metric values."""

    lines: DataFrame
    malformed: int
    measured: list


def load_deliveries(
    spark: SparkSession,
    paths: str | list[str],
    layout: DeliveryLayout,
    *metrics: Column,
) -> DeliveryLoadResult:
    """Like ``read_deliveries``, but read a folder or a list of files once and materialize it in columnar form.

    ``metrics`` are aggregate expressions that ignore malformed lines. They are collected during materialization
    and need a separate scan only if a file does not start with the header.
    """
    parsed = parse_lines(_number_lines(_read_raw_lines(spark, paths), layout), layout)
    is_malformed = F.col(BAD_LINE).isNotNull()
    is_readable = F.col("readable")
    materialized, (malformed_count, *metric_values) = materialize_with_metrics(
        parsed, F.count_if(is_malformed & F.col("is_data")), *metrics
    )
    header_anomalies, (rejected_file_count, extra_header_count) = (
        materialize_with_metrics(
            _find_header_anomalies(materialized),
            F.count_if("refused"),
            total(COPY_COUNT),
        )
    )
    lines = _filter_data_lines(materialized, header_anomalies, layout).select(
        FILE_ID,
        FILE,
        LINE,
        *(F.when(is_readable, F.col(name)).alias(name) for name in layout.fields),
        F.when(is_readable, F.col(BAD_LINE)).otherwise(F.col(LINE)).alias(BAD_LINE),
    )
    if not rejected_file_count:
        return DeliveryLoadResult(
            lines, malformed_count + extra_header_count, metric_values
        )
    malformed_count, *metric_values = lines.agg(
        F.count_if(is_malformed), *metrics
    ).first()
    return DeliveryLoadResult(lines, malformed_count, metric_values)


def stream_deliveries(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw lines of files as they arrive. Each micro-batch holds whole files, for ``parse_deliveries``."""
    reader = spark.readStream.options(**_TEXT_READ_OPTIONS).format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with batched_listing(spark):
        return _with_file_metadata(reader.load(landing_path))


def list_deliveries(spark: SparkSession, landing_path: str) -> DataFrame:
    """List the files in ``landing_path`` without opening them. ``file_id`` is null outside a delivery folder."""
    return list_files(spark, landing_path).select(_extract_file_id(FILE), "*")
