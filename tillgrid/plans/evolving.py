"""Incremental CSV ingestion with schema evolution.

The column statistics used for type inference are committed together with the rows. Later runs therefore read only
new files and append their rows, even if they add columns or widen integer types. A full reload happens only if a
file is modified or deleted, if a column's stored values no longer fit its type, or if a stored column is renamed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.errors import BadValueError
from tillgrid.session import log
from tillgrid.sources.arrivals import RUN, find_arrivals
from tillgrid.sources.csv import MALFORMED_LINE_SCHEMA
from tillgrid.sources.inference import TEXT_TYPE, ColumnStats, ParsedFiles, parse_files
from tillgrid.sources.listing import collect_paths
from tillgrid.sources.store import StoredTable
from tillgrid.sources.workspace import literal_table, resolve_output_folder

_REPORT_SCHEMA = """column_name string, narrow_type string, row_count bigint, missing bigint, negative bigint,
    min_value double, max_value double"""


class TableProfile(NamedTuple):
    """Row count and per-column statistics of the loaded data."""

    row_count: int
    columns: dict[str, ColumnStats]

    @classmethod
    def of(cls, table: StoredTable) -> TableProfile:
        row_count, columns = table.fact("profile") or EMPTY_PROFILE
        return cls(
            row_count, {name: ColumnStats(*values) for name, values in columns.items()}
        )

    def joined(self, parsed: ParsedFiles) -> TableProfile:
        columns = dict(self.columns)
        canonical_names = {name.lower(): name for name in self.columns}
        for name, stats in parsed.evidence.items():
            canonical_name = canonical_names.get(name.lower(), name)
            columns[canonical_name] = columns.get(canonical_name, ColumnStats()).joined(
                stats
            )
        return TableProfile(self.row_count + parsed.row_count, columns)

    def is_bound_alike(
        self, old_renames: Mapping[str, str], new_renames: Mapping[str, str]
    ) -> bool:
        """Return whether the source headers resolve to the same columns under both rename mappings."""
        headers = {*map(str.lower, self.columns), *old_renames}
        return all(
            old_renames.get(name, name).lower() == new_renames.get(name, name).lower()
            for name in headers
        )

    @property
    def types(self) -> dict[str, str]:
        return {name: stats.narrow_type for name, stats in self.columns.items()}

    def report(self, spark: SparkSession) -> DataFrame:
        def get_metrics(stats: ColumnStats) -> tuple:
            if stats.narrow_type == TEXT_TYPE:
                return self.row_count - stats.fields, None, None, None
            return self.row_count - stats.numbers, stats.negative, stats.low, stats.high

        rows = [
            (name, stats.narrow_type, self.row_count, *get_metrics(stats))
            for name, stats in self.columns.items()
        ]
        return literal_table(spark, rows, _REPORT_SCHEMA)

    def negative_columns(self) -> dict[str, int]:
        """Return the negative value count of each numeric column that has negative values."""
        numeric_stats = {
            name: stats
            for name, stats in self.columns.items()
            if stats.narrow_type != TEXT_TYPE
        }
        return {
            name: stats.negative
            for name, stats in numeric_stats.items()
            if stats.negative
        }


EMPTY_PROFILE = TableProfile(0, {})


def loaded_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table that ``evolving_csv_ingest`` maintains in ``output``."""
    return StoredTable(spark, f"{output}/loaded_rows")


def read_malformed_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``file`` and ``line_text`` of every malformed line excluded from ``loaded_table``."""
    if runs := loaded_table(spark, output).fact("ragged_runs"):
        return _malformed_lines_table(spark, output).read(runs).drop(RUN)
    return literal_table(spark, [], MALFORMED_LINE_SCHEMA)


def evolving_csv_ingest(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    multi_line: bool = False,
    refuse_negatives: bool = False,
    renames: Mapping[str, str] | None = None,
    set_aside_ragged: bool = False,
) -> DataFrame:
    """Load CSV files with an inferred, evolving schema into one downcast table and return its column profile.

    All rows, missing values and integers are preserved. Columns with negative values are logged in a warning. With
    ``refuse_negatives`` they raise ``BadValueError`` instead, leaving the table unchanged. An empty landing folder
    also leaves the table unchanged.

    ``renames`` maps header names to target column names and persists until a later run provides a new mapping.
    A line with too few or too many fields raises ``BadValueError``. With ``set_aside_ragged`` it is quarantined
    instead (see ``read_malformed_lines``) and excluded from type inference.
    """
    output = resolve_output_folder(spark, output)
    table = loaded_table(spark, output)
    arrivals = find_arrivals(landing, table, f"{output}/loaded_files")
    stored_profile = TableProfile.of(table)
    stored_renames = table.fact("renames") or {}
    renames = (
        stored_renames
        if renames is None
        else {header.lower(): target for header, target in renames.items()}
    )
    can_append = arrivals.only_grown and stored_profile.is_bound_alike(
        stored_renames, renames
    )
    base_profile, pending_files = (
        (stored_profile, arrivals.due)
        if can_append
        else (EMPTY_PROFILE, arrivals.listing)
    )
    if not (paths := collect_paths(pending_files)):
        report = _check_negative_values(spark, stored_profile, refuse_negatives)
        if can_append and renames != stored_renames:
            table.record({"renames": renames})
        return report

    parse = partial(
        parse_files,
        spark,
        multi_line=multi_line,
        renames=renames,
        set_aside_ragged=set_aside_ragged,
    )
    parsed = parse(paths)
    if base_profile.columns and not table.can_widen_to(
        parsed.typed(base_profile.joined(parsed).types).schema
    ):
        base_profile = EMPTY_PROFILE
        parsed = parse(collect_paths(arrivals.listing))
    profile = base_profile.joined(parsed)
    report = _check_negative_values(spark, profile, refuse_negatives)
    if profile.columns:
        previous_runs = table.fact("ragged_runs") if base_profile.columns else None
        malformed_runs = [
            *(previous_runs or ()),
            *_quarantine_malformed_lines(
                parsed, _malformed_lines_table(spark, output), arrivals.run.position
            ),
        ]
        metadata = {
            "profile": profile,
            "renames": renames,
            "ragged_runs": malformed_runs,
        }
        write = table.append_widening if base_profile.columns else table.overwrite
        write(parsed.typed(profile.types), arrivals.admit(), metadata)
    return report


def _malformed_lines_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/ragged_lines", RUN)


def _quarantine_malformed_lines(
    parsed: ParsedFiles, quarantine_table: StoredTable, run: int
) -> list[int]:
    """Write any malformed lines and return their partition, visible once the main table's commit references it."""
    if not parsed.ragged_count:
        return []
    log.warning(
        "%d lines do not fit their headers and are set aside in %s",
        parsed.ragged_count,
        quarantine_table.path,
    )
    quarantine_table.replace(
        [run], parsed.ragged.withColumn(RUN, F.lit(run)).hint("rebalance")
    )
    return [run]


def _check_negative_values(
    spark: SparkSession, profile: TableProfile, refuse_negatives: bool
) -> DataFrame:
    report = profile.report(spark)
    if violations := profile.negative_columns():
        message = "rule 'negative' is broken in: " + ", ".join(
            f"{name} ({count})" for name, count in violations.items()
        )
        if refuse_negatives:
            raise BadValueError(message, "negative", next(iter(violations)), report)
        log.warning(message)
    return report
