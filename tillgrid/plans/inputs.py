"""Profiling and numeric downcasting of the five input tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.operators.narrowing import (
    choose_types,
    estimate_memory_footprint,
    narrow,
    type_report,
)
from tillgrid.operators.profiling import profile_columns
from tillgrid.session import run_in_parallel
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import Inputs, read_inputs, read_table
from tillgrid.sources.workspace import resolve_output_folder


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Union one report per input table, given in ``Inputs`` field order, adding a ``table_name`` column."""
    named_reports = zip(Inputs._fields, reports, strict=True)
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias("table_name"), "*") for name, df in named_reports),
    )


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile every input column: missing, distinct and negative counts, and min/max values."""
    return union_reports(map(profile_columns, read_inputs(spark, tables)))


def footprint_report(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the size in bytes of each input's numeric columns before and after downcasting, without casting them."""
    return union_reports(
        estimate_memory_footprint(choose_types(table))
        for table in read_inputs(spark, tables)
    )


def narrow_input_tables(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Downcast every input to its narrowest numeric types, write it under ``output`` and return the chosen types."""
    output = resolve_output_folder(spark, output)

    def downcast_and_write(name: str) -> DataFrame:
        narrowed = narrow(read_table(spark, tables, name))
        StoredTable(spark, f"{output}/{name}").overwrite(narrowed.table)
        return type_report(narrowed.chosen)

    return union_reports(run_in_parallel(spark, downcast_and_write, Inputs._fields))
