"""Readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillgrid.functions.numeric import replace_nan_with_null
from tillgrid.session import run_in_parallel
from tillgrid.sources import files


class Inputs(NamedTuple):
    """The five tables that a panel is built from."""

    daily_sales: DataFrame
    scoring_pairs: DataFrame
    shops: DataFrame
    item_catalog: DataFrame
    item_categories: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table exactly as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily sales, replacing NaN with null."""
    return replace_nan_with_null(read_table(spark, folder, "daily_sales"))


def read_inputs(spark: SparkSession, folder: str, **overrides: DataFrame) -> Inputs:
    """Read all five input tables exactly as stored, except those supplied by name in ``overrides``."""
    names = [name for name in Inputs._fields if name not in overrides]
    stored_dfs = run_in_parallel(
        spark, lambda name: read_table(spark, folder, name), names
    )
    return Inputs(**dict(zip(names, stored_dfs, strict=True)), **overrides)


def inputs_fingerprint(spark: SparkSession, folder: str, *settings: object) -> str:
    """Return a cache key for results built from the current state of the five input tables and ``settings``."""
    return files.fingerprint(
        spark, [table_path(folder, name) for name in Inputs._fields], *settings
    )
