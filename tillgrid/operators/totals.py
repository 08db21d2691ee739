"""Aggregate daily sales to one row per month, shop and item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.columns import require_columns
from tillgrid.functions.numeric import clip_target, replace_nan_with_null, total
from tillgrid.model import (
    CELL_KEY,
    DEFAULT_SPEC,
    ITEM,
    MONTH,
    MONTHLY_UNITS,
    SHOP,
    TARGET,
    UNITS,
    PanelSpec,
)
from tillgrid.sizing import aggregate_by


def history_months(spark: SparkSession, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row for each month of the history."""
    return spark.range(spec.scoring_month, numPartitions=1).select(
        F.col("id").cast("int").alias(MONTH)
    )


def filter_keyed_sales(sales_df: DataFrame) -> DataFrame:
    """Return the sales with a non-null month, shop and item."""
    require_columns(sales_df, CELL_KEY, "daily_sales")
    return sales_df.filter(
        F.col(MONTH).isNotNull() & F.col(SHOP).isNotNull() & F.col(ITEM).isNotNull()
    )


def filter_sales_history(
    sales_df: DataFrame, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the panel's source rows: sales in the history months with non-null keys, with NaN replaced by null."""
    return replace_nan_with_null(
        filter_keyed_sales(sales_df).filter(F.col(MONTH).between(0, spec.last_month))
    )


def sum_by_cell(sales_df: DataFrame, *measures: Column) -> DataFrame:
    """Compute the unclipped ``item_cnt_month`` and any extra ``measures`` per cell (month, shop and item).

    Duplicates and returns are included, and a cell whose counts are all missing sums to 0. Rows are partitioned
    by cell and hot keys are pre-aggregated, so no shop or item causes task skew.
    """
    cleaned_df = replace_nan_with_null(
        filter_keyed_sales(require_columns(sales_df, [UNITS], "daily_sales"))
    )
    return aggregate_by(
        cleaned_df,
        CELL_KEY,
        total(F.col(UNITS).cast("double")).alias(MONTHLY_UNITS),
        *measures,
    )


def build_sparse_panel(
    sales_df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, *measures: Column
) -> DataFrame:
    """Build the sparse panel: the clipped ``target`` and any ``measures`` for each history cell that has sales rows.

    All other cells are implicitly 0, so most panel statistics can be derived from these rows and the size of
    each month, without expanding the full grid.
    """
    if not spec.clip_low <= 0 <= spec.clip_high:
        raise ValueError(
            "unsold cells can only be left out if the clip bounds include 0"
        )
    totals_df = sum_by_cell(filter_sales_history(sales_df, spec), *measures)
    return totals_df.withColumn(
        MONTHLY_UNITS, clip_target(MONTHLY_UNITS, spec)
    ).withColumnRenamed(MONTHLY_UNITS, TARGET)
