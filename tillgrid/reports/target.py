"""Reports on the panel's clipped target, computed from the sparse panel and the monthly grid sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgrid.functions.columns import explode_rows
from tillgrid.functions.numeric import clip_target, total
from tillgrid.model import (
    CATEGORY,
    CELL_KEY,
    DEFAULT_SPEC,
    ITEM,
    MONTH,
    SHOP,
    TARGET,
    UNITS,
    PanelSpec,
)
from tillgrid.operators.dimensions import with_category
from tillgrid.operators.grid import compute_monthly_grid_sizes, count_shops_per_month
from tillgrid.operators.totals import filter_sales_history, build_sparse_panel
from tillgrid.sources.tables import read_sales, read_table


def target_distribution(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count cells per month and integer target level. Cells without sales count as level 0."""
    sales = read_sales(spark, tables)
    level = F.col("target_level")
    cells = F.col("cells")
    sold_counts = (
        build_sparse_panel(sales, spec)
        .groupBy(MONTH, F.floor(TARGET).cast("int").alias("target_level"))
        .agg(F.count("*").alias("cells"))
    )
    # Count every cell at level 0, then subtract the cells with sales and add them back at their actual level.
    grid_counts = compute_monthly_grid_sizes(filter_sales_history(sales, spec)).select(
        MONTH, F.lit(0).alias("target_level"), "cells"
    )
    adjustments = sold_counts.select(
        MONTH,
        explode_rows(
            {"target_level": F.lit(0), "cells": -cells},
            {"target_level": level, "cells": cells},
        ),
    )
    histogram = (
        grid_counts.unionByName(adjustments)
        .groupBy(MONTH, level)
        .agg(F.sum(cells).alias("cells"))
        .filter(cells > 0)
    )
    return histogram.withColumn(
        "share", cells / F.sum(cells).over(Window.partitionBy(MONTH))
    )


def item_age_curve(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Average the target by category and by months since the item's first sale.

    Items with sales in month 0 are excluded because their launch month is unknown.
    """
    sales = read_sales(spark, tables)
    item_months = (
        build_sparse_panel(sales, spec)
        .groupBy(MONTH, ITEM)
        .agg(F.sum(TARGET).alias(TARGET))
    )
    with_launch = item_months.withColumn(
        "launch", F.min(MONTH).over(Window.partitionBy(ITEM))
    ).filter("launch > 0")
    return (
        with_category(with_launch, read_table(spark, tables, "item_catalog"))
        .join(count_shops_per_month(filter_sales_history(sales, spec)), MONTH)
        .groupBy(CATEGORY, (F.col(MONTH) - F.col("launch")).alias("age_months"))
        .agg(
            F.count("*").alias("item_count"),
            F.sum("shops").alias("cells"),
            (F.sum(TARGET) / F.sum("shops")).alias("mean_target"),
        )
    )


def panel_reconciliation(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Reconcile monthly units between the raw sales and the panel: raw - dropped - cut + raised = panel."""
    cells = read_sales(spark, tables).groupBy(CELL_KEY).agg(total(UNITS).alias("units"))
    units = F.col("units")
    in_history = (
        F.col(MONTH).between(0, spec.last_month)
        & F.col(SHOP).isNotNull()
        & F.col(ITEM).isNotNull()
    )
    in_panel = F.coalesce(in_history, F.lit(False))
    above_max = in_panel & (units > spec.clip_high)
    below_min = in_panel & (units < spec.clip_low)
    return cells.groupBy(MONTH).agg(
        total(units).alias("raw_units"),
        total(units, ~in_panel).alias("dropped_units"),
        F.count_if(above_max).alias("cells_above"),
        total(units - spec.clip_high, above_max).alias("units_cut"),
        F.count_if(below_min).alias("cells_below"),
        total(spec.clip_low - units, below_min).alias("units_raised"),
        total(clip_target(units, spec), in_panel).alias("panel_units"),
    )
