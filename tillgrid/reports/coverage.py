"""Reports on grid coverage, history gaps and cold-start series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgrid.functions.month_sets import MonthSet, collect_month_set
from tillgrid.functions.numeric import total
from tillgrid.model import (
    CELL_KEY,
    DEFAULT_SPEC,
    ITEM,
    MONTH,
    PAIR_KEY,
    REQUEST_ID,
    SHOP,
    PanelSpec,
)
from tillgrid.operators.totals import history_months, filter_sales_history
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.sources.workspace import materialize


def period_coverage(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report each month's active and new shops and items, cell counts and density, without building the panel."""
    cells = (
        filter_sales_history(read_sales(spark, tables), spec).groupBy(CELL_KEY).count()
    )
    shop_and_item_stats = (
        cells.groupingSets([[MONTH, SHOP], [MONTH, ITEM]], *CELL_KEY)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("cells"))
        .withColumn(
            "is_new", F.col(MONTH) == F.min(MONTH).over(Window.partitionBy(PAIR_KEY))
        )
    )
    is_shop = F.col(SHOP).isNotNull()
    is_new = F.col("is_new")
    monthly_stats = shop_and_item_stats.groupBy(MONTH).agg(
        total("rows", is_shop).alias("sale_rows"),
        F.count_if(is_shop).alias("active_shops"),
        F.count_if(~is_shop).alias("active_items"),
        total("cells", is_shop).alias("sold_cells"),
        F.count_if(is_shop & is_new).alias("new_shops"),
        F.count_if(~is_shop & is_new).alias("new_items"),
    )
    grid_cells = F.col("active_shops") * F.col("active_items")
    return (
        history_months(spark, spec)
        .join(monthly_stats, MONTH, "left")
        .fillna(0)
        .select(
            MONTH,
            "sale_rows",
            "active_shops",
            "active_items",
            grid_cells.alias("grid_cells"),
            "sold_cells",
            F.try_divide("sold_cells", grid_cells).alias("density"),
            "new_shops",
            "new_items",
        )
    )


def history_span(spark: SparkSession, tables: str) -> DataFrame:
    """Count the distinct months in the raw sales and check whether they are contiguous from 0.

    The month count can be used as the scoring month only if they are.
    """
    month_count = F.count_distinct(MONTH)
    first_month = F.min(MONTH)
    last_month = F.max(MONTH)
    return read_sales(spark, tables).agg(
        month_count.alias("months"),
        first_month.alias("first_month"),
        last_month.alias("last_month"),
        F.coalesce(
            (first_month == 0) & (last_month == month_count - 1), F.lit(False)
        ).alias("unbroken_from_zero"),
    )


def scoring_cold_start(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Classify each scoring request by whether its pair, its shop and/or item, or neither has sales history."""
    pairs = materialize(
        filter_sales_history(read_sales(spark, tables), spec)
        .groupBy(PAIR_KEY)
        .agg(
            collect_month_set(spec).size().alias("months_seen"),
            F.max(MONTH).alias("last_month"),
        )
    )
    shops = materialize(pairs.select(SHOP).distinct()).withColumn(
        "shop_seen", F.lit(True)
    )
    items = materialize(pairs.select(ITEM).distinct()).withColumn(
        "item_seen", F.lit(True)
    )
    status = (
        F.when(F.col("months_seen").isNotNull(), "seen_pair")
        .when(F.col("shop_seen") & F.col("item_seen"), "new_pair")
        .when(F.col("shop_seen"), "new_item")
        .when(F.col("item_seen"), "new_shop")
        .otherwise("new_both")
    )
    return (
        read_table(spark, tables, "scoring_pairs")
        .join(pairs, PAIR_KEY, "left")
        .join(items, ITEM, "left")
        .join(shops, SHOP, "left")
        .select(
            REQUEST_ID,
            *PAIR_KEY,
            status.alias("status"),
            F.zeroifnull("months_seen").alias("months_seen"),
            "last_month",
        )
    )


def pair_history_gaps(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Measure the gaps in each (shop, item) time series and count the gap months that the panel zero-fills."""
    history = filter_sales_history(read_sales(spark, tables), spec)
    pairs = history.groupBy(PAIR_KEY).agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        collect_month_set(spec).stored_as("months"),
    )
    shops = materialize(
        history.groupBy(SHOP).agg(collect_month_set(spec).stored_as("shop_months"))
    )
    items = history.groupBy(ITEM).agg(collect_month_set(spec).stored_as("item_months"))
    pair_months, shop_months, item_months = (
        MonthSet.of(name, spec) for name in ("months", "shop_months", "item_months")
    )
    gaps = (
        MonthSet.between(F.col("first_month"), F.col("last_month"), spec) - pair_months
    )
    return (
        pairs.join(items, ITEM)
        .join(shops, SHOP)
        .select(
            *PAIR_KEY,
            "first_month",
            "last_month",
            pair_months.size().alias("months_seen"),
            gaps.size().alias("gap_months"),
            gaps.longest_run().alias("longest_gap"),
            (gaps & shop_months & item_months).size().alias("filled_months"),
        )
    )
