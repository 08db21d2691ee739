"""Reports on units and revenue by category, city, shop and item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillgrid.functions.numeric import revenue, total
from tillgrid.functions.text import city_name, main_category_name, minor_category_name
from tillgrid.model import (
    CATEGORY,
    CATEGORY_NAME,
    CELL_KEY,
    DEFAULT_SPEC,
    ITEM,
    ITEM_NAME,
    MONTH,
    MONTHLY_UNITS,
    PRICE,
    SHOP,
    SHOP_NAME,
    UNITS,
    PanelSpec,
)
from tillgrid.operators.dimensions import with_category
from tillgrid.operators.ranking import top_n_per_group
from tillgrid.operators.totals import filter_sales_history, sum_by_cell
from tillgrid.sources.tables import read_sales, read_table

# Value ranges and correlations below this threshold are treated as floating-point noise.
EPSILON = 1e-6


def _aggregate_units_and_revenue(history: DataFrame, key: str) -> DataFrame:
    return history.groupBy(MONTH, key).agg(
        total(UNITS).alias("units"), total(revenue()).alias("revenue")
    )


def _correlation(left: str, right: str) -> Column:
    both_vary = (F.max(left) - F.min(left) >= EPSILON) & (
        F.max(right) - F.min(right) >= EPSILON
    )
    pearson = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(both_vary, F.when(F.abs(pearson) < EPSILON, 0.0).otherwise(pearson))


def price_demand_correlation(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Correlate a cell's monthly units with its mean price and with its revenue, per category and overall."""
    valid_sales = filter_sales_history(read_sales(spark, tables), spec).dropna(
        subset=[PRICE, UNITS]
    )
    cells = valid_sales.groupBy(CELL_KEY).agg(
        F.sum(UNITS).alias("units"),
        F.avg(PRICE).alias("price"),
        F.sum(revenue()).alias("revenue"),
    )
    agg_exprs = [
        F.count("*").alias("cells"),
        _correlation("units", "price").alias("price_corr"),
        _correlation("units", "revenue").alias("revenue_corr"),
    ]
    by_category = (
        with_category(cells, read_table(spark, tables, "item_catalog"))
        .groupBy(CATEGORY)
        .agg(*agg_exprs)
    )
    return by_category.select(F.lit("category").alias("scope"), "*").unionByName(
        cells.agg(*agg_exprs).withColumn("scope", F.lit("all")),
        allowMissingColumns=True,
    )


def category_revenue_rollup(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Roll up monthly units and revenue by minor category, by main category and overall."""
    category_hierarchy = read_table(spark, tables, "item_categories").select(
        CATEGORY,
        main_category_name(CATEGORY_NAME).alias("main_category"),
        minor_category_name(CATEGORY_NAME).alias("minor_category"),
    )
    item_months = _aggregate_units_and_revenue(
        filter_sales_history(read_sales(spark, tables), spec), ITEM
    )
    enriched = with_category(
        item_months, read_table(spark, tables, "item_catalog")
    ).join(category_hierarchy, CATEGORY, "left")

    keys = [MONTH, "main_category", "minor_category"]
    level = (
        F.when(F.grouping(keys[1]) == 1, "month")
        .when(F.grouping(keys[2]) == 1, "main")
        .otherwise("minor")
    )
    totals = enriched.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count("*").alias("item_count"),
    )
    return totals.select(MONTH, "level", *keys[1:], "units", "revenue", "item_count")


def city_monthly_sales(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return monthly units and revenue per city, with the revenue for the same month of the prior year."""
    cities = read_table(spark, tables, "shops").select(
        SHOP, city_name(SHOP_NAME).alias("city")
    )
    shop_months = _aggregate_units_and_revenue(
        filter_sales_history(read_sales(spark, tables), spec), SHOP
    )
    city_months = (
        shop_months.join(cities, SHOP, "left")
        .groupBy(MONTH, "city")
        .agg(
            F.count("*").alias("shop_count"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    prior_year_window = Window.partitionBy("city").orderBy(MONTH).rangeBetween(-12, -12)
    return city_months.withColumn(
        "revenue_year_before", F.max("revenue").over(prior_year_window)
    )


def top_items_by_shop_month(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC, count: int = 10
) -> DataFrame:
    """Return the top ``count`` items per shop and month by unclipped units, with their share of the shop's units."""
    sold_cells = sum_by_cell(
        filter_sales_history(read_sales(spark, tables), spec)
    ).filter(F.col(MONTHLY_UNITS) > 0)
    shop_units = sold_cells.groupBy(MONTH, SHOP).agg(
        F.sum(MONTHLY_UNITS).alias("shop_units")
    )
    top_items = top_n_per_group(
        sold_cells,
        [MONTH, SHOP],
        [F.desc(MONTHLY_UNITS), F.asc(ITEM)],
        count,
        "item_rank",
    )
    share = F.col(MONTHLY_UNITS) / F.col("shop_units")
    return (
        top_items.join(shop_units, [MONTH, SHOP])
        .join(read_table(spark, tables, "item_catalog"), ITEM, "left")
        .select(
            MONTH,
            SHOP,
            "item_rank",
            ITEM,
            ITEM_NAME,
            MONTHLY_UNITS,
            share.alias("share"),
        )
    )
