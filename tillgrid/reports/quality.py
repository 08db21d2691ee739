"""Data quality reports, including the precision lost by downcasting floats."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.dates import arrival_day
from tillgrid.functions.numeric import (
    FLOAT16_MAX,
    FLOAT32_MAX,
    revenue,
    to_float16,
    to_float32,
    total,
)
from tillgrid.model import (
    CATEGORY,
    CELL_KEY,
    ITEM,
    MONTH,
    PRICE,
    SALE_DATE,
    SHOP,
    UNITS,
)
from tillgrid.operators.contract import SALES_CONTRACT, Contract
from tillgrid.operators.duplicates import COPY_COUNT, count_duplicates
from tillgrid.operators.profiling import range_violations
from tillgrid.operators.ranking import exact_median
from tillgrid.sources.tables import read_inputs, read_sales
from tillgrid.sources.workspace import materialize

# Foreign keys as (table, column, referenced table).
FOREIGN_KEYS = [
    ("daily_sales", SHOP, "shops"),
    ("daily_sales", ITEM, "item_catalog"),
    ("scoring_pairs", SHOP, "shops"),
    ("scoring_pairs", ITEM, "item_catalog"),
    ("item_catalog", CATEGORY, "item_categories"),
]


def orphan_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the foreign key values that have no match in their dimension table, with a row count for each."""
    inputs = read_inputs(spark, tables)._asdict()

    def find_orphans(table: str, column: str, dimension: str) -> DataFrame:
        key_counts = (
            inputs[table]
            .filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count("*").alias("row_count"))
        )
        return key_counts.join(inputs[dimension], column, "left_anti").select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("orphan_id"),
            "row_count",
        )

    return reduce(
        DataFrame.unionByName,
        (find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def quality_by_shop_month(
    spark: SparkSession,
    tables: str,
    contract: Contract = SALES_CONTRACT,
    late_after_days: int = 2,
) -> DataFrame:
    """Count out-of-range, incomplete, duplicate and late-arriving sales rows per shop and month."""
    sales = read_sales(spark, tables)
    violations = (
        check
        for name in (PRICE, UNITS)
        for check in range_violations(sales, name, contract.ranges[name])
    )
    has_nulls = reduce(or_, (F.col(name).isNull() for name in sales.columns))
    return (
        count_duplicates(sales)
        .groupBy(MONTH, SHOP)
        .agg(
            total(COPY_COUNT).alias("row_count"),
            total(COPY_COUNT, reduce(or_, violations)).alias("range_rows"),
            total(COPY_COUNT, has_nulls).alias("missing_rows"),
            total(F.col(COPY_COUNT) - 1).alias("duplicate_rows"),
            total(
                COPY_COUNT, F.datediff(arrival_day(), SALE_DATE) >= late_after_days
            ).alias("late_rows"),
        )
    )


def float_narrowing_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the overflow and rounding error from downcasting price, units and revenue to float16 and float32."""
    formats = {
        "float16": (FLOAT16_MAX, to_float16),
        "float32": (FLOAT32_MAX, to_float32),
    }
    values = read_sales(spark, tables).select(PRICE, UNITS, revenue().alias("revenue"))
    cases = [
        (measure, float_type) for measure in values.columns for float_type in formats
    ]

    def rounding_error(measure: str, float_type: str) -> Column:
        value, (max_value, downcast) = F.col(measure), formats[float_type]
        return F.when(F.abs(value) <= max_value, F.abs(downcast(value) - value))

    def summarize_loss(measure: str, float_type: str) -> Column:
        errors = F.col(f"{measure}_{float_type}")
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(float_type).alias("float_type"),
            F.count(measure).alias("value_count"),
            (F.count(measure) - F.count(errors)).alias("too_large"),
            F.count_if(errors > 0).alias("changed"),
            F.max(errors).alias("max_error"),
            F.avg(errors).alias("mean_error"),
        )

    with_errors = values.withColumns(
        {"_".join(case): rounding_error(*case) for case in cases}
    )
    return with_errors.agg(
        F.array(*(summarize_loss(*case) for case in cases)).alias("losses")
    ).select(F.inline("losses"))


def price_outliers(spark: SparkSession, tables: str, factor: float = 5.0) -> DataFrame:
    """Find the sales whose price is more than ``factor`` times above or below their item's median price."""
    price = F.col(PRICE)
    median = F.col("median_price")
    valid_sales = read_sales(spark, tables).filter(
        F.col(ITEM).isNotNull() & (price > 0) & (price < float("inf"))
    )
    medians = materialize(exact_median(valid_sales, PRICE, [ITEM], "median_price"))
    direction = F.when(price > factor * median, "high").when(
        median > factor * price, "low"
    )
    return (
        valid_sales.join(medians, ITEM)
        .select(*CELL_KEY, SALE_DATE, PRICE, median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )
