"""Incrementally aggregate daily units and revenue per category from a sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillgrid.functions.dates import plausible_sale_year
from tillgrid.functions.numeric import revenue, total
from tillgrid.model import CATEGORY, SALE_DATE, UNITS
from tillgrid.operators.dimensions import with_category
from tillgrid.operators.merge import MergeOnReadTable
from tillgrid.sources.store import Batch
from tillgrid.sources.tables import read_table
from tillgrid.sources.workspace import resolve_output_folder
from tillgrid.streaming.batches import (
    create_batch_writer,
    run_available_now,
    read_sales_stream,
)

SALE_YEAR = "sale_year"


def get_revenue_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the daily revenue table in ``output``, partitioned by sale year (0 for implausible years)."""
    keys = [SALE_YEAR, SALE_DATE, CATEGORY]
    combine = dict.fromkeys(["sale_rows", "units", "revenue"], "sum")
    return MergeOnReadTable(
        spark, f"{output}/category_revenue", SALE_YEAR, keys=keys, combine=combine
    )


def create_revenue_writer(
    sales: DataFrame, output: str, catalog_df: DataFrame
) -> DataStreamWriter:
    """Create a writer that merges each batch's aggregates into the ``category_revenue`` table.

    The catalog is joined per batch rather than on the stream, because only a batch join lets Spark handle skewed
    item keys once the catalog is too large to broadcast.
    """
    table = get_revenue_table(sales.sparkSession, output)
    aggregations = (
        F.count("*").alias("sale_rows"),
        total(UNITS).alias("units"),
        total(revenue()).alias("revenue"),
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.merge(
            with_category(batch_df, catalog_df).groupBy(table.keys).agg(*aggregations),
            batch,
        )

    dated_sales_df = sales.filter(F.col(SALE_DATE).isNotNull()).withColumn(
        SALE_YEAR, F.zeroifnull(plausible_sale_year())
    )
    return create_batch_writer(dated_sales_df, f"{table.path}/progress", merge_batch)


def stream_category_revenue(
    spark: SparkSession, tables: str, landing: str, output: str | None = None
) -> DataFrame:
    """Incrementally update units and revenue per sale date and category, no matter how late sales arrive."""
    output = resolve_output_folder(spark, output)
    run_available_now(
        create_revenue_writer(
            read_sales_stream(spark, landing),
            output,
            read_table(spark, tables, "item_catalog"),
        )
    )
    return get_revenue_table(spark, output).read().drop(SALE_YEAR)
