"""Deduplicate a sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillgrid.functions.dates import plausible_sale_year
from tillgrid.model import RECEIVED, SALE_COLUMNS, SALE_DATE
from tillgrid.operators.merge import insert_new
from tillgrid.sources.store import Batch, StoredTable
from tillgrid.sources.workspace import resolve_output_folder
from tillgrid.streaming.batches import (
    create_batch_writer,
    run_available_now,
    read_sales_stream,
)

SALE_MONTH = "sale_month"


def get_deduplicated_sales_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the sales table in ``output``, partitioned by calendar month (e.g. 202310; 0 without a plausible date)."""
    return StoredTable(spark, f"{output}/distinct_sales", SALE_MONTH)


def distinct_sales_writer(sales: DataFrame, output: str) -> DataStreamWriter:
    """Create a writer that appends the first occurrence of each sale to the ``distinct_sales`` table.

    Duplicates can arrive arbitrarily late, so streaming state would have to retain every sale indefinitely. The
    output table already does, so each batch is deduplicated against it, pruned to the sale dates in the batch.
    """
    table = get_deduplicated_sales_table(sales.sparkSession, output)
    sale_month = F.zeroifnull(plausible_sale_year() * 100 + F.month(SALE_DATE))

    def insert_new_sales(batch_df: DataFrame, batch: Batch) -> None:
        deduplicated_df = batch_df.groupBy(SALE_COLUMNS).agg(
            F.min(RECEIVED).alias(RECEIVED)
        )
        insert_new(
            table,
            deduplicated_df.withColumn(SALE_MONTH, sale_month),
            SALE_COLUMNS,
            batch,
            prune_by=SALE_DATE,
        )

    return create_batch_writer(sales, f"{table.path}/progress", insert_new_sales)


def stream_drop_resent_rows(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Drop duplicate and re-sent rows from the sales stream so that the output passes the duplicate rule."""
    output = resolve_output_folder(spark, output)
    run_available_now(distinct_sales_writer(read_sales_stream(spark, landing), output))
    return get_deduplicated_sales_table(spark, output).read().drop(SALE_MONTH)
