"""Maintain an append-only code book that encodes new values while keeping existing codes stable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.dates import received_before
from tillgrid.model import ITEM
from tillgrid.operators.encoding import code_book, new_codes
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.sources.workspace import materialize, resolve_output_folder


def extend_code_book(
    table: StoredTable, df: DataFrame, column: str, batch_id: int
) -> None:
    """Append codes for the values of ``column`` that are not yet in ``table``, tagged with ``batch_id``.

    New values are detected against the table itself, so replays are idempotent and a batch that has grown adds only
    its new values.
    """
    codes = (
        new_codes(table.read(), df, column) if table.exists() else code_book(df, column)
    )
    codes = materialize(codes.withColumn("batch", F.lit(batch_id)))
    if not (table.exists() and codes.isEmpty()):
        table.append(codes)


def item_code_book_extend(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Assign item codes in three batches: sales received before ``cutoff``, later sales, then the scoring pairs."""
    sales = read_sales(spark, tables)
    batches = [
        sales.filter(received_before(cutoff)),
        sales.filter(~received_before(cutoff)),
        read_table(spark, tables, "scoring_pairs"),
    ]
    code_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/item_codes"
    )
    for batch_id, batch_df in enumerate(batches):
        extend_code_book(code_table, batch_df, ITEM, batch_id)
    return code_table.read()
