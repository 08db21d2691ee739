"""Streaming ingestion of sales CSV files with line-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillgrid.model import MONTH, SALES_FIELDS
from tillgrid.operators.contract import SALES_CONTRACT, Contract
from tillgrid.operators.validation import WHOLE_ROW, first_violation, build_row_rules
from tillgrid.sources.deliveries import (
    BAD_LINE,
    FILE_ID,
    LINE,
    SALES_LAYOUT,
    parse_deliveries,
    parse_lines,
    stream_deliveries,
)
from tillgrid.sources.listing import batched_listing
from tillgrid.sources.store import Batch, StoredTable
from tillgrid.sources.workspace import literal_table, resolve_output_folder
from tillgrid.streaming.batches import create_batch_writer, run_available_now


def _get_lines_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/ingested_lines", "outcome")


def read_accepted_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return the rows loaded into ``output`` so far, each with its source file ID."""
    accepted_df = (
        _get_lines_table(spark, output)
        .read(["accepted"])
        .select(FILE_ID, *SALES_FIELDS)
    )
    return accepted_df.withColumn(MONTH, F.col(MONTH).cast("int"))


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return the lines quarantined so far, each with its raw text and the first rule it violates."""
    return (
        _get_lines_table(spark, output)
        .read(["quarantine"])
        .select(FILE_ID, LINE, "reason", "column_name")
    )


def _validate_lines(lines_df: DataFrame, contract: Contract) -> DataFrame:
    rules = [
        ("malformed", WHOLE_ROW, F.col(BAD_LINE).isNotNull()),
        *build_row_rules(lines_df, contract, SALES_FIELDS),
    ]
    is_rejected = F.col("reason").isNotNull()
    return lines_df.withColumns(first_violation(rules)).select(
        FILE_ID,
        *SALES_FIELDS,
        F.when(is_rejected, F.col(LINE)).alias(LINE),
        "reason",
        "column_name",
        F.when(is_rejected, "quarantine").otherwise("accepted").alias("outcome"),
    )


def create_ingest_writer(
    deliveries_df: DataFrame, output: str, contract: Contract
) -> DataStreamWriter:
    """Create a writer that accepts or quarantines each line from ``stream_deliveries``, with one commit per batch."""
    table = _get_lines_table(deliveries_df.sparkSession, output)
    empty_df = literal_table(
        deliveries_df.sparkSession, [], f"{FILE_ID} bigint, {LINE} string"
    )
    table.create(_validate_lines(parse_lines(empty_df, SALES_LAYOUT), contract).schema)

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(
            _validate_lines(parse_deliveries(batch_df, SALES_LAYOUT), contract), batch
        )

    return create_batch_writer(deliveries_df, f"{table.path}/progress", ingest_batch)


def stream_csv_ingest(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    contract: Contract = SALES_CONTRACT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the delivered sales files, loading every valid line exactly once and quarantining the rest."""
    output = resolve_output_folder(spark, output)
    with batched_listing(spark):
        run_available_now(
            create_ingest_writer(
                stream_deliveries(spark, landing, files_per_batch), output, contract
            )
        )
    return read_accepted_lines(spark, output)
