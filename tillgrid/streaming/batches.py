"""Helpers for reading sales as a stream and writing its micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillgrid.functions.numeric import replace_nan_with_null
from tillgrid.model import ITEM, MONTH, PRICE, RECEIVED, SALE_DATE, SHOP, UNITS
from tillgrid.sources.store import Batch, Progress

SALES_TYPES = {
    MONTH: "int",
    SHOP: "bigint",
    ITEM: "bigint",
    PRICE: "double",
    UNITS: "double",
    SALE_DATE: "date",
    RECEIVED: "timestamp_ntz",
}
SALES_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SALES_TYPES.items())


def read_sales_stream(
    spark: SparkSession, landing: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the sales Parquet files anywhere under ``landing``, oldest first, replacing NaN with null."""
    reader = spark.readStream.schema(SALES_SCHEMA).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return replace_nan_with_null(reader.parquet(landing))


def create_batch_writer(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, Batch], None],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch(batch_df, batch)`` per micro-batch and checkpoints to ``checkpoint_path``.

    A batch that is replayed after a restart has the same rows and the same batch ID.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, Progress("stream", batch_id)
            )
        )
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the stream, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
