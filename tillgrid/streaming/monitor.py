"""Monitor a sales stream for contract violations and drift in value ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillgrid.functions.dates import arrival_day
from tillgrid.operators.contract import SALES_CONTRACT, Contract
from tillgrid.operators.merge import MergeOnReadTable
from tillgrid.operators.profiling import profile_against_ranges
from tillgrid.session import new_session_with_settings
from tillgrid.sources.store import Batch
from tillgrid.sources.workspace import cached, resolve_output_folder
from tillgrid.streaming.batches import (
    create_batch_writer,
    run_available_now,
    read_sales_stream,
)

# Keep this low: every state partition writes files in every batch, and the state is only one row per day.
STATE_PARTITIONS = 2


def get_monitor_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the report table in ``output``, which has one row per arrival day and column."""
    return MergeOnReadTable(
        spark,
        f"{output}/validation_monitor",
        keys=["arrival_day", "column_name"],
        combine={},
    )


def monitor_writer(
    sales: DataFrame, output: str, contract: Contract = SALES_CONTRACT
) -> DataStreamWriter:
    """Create a writer that upserts the days changed by each batch into the ``validation_monitor`` table.

    The running aggregates are only one row per day, so they are kept in Spark's streaming aggregation state.
    """
    table = get_monitor_table(sales.sparkSession, output)
    daily_profile_df = profile_against_ranges(
        sales.withColumn("arrival_day", arrival_day()), contract.ranges, "arrival_day"
    )
    out_of_range = (F.col("below") + F.col("above")).alias("out_of_range")
    report_df = daily_profile_df.select(
        *table.keys,
        "row_count",
        "missing",
        out_of_range,
        "negative",
        "min_value",
        "max_value",
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            # Force evaluation even for a replayed batch: a stateful query only commits state when the batch is computed.
            batch_df.count()
            table.merge(batch_df, batch)

    return create_batch_writer(report_df, f"{table.path}/progress", upsert_batch)


def stream_validation_monitor(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    contract: Contract = SALES_CONTRACT,
) -> DataFrame:
    """Count missing, out-of-range and negative values per arrival day, with each day's minimum and maximum."""
    output = resolve_output_folder(spark, output)
    session = new_session_with_settings(
        spark, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
    )
    run_available_now(
        monitor_writer(read_sales_stream(session, landing), output, contract)
    )
    return get_monitor_table(spark, output).read()
