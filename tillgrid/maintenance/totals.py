"""Incrementally maintain monthly totals from new, late-arriving and corrected sales.

Each commit records a checksum per month: the number of source rows and the sum of their hashes. These checksums are
additive and order-independent, so they can be tracked per source file, and a run scans only new or rewritten files.
Only months whose checksums no longer match are recomputed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillgrid.errors import BadValueError
from tillgrid.functions.dates import arrival_micros, received_before
from tillgrid.functions.numeric import replace_nan_with_null
from tillgrid.model import CELL_KEY, MONTH, MONTHLY_UNITS, PAIR_KEY, RECEIVED, UNITS
from tillgrid.operators.buckets import BucketedTable
from tillgrid.operators.totals import filter_keyed_sales, sum_by_cell
from tillgrid.sources import files
from tillgrid.sources.listing import (
    FILE_KEY,
    batched_listing,
    file_key,
    list_files,
    collect_paths,
)
from tillgrid.sources.store import Batch, Facts, Progress, StoredTable
from tillgrid.sources.tables import table_path
from tillgrid.sources.workspace import materialize, resolve_output_folder

FIRST_RECEIVED = "first_received_at"
LAST_RECEIVED = "last_received_at"

# Sales are not validated yet. Months outside a 100-year range share an overflow partition to cap the partition count.
MONTH_PARTITION = "month_folder"
NUM_MONTH_PARTITIONS = 1200
OVERFLOW_PARTITION = -1

# Batch ids for already merged rows and for the initial load before the cutoff. Later rows are batched by arrival month.
MERGED, INITIAL = -1, 0

# Maps each month partition to its sales row count and the sum of its row hashes.
Checksums = dict[str, list[int]]

_SOURCE_COLUMNS = [*CELL_KEY, UNITS, RECEIVED]


def totals_table(spark: SparkSession, output: str) -> BucketedTable:
    """Return the month-partitioned totals in ``output``: unclipped units, row count and arrival time range per cell."""
    agg_funcs = {
        MONTHLY_UNITS: "sum",
        "sale_rows": "sum",
        FIRST_RECEIVED: "min",
        LAST_RECEIVED: "max",
    }
    return BucketedTable(
        spark,
        f"{output}/monthly_totals",
        MONTH_PARTITION,
        keys=CELL_KEY,
        combine=agg_funcs,
        bucket_by=PAIR_KEY,
    )


def aggregate_batch_totals(sales: DataFrame) -> DataFrame:
    """Aggregate ``sales`` into per-cell increments for the stored totals."""
    arrival_aggs = F.min(RECEIVED).alias(FIRST_RECEIVED), F.max(RECEIVED).alias(
        LAST_RECEIVED
    )
    return sum_by_cell(sales, F.count("*").alias("sale_rows"), *arrival_aggs).select(
        "*", _month_partition()
    )


def merge_sales(
    totals: BucketedTable, sales: DataFrame, batch: Batch, metadata: Facts = None
) -> None:
    """Merge one batch of sales into the stored totals of the months its rows belong to."""
    totals.merge(aggregate_batch_totals(sales), batch, facts=metadata)


def update_totals(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: date,
    allow_removals: bool = False,
) -> None:
    """Sync the totals in ``output`` with the Parquet sales at ``source``: apply corrections, then merge new batches.

    A source with fewer already merged rows than before may be incomplete. In that case ``BadValueError`` is raised
    and nothing changes, unless ``allow_removals`` is set.
    """
    totals = totals_table(spark, output)
    manifest = StoredTable(spark, f"{output}/totalled_files")
    listing = list_files(spark, source)
    paths = [source]
    processed_df = None
    if manifest.exists():
        processed_df = (
            manifest.read()
            .join(listing, FILE_KEY, "left_semi")
            .withColumn("batch", F.lit(MERGED))
        )
        removed_df = manifest.read().join(listing, FILE_KEY, "left_anti")
        listing = listing.join(processed_df, FILE_KEY, "left_anti")
        if not (paths := collect_paths(listing)) and removed_df.isEmpty():
            return

    batch_col = _assign_batch(totals.position(RECEIVED), cutoff)
    sales = (
        _read_source_sales(spark, source, paths or [source])
        .filter(F.lit(bool(paths)))
        .withColumn("batch", batch_col)
    )
    summaries = listing.join(_summarize_files(sales), FILE_KEY, "full")
    summaries = materialize(
        summaries if processed_df is None else summaries.unionByName(processed_df)
    )
    stats_by_batch = _group_summaries_by_batch(summaries)

    totals.create(aggregate_batch_totals(sales).schema)
    checksums = _add_checksums({}, stats_by_batch.pop(MERGED, []))
    if months := _find_months_to_correct(totals, checksums, allow_removals):
        backfill_df = _read_source_sales(spark, source, [source]).filter(
            (batch_col == MERGED) & _in_month_partitions(months)
        )
        totals.replace(
            months,
            totals.arranged(aggregate_batch_totals(backfill_df)),
            facts={"checksums": checksums},
        )

    incremental_df = sales.filter(F.col("batch") > INITIAL).drop(*FILE_KEY)
    if len(stats_by_batch.keys() - {INITIAL}) > 1:
        incremental_df = materialize(incremental_df)
    for batch_id, stats in sorted(stats_by_batch.items()):
        checksums = _add_checksums(checksums, stats)
        watermark = Progress(RECEIVED, max(row.reached for row in stats))
        batch_df = (sales if batch_id == INITIAL else incremental_df).filter(
            F.col("batch") == batch_id
        )
        merge_sales(totals, batch_df, watermark, {"checksums": checksums})
    # Record the files only once fully merged. After a failure they are summarized again and split at the watermark.
    manifest.overwrite(summaries.drop("batch"))


def monthly_totals_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: date = date(2023, 8, 16),
    allow_removals: bool = False,
) -> DataFrame:
    """Load the totals as of ``cutoff``, upsert each later month of arrivals, and label each cell's change status.

    A rerun with the same ``output`` resumes from the last arrival and also picks up corrections to earlier rows.
    """
    output = resolve_output_folder(spark, output)
    update_totals(
        spark, table_path(tables, "daily_sales"), output, cutoff, allow_removals
    )
    status = (
        F.when(received_before(cutoff, LAST_RECEIVED), "unchanged")
        .when(received_before(cutoff, FIRST_RECEIVED), "updated")
        .otherwise("inserted")
    )
    return (
        totals_table(spark, output)
        .read()
        .select(*CELL_KEY, MONTHLY_UNITS, "sale_rows", status.alias("status"))
    )


def _has_own_partition() -> Column:
    return F.col(MONTH).between(0, NUM_MONTH_PARTITIONS - 1)


def _month_partition() -> Column:
    return (
        F.when(_has_own_partition(), F.col(MONTH))
        .otherwise(OVERFLOW_PARTITION)
        .alias(MONTH_PARTITION)
    )


def _in_month_partitions(partitions: Sequence[int]) -> Column:
    """Build a predicate for sales in these month partitions that can be pushed down to skip row groups."""
    return F.col(MONTH).isin(partitions) | (
        ~_has_own_partition() & (OVERFLOW_PARTITION in partitions)
    )


def _assign_batch(watermark: int | None, cutoff: date) -> Column:
    is_new = (
        F.col(RECEIVED).isNotNull()
        if watermark is None
        else arrival_micros() > watermark
    )
    calendar_month = 12 * F.year(RECEIVED) + F.month(RECEIVED)
    return F.when(
        is_new, F.when(received_before(cutoff), INITIAL).otherwise(calendar_month)
    ).otherwise(MERGED)


def _read_source_sales(
    spark: SparkSession, source: str, paths: Sequence[str]
) -> DataFrame:
    reader = (
        spark.read.option("basePath", source)
        if files.is_folder(spark, source)
        else spark.read
    )
    with batched_listing(spark):
        raw_df = reader.parquet(*paths)
    return replace_nan_with_null(
        filter_keyed_sales(raw_df).select(*_SOURCE_COLUMNS, *file_key())
    )


def _summarize_files(sales: DataFrame) -> DataFrame:
    """Compute the row count, hash sum and latest arrival time per file, batch and month partition."""
    return sales.groupBy(*FILE_KEY, "batch", _month_partition()).agg(
        F.count("*").alias("rows"),
        F.sum(F.xxhash64(*_SOURCE_COLUMNS).cast("decimal(28, 0)")).alias("hashes"),
        F.max(RECEIVED).alias(RECEIVED),
    )


def _group_summaries_by_batch(summaries: DataFrame) -> dict[int, list[Row]]:
    """Aggregate file summaries and collect them by batch. The size is bounded by arrival months x month partitions."""
    aggs = (
        F.sum("rows").alias("rows"),
        F.sum("hashes").alias("hashes"),
        F.max(arrival_micros()).alias("reached"),
    )
    stats_by_batch = defaultdict(list)
    for row in (
        summaries.filter(F.col("rows") > 0)
        .groupBy("batch", MONTH_PARTITION)
        .agg(*aggs)
        .collect()
    ):
        stats_by_batch[row.batch].append(row)
    return stats_by_batch


def _add_checksums(checksums: Checksums, stats: Iterable[Row]) -> Checksums:
    updated = dict(checksums)
    for row in stats:
        row_count, hash_sum = updated.get(str(row[MONTH_PARTITION]), (0, 0))
        updated[str(row[MONTH_PARTITION])] = [
            row_count + row.rows,
            hash_sum + int(row.hashes),
        ]
    return updated


def _find_months_to_correct(
    totals: StoredTable, expected: Checksums, allow_removals: bool
) -> list[int]:
    stored = totals.fact("checksums") or {}
    num_missing = sum(count for count, _ in stored.values()) - sum(
        count for count, _ in expected.values()
    )
    if num_missing > 0 and not allow_removals:
        raise BadValueError(
            f"daily_sales lacks {num_missing} of the rows merged into {totals.path}",
            "missing",
            RECEIVED,
        )
    return sorted(
        int(month)
        for month in stored.keys() | expected.keys()
        if stored.get(month) != expected.get(month)
    )
