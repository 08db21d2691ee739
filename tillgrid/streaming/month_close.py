"""Finalize each month's shop totals after a grace period, storing late-arriving sales separately."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillgrid.functions.dates import arrival_day, closing_day
from tillgrid.functions.numeric import total
from tillgrid.model import DEFAULT_SPEC, MONTH, SHOP, UNITS, PanelSpec
from tillgrid.operators.merge import MergeOnReadTable
from tillgrid.operators.totals import filter_sales_history
from tillgrid.sources.store import Batch, StoredTable
from tillgrid.sources.workspace import resolve_output_folder
from tillgrid.streaming.batches import (
    create_batch_writer,
    run_available_now,
    read_sales_stream,
)


def _aggregate_shop_totals(sales: DataFrame, prefix: str) -> DataFrame:
    return sales.groupBy(MONTH, SHOP).agg(
        F.count("*").alias(f"{prefix}_rows"), total(UNITS).alias(f"{prefix}_units")
    )


@dataclass(frozen=True)
class MonthClose:
    """Manages the month-end close tables in ``output``. A month closes ``grace_days`` full days after it ends.

    On-time rows are added to the ``running`` totals. Once the stream passes a month's closing day, its totals are
    appended to ``closed`` and never change. Only rows received on or after the closing day go to ``late``. The stream
    should be ordered by arrival time; an on-time row processed after its month has closed goes to ``stragglers``.
    """

    spark: SparkSession
    output: str
    spec: PanelSpec = DEFAULT_SPEC
    grace_days: int = 5

    @cached_property
    def running(self) -> MergeOnReadTable:
        combine = {"closed_rows": "sum", "closed_units": "sum"}
        return MergeOnReadTable(
            self.spark,
            f"{self.output}/running_totals",
            keys=[MONTH, SHOP],
            combine=combine,
        )

    @cached_property
    def closed(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/closed_totals", MONTH)

    @cached_property
    def late(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/late_sales")

    @cached_property
    def stragglers(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/straggling_sales")

    def writer(self, sales: DataFrame) -> DataStreamWriter:
        return create_batch_writer(
            sales, f"{self.running.path}/progress", self._take_in
        )

    def close_months(self, as_of: date = date.max) -> None:
        """Close the open months that are due by ``as_of``. The default closes all, for use at the end of a stream."""
        due_df = self.running.read().filter(
            closing_day(self.spec, self.grace_days) <= F.lit(as_of)
        )
        self.closed.append(self.closed.arranged(due_df.filter(~self._is_closed())))

    def summary(self) -> DataFrame:
        """Return on-time totals (including ``stragglers``) and late totals per closed month and shop."""
        on_time_df = self.closed.read().unionByName(
            _aggregate_shop_totals(self.stragglers.read(), "closed")
        )
        union_df = on_time_df.unionByName(
            _aggregate_shop_totals(self.late.read(), "late"), allowMissingColumns=True
        )
        return union_df.groupBy(MONTH, SHOP).agg(
            *(total(name).alias(name) for name in union_df.drop(MONTH, SHOP).columns)
        )

    def _is_closed(self) -> Column:
        return F.col(MONTH).isin([int(month) for month in self.closed.partitions()])

    def _take_in(self, batch_df: DataFrame, batch: Batch) -> None:
        history_df = filter_sales_history(batch_df, self.spec)
        is_late = arrival_day() >= closing_day(self.spec, self.grace_days)
        is_closed = self._is_closed()
        self.late.append(history_df.filter(is_late), batch)
        self.stragglers.append(history_df.filter(~is_late & is_closed), batch)
        self.running.merge(
            _aggregate_shop_totals(history_df.filter(~is_late & ~is_closed), "closed"),
            batch,
        )
        if max_arrival_day := batch_df.agg(F.max(arrival_day())).first()[0]:
            self.close_months(max_arrival_day)


def stream_month_close(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    grace_days: int = 5,
    end_of_stream: bool = False,
) -> DataFrame:
    """Close each month's shop totals after a grace period, and count late-arriving sales.

    Set ``end_of_stream`` when no more sales will arrive, to close all months that are still open.
    """
    month_close = MonthClose(
        spark, resolve_output_folder(spark, output), spec, grace_days
    )
    run_available_now(month_close.writer(read_sales_stream(spark, landing)))
    if end_of_stream:
        month_close.close_months()
    return month_close.summary()
