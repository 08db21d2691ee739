"""Approximate statistics from sketches, computed in one pass with a fixed shuffle size per task and group."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.model import (
    CATEGORY,
    DEFAULT_SPEC,
    ITEM,
    MONTH,
    PAIR_KEY,
    PRICE,
    SHOP,
    UNITS,
    PanelSpec,
)
from tillgrid.operators.dimensions import with_category
from tillgrid.operators.totals import history_months, filter_sales_history
from tillgrid.sources.tables import read_sales, read_table

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that cardinality, has a standard error of 0.8%
# above it, and is independent of row order.
DISTINCT_LOG_SIZE = 14
# A KLL sketch of this size has a rank error below 0.02%, at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
TASKS_PER_MERGE = 512


class _MergeableAggregate(NamedTuple):
    """An aggregate expression and the function that merges its partial results."""

    build: Column
    merge: Callable[[Column], Column]


def _aggregate_in_two_stages(
    rows: DataFrame, keys: Sequence[str], **aggregates: _MergeableAggregate
) -> DataFrame:
    """Aggregate in two stages, so that no single task has to merge a sketch from every partition of a large input."""
    bucket = F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    partial_aggs = (
        aggregate.build.alias(name) for name, aggregate in aggregates.items()
    )
    final_aggs = (
        aggregate.merge(F.col(name)).alias(name)
        for name, aggregate in aggregates.items()
    )
    return (
        rows.withColumn("lane", bucket)
        .groupBy(*keys, "lane")
        .agg(*partial_aggs)
        .groupBy(*keys)
        .agg(*final_aggs)
    )


def _row_count() -> _MergeableAggregate:
    return _MergeableAggregate(F.count("*"), F.sum)


def _approx_distinct_count(*columns: str) -> _MergeableAggregate:
    sketch = F.theta_sketch_agg(F.xxhash64(*columns), DISTINCT_LOG_SIZE)
    return _MergeableAggregate(
        sketch, lambda partials: F.theta_union_agg(partials, DISTINCT_LOG_SIZE)
    )


def approx_grid_size(
    spark: SparkSession, tables: str, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate each month's number of shops, items, cells with sales and grid cells, to plan a panel build."""
    sketches = {
        "est_shops": _approx_distinct_count(SHOP),
        "est_items": _approx_distinct_count(ITEM),
        "est_sold_cells": _approx_distinct_count(*PAIR_KEY),
    }
    return (
        _aggregate_in_two_stages(
            filter_sales_history(read_sales(spark, tables), spec),
            [MONTH],
            sale_rows=_row_count(),
            **sketches,
        )
        .withColumns({name: F.theta_sketch_estimate(name) for name in sketches})
        .withColumn("est_grid_cells", F.col("est_shops") * F.col("est_items"))
    )


def approx_active_pairs(
    spark: SparkSession,
    tables: str,
    spec: PanelSpec = DEFAULT_SPEC,
    windows: Sequence[int] = (3, 12),
) -> DataFrame:
    """Estimate, per month, the distinct (shop, item) pairs active in trailing ``windows`` and in the full history.

    One sketch is built per month; each window is the union of its monthly sketches.
    """
    pair_sketch = _approx_distinct_count(*PAIR_KEY)
    window_lengths = F.explode(F.lit(sorted({*windows, spec.scoring_month})))
    last_window_end = F.least(
        F.col(MONTH) + F.col("window_months") - 1, F.lit(spec.last_month)
    )
    estimates = (
        _aggregate_in_two_stages(
            filter_sales_history(read_sales(spark, tables), spec),
            [MONTH],
            sales=_row_count(),
            pairs=pair_sketch,
        )
        .withColumn("window_months", window_lengths)
        .withColumn(MONTH, F.explode(F.sequence(MONTH, last_window_end)))
        .groupBy(MONTH, "window_months")
        .agg(
            F.sum("sales").alias("sale_rows"),
            F.theta_sketch_estimate(pair_sketch.merge(F.col("pairs"))).alias(
                "est_pairs"
            ),
        )
    )
    all_windows = history_months(spark, spec).withColumn(
        "window_months", window_lengths
    )
    return all_windows.join(estimates, [MONTH, "window_months"], "left").fillna(0)


def approx_range_bounds(
    spark: SparkSession, tables: str, tail: float = 0.001
) -> DataFrame:
    """Suggest validation bounds for price and units per category, using quantiles for robustness to outliers."""
    measures = [PRICE, UNITS]
    sketches = {
        name: _MergeableAggregate(
            F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE), F.kll_merge_agg_double
        )
        for name in measures
    }
    quantiles = {"low_bound": tail, "median_value": 0.5, "high_bound": 1 - tail}
    sales = with_category(
        read_sales(spark, tables), read_table(spark, tables, "item_catalog")
    )
    return (
        _aggregate_in_two_stages(sales, [CATEGORY], **sketches)
        .unpivot(CATEGORY, measures, "measure", "sketch")
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {
                name: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
                for name, q in quantiles.items()
            }
        )
        .drop("sketch")
    )


def approx_heavy_items(
    spark: SparkSession, tables: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: every item with at least ``share`` of the sales rows, and none with less than half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. The sketch is sized to keep
    this below a quarter of ``share``, and the threshold is set midway between the two limits.
    """
    num_counters = F.lit(math.ceil(20 / share))
    max_results = F.lit(math.ceil(2 / share))
    top_k_sketch = _MergeableAggregate(
        F.call_function("approx_top_k_accumulate", F.col(ITEM), num_counters),
        lambda partials: F.call_function(
            "approx_top_k_combine", partials, num_counters
        ),
    )
    # Group by a constant key: otherwise empty partitions also run the combiner, and Spark's fails on empty input.
    sales = (
        read_sales(spark, tables)
        .filter(F.col(ITEM).isNotNull())
        .withColumn("all_rows", F.lit(True))
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return (
        _aggregate_in_two_stages(
            sales, ["all_rows"], sketch=top_k_sketch, total_rows=_row_count()
        )
        .select(F.inline(top_items).alias(ITEM, "est_rows"), "total_rows")
        .filter(F.col("est_rows") >= 0.75 * share * F.col("total_rows"))
    )
