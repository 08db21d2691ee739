"""Tests comparing sketch-based estimates with exact results."""

import numpy as np
import pytest

from tests import brute_force
from tests.samples import to_row_multiset
from tillgrid.model import CATEGORY, ITEM, MONTH, PAIR_KEY, PRICE, SHOP, UNITS
from tillgrid.reports.estimates import (
    approx_active_pairs,
    approx_grid_size,
    approx_heavy_items,
    approx_range_bounds,
)
from tillgrid.sources.tables import read_table


@pytest.fixture(params=["odd_tables", "large_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def several_lanes(monkeypatch):
    """Put each task in its own merge group so that the second merge stage is exercised."""
    monkeypatch.setattr("tillgrid.reports.estimates.TASKS_PER_MERGE", 1)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_grid_size(spark, tables):
    sales_by_month = dict(list(brute_force.history(tables).groupby(MONTH)))
    estimates = approx_grid_size(spark, tables).collect()
    assert sorted(row[MONTH] for row in estimates) == sorted(sales_by_month)
    for row in estimates:
        sales = sales_by_month[row[MONTH]]
        assert row.sale_rows == len(sales)
        assert row.est_shops == approx_estimate(sales[SHOP].nunique())
        assert row.est_items == approx_estimate(sales[ITEM].nunique())
        assert row.est_sold_cells == approx_estimate(
            len(sales.drop_duplicates(PAIR_KEY))
        )
        assert row.est_grid_cells == row.est_shops * row.est_items


def test_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, large_tables, tmp_path
):
    sales = read_table(spark, large_tables, "daily_sales")
    sales.union(sales).repartition(5).write.parquet(f"{tmp_path}/daily_sales.parquet")
    baseline_df, duplicated_df = (
        approx_grid_size(spark, tables_dir).drop("sale_rows")
        for tables_dir in (large_tables, str(tmp_path))
    )
    assert to_row_multiset(baseline_df) == to_row_multiset(duplicated_df)


def test_active_pairs(spark, tables):
    history = brute_force.history(tables)[[MONTH, *PAIR_KEY]]
    estimates = approx_active_pairs(spark, tables).collect()
    assert sorted(row[:2] for row in estimates) == [
        (month, window) for month in range(34) for window in (3, 12, 34)
    ]
    for month, window, sale_rows, pairs in estimates:
        sales = history[history[MONTH].between(month - window + 1, month)]
        assert (sale_rows, pairs) == (
            len(sales),
            approx_estimate(len(sales.drop_duplicates(PAIR_KEY))),
        )


def test_range_bounds(spark, tables):
    categories = brute_force.table(tables, "item_catalog").set_index(ITEM)[CATEGORY]
    sales = brute_force.table(tables, "daily_sales")
    groups = {
        (None if np.isnan(category) else category, measure): np.sort(
            rows[measure].dropna()
        )
        for category, rows in sales.groupby(sales[ITEM].map(categories), dropna=False)
        for measure in (PRICE, UNITS)
        if rows[measure].notna().any()
    }
    estimates = approx_range_bounds(spark, tables).collect()
    assert len(estimates) == len(groups)
    for category, measure, count, *bounds in estimates:
        values = groups[category, measure]
        assert count == len(values)
        for quantile, bound in zip((0.001, 0.5, 0.999), bounds, strict=True):
            ranks = np.flatnonzero(values == bound) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.0005 * count + 1


def assert_heavy_hitter_estimates(spark, tables_dir):
    counts = brute_force.table(tables_dir, "daily_sales")[ITEM].value_counts()
    row_count = counts.sum()
    heavy_hitters = approx_heavy_items(spark, tables_dir).collect()
    items = {row[ITEM] for row in heavy_hitters}
    assert len(items) == len(heavy_hitters)
    assert (
        set(counts[counts >= 0.002 * row_count].index)
        <= items
        <= set(counts[counts >= 0.001 * row_count].index)
    )
    assert all(
        abs(estimate - counts[item]) <= 0.001 * row_count and total == row_count
        for item, estimate, total in heavy_hitters
    )


def test_heavy_items(spark, tables):
    assert_heavy_hitter_estimates(spark, tables)


def test_heavy_items_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, as_if_huge
):
    item_id_expr = "if(id < 200000, id div 1000, if(id < 300000, 1000 + id div 499, id)) AS item_id"
    spark.range(500_000).selectExpr(item_id_expr).repartition(6).write.parquet(
        f"{tmp_path}/daily_sales.parquet"
    )
    assert_heavy_hitter_estimates(spark, str(tmp_path))


def test_range_bounds_with_high_cardinality_prices_and_all_nan_units(
    spark, empty_tables, tmp_path, as_if_huge
):
    count = 2_000_000
    sales = spark.range(count).selectExpr(
        "1L AS item_id", "id + 1D AS item_price", "double('NaN') AS item_cnt_day"
    )
    sales.write.parquet(f"{tmp_path}/daily_sales.parquet")
    read_table(spark, empty_tables, "item_catalog").write.parquet(
        f"{tmp_path}/item_catalog.parquet"
    )
    (row,) = approx_range_bounds(spark, str(tmp_path)).collect()
    assert row[:3] == (None, PRICE, count)
    assert row[3:] == pytest.approx(
        [quantile * count for quantile in (0.001, 0.5, 0.999)], abs=0.0005 * count
    )
