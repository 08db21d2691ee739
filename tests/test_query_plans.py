"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from tests.samples import get_final_plan
from tillgrid import history_cells
from tillgrid.jobs import JOBS
from tillgrid.session import with_settings
from tillgrid.sources.tables import Inputs, read_sales, read_table


def test_grid_is_not_shuffled_after_expansion(spark, medium_tables):
    post_expansion_plan, _ = get_final_plan(
        history_cells(read_sales(spark, medium_tables))
    ).split("BroadcastHashJoin", 1)
    assert "Exchange" not in post_expansion_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, medium_tables):
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_final_plan(history_cells(read_sales(spark, medium_tables)))
    assert "LessThanOrEqual(date_block_num,33)" in plan
    assert (
        "ReadSchema: struct<date_block_num:int,shop_id:bigint,item_id:bigint,item_cnt_day:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "validation_report",
        "quality_by_shop_month",
        "period_coverage",
        "panel_reconciliation",
        "category_revenue_rollup",
        "top_items_by_shop_month",
        "price_demand_correlation",
        "approx_active_pairs",
    ],
)
def test_sales_are_scanned_once(spark, small_tables, name):
    plan = get_final_plan(JOBS[name](spark, small_tables))
    assert len(re.findall(r"FileScan parquet \[date_block_num", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_top_items_applies_window_group_limit_before_shuffle(spark, medium_tables):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(JOBS["top_items_by_shop_month"](spark, medium_tables)),
    )


@pytest.fixture(scope="module")
def skewed_tables(spark, medium_tables, tmp_path_factory) -> str:
    """Copy the medium tables, reassigning half of all sales to one item to create data skew."""
    directory = tmp_path_factory.mktemp("skewed")
    for name in Inputs._fields:
        df = read_table(spark, medium_tables, name)
        if name == "daily_sales":
            df = df.withColumn(
                "item_id", F.expr("if(shop_id % 2 = 0, 22169, item_id)")
            ).repartition(8)
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "name",
    ["enrich_sales", "label_encode_keys", "price_outliers", "approx_range_bounds"],
)
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, skewed_tables, as_if_huge, name
):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with with_settings(spark, low_skew_threshold_conf):
        assert re.search(
            r"SortMergeJoin\(skew=true\) \[item_id",
            get_final_plan(JOBS[name](spark, skewed_tables)),
        )
