from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.samples import NAN, to_row_multiset
from tillgrid import Inputs, PanelSpec, enrich, full_grid, sum_by_cell
from tillgrid.functions.numeric import clip, revenue
from tillgrid.operators.totals import build_sparse_panel
from tillgrid.plans.panel import panel_table, training_panel
from tillgrid.sources.tables import read_sales
from tillgrid.sources.workspace import literal_table

SALES_SCHEMA = "date_block_num int, shop_id int, item_id int, item_price double, item_cnt_day double"
SALES = [
    (0, 2, 100, 10.0, 1.0),
    (0, 2, 100, 10.0, 2.0),
    (0, 10, 200, 5.5, 25.0),
    (1, 10, 100, 12.0, 4.0),
    (1, 10, 300, 2.0, 20.0),
]
EIGHT_ROW_PANEL = [
    (0, 0, 3.0, 100, 0, 0, 0, 1),
    (0, 0, 0.0, 200, 0, 1, 1, 0),
    (0, 1, 0.0, 100, 1, 0, 0, 1),
    (0, 1, 20.0, 200, 1, 1, 1, 0),
    (1, 1, 4.0, 100, 1, 0, 0, 1),
    (1, 1, 20.0, 300, 1, 9, None, None),
    (2, 0, 0.0, 100, 0, 0, 0, 1),
    (2, 2, 0.0, 400, 2, None, None, None),
]


@pytest.fixture
def inputs(spark) -> Inputs:
    shops = [
        ('Alpha Mall "North"', 2),
        ("Omega Киоск", 7),
        ("!Beta Street, 5", 10),
        ('Gamma "Plaza", east', 59),
    ]
    return Inputs(
        literal_table(spark, SALES, SALES_SCHEMA),
        literal_table(
            spark, [(0, 2, 100), (1, 59, 400)], "ID int, shop_id int, item_id int"
        ),
        literal_table(spark, shops, "shop_name string, shop_id int"),
        literal_table(
            spark, [(100, 0), (200, 1), (300, 9)], "item_id int, item_category_id int"
        ),
        literal_table(
            spark,
            [("Books - Guides", 0), ("Films - Blu-Ray", 1)],
            "item_category_name string, item_category_id int",
        ),
    )


def test_rejects_invalid_clip_bounds(inputs):
    with pytest.raises(ValueError, match="clip_low"):
        PanelSpec(clip_low=5, clip_high=1)
    with pytest.raises(ValueError, match="include 0"):
        build_sparse_panel(inputs.daily_sales, PanelSpec(clip_low=1))


def test_grid_cross_joins_active_shops_and_items_per_month(inputs):
    cells = [
        tuple(row) for row in full_grid(inputs.daily_sales, ordered=True).collect()
    ]
    assert cells == [
        (0, 2, 100),
        (0, 2, 200),
        (0, 10, 100),
        (0, 10, 200),
        (1, 10, 100),
        (1, 10, 300),
    ]


def test_totals_drop_null_keys_and_treat_missing_units_as_zero(spark):
    rows = [(0, 1, 1, 1.0, NAN), (0, 1, 1, 1.0, None), (0, None, 1, 1.0, 5.0)]
    rows += [(0, 1, 2, 1.0, -3.0), (0, 1, 2, 1.0, NAN)]
    assert to_row_multiset(
        sum_by_cell(literal_table(spark, rows, SALES_SCHEMA))
    ) == Counter([(0, 1, 1, 0.0), (0, 1, 2, -3.0)])


def test_clip_preserves_null_and_nan(spark):
    df = literal_table(spark, [(-1.0,), (7.5,), (21.0,), (None,), (NAN,)], "x double")
    assert (
        str([row[0] for row in df.select(clip(F.col("x"), 0, 20)).collect()])
        == "[0.0, 7.5, 20.0, None, nan]"
    )


def test_revenue_does_not_overflow_small_integer_types(spark):
    sales = literal_table(
        spark, [(30_000, 100)], "item_price smallint, item_cnt_day tinyint"
    )
    assert sales.select(revenue()).first()[0] == 3_000_000.0


def test_enrichment_keeps_unmatched_rows(spark, inputs):
    df = literal_table(spark, [(None, 300), (2, None)], "shop_id int, item_id int")
    assert to_row_multiset(enrich(df, *inputs[2:])) == Counter(
        [(None, 300, None, 9, None), (2, None, 'Alpha Mall "North"', None, None)]
    )


def test_single_month_read_prunes_other_partitions(spark, small_tables, tmp_path):
    panel_df = training_panel(spark, small_tables, str(tmp_path))
    month_df = panel_table(spark, str(tmp_path)).read([7])
    assert all("date_block_num=7/" in path for path in month_df.inputFiles())
    assert month_df.count() == panel_df.filter("date_block_num = 7").count() > 0


@pytest.mark.parametrize("huge", [False, True])
def test_single_month_grid_is_distributed_across_partitions(
    spark, medium_tables, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    single_month_df = read_sales(spark, medium_tables).withColumn(
        "date_block_num", F.col("date_block_num") * 0
    )
    partition_sizes = [
        row["count"]
        for row in full_grid(single_month_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_rerun_leaves_single_panel_readable_as_plain_parquet(
    spark, odd_tables, tmp_path
):
    counts = {
        training_panel(spark, odd_tables, str(tmp_path)).count() for _ in range(2)
    }
    assert counts == {spark.read.parquet(f"{tmp_path}/panel").count()}
