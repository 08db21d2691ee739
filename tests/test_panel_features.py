from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.samples import NAN, get_final_plan, to_row_multiset, make_sale, write_tables
from tillgrid import PanelSpec, sizing
from tillgrid.plans.features import build_features, feature_table, panel_feature_table
from tillgrid.reports.drift import scoring_drift_report
from tillgrid.sources.tables import read_inputs

SPEC = PanelSpec(scoring_month=3)


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        daily_sales=[
            make_sale(0, 1, 7, units=30.0, price=2.0),
            make_sale(0, 1, 7, units=None, price=4.0),
            make_sale(0, 2, 8, units=4.0, price=5.0),
            make_sale(2, 1, 7, units=1.0, price=NAN),
            make_sale(2, 2, 7, units=3.0, price=6.0),
        ],
        scoring_pairs=[(0, 1, 7), (1, 1, 7), (2, 2, 9), (3, 5, 8)],
        shops=[(1, "!Tula Mall"), (2, "Tula Station")],
        item_catalog=[(7, "atlas", 0), (8, "loose", None)],
        item_categories=[(0, "Books - Maps")],
    )


def test_features_match_hand_computed_values(spark, tables, tmp_path):
    no_history_features = (None, None, None, None, None, 0.0, 0.0)
    assert to_row_multiset(
        panel_feature_table(spark, tables, f"{tmp_path}/out", SPEC)
    ) == Counter(
        [
            *(
                (0, *cell, *no_history_features)
                for cell in [(1, 7, 20.0), (1, 8, 0.0), (2, 7, 0.0), (2, 8, 4.0)]
            ),
            (2, 1, 7, 1.0, 10.0, 10.0, 20.0, 3.0, 3.0, 0.0, 0.0),
            (2, 2, 7, 3.0, 2.0, 10.0, 0.0, None, 3.0, 0.0, 0.0),
            (3, 1, 7, 0.0, 7.0, 6.0, 10.5, 3.0, 6.0, 0.0, 18.0),
            (3, 2, 9, 0.0, 7 / 3, None, 4.0, None, None, 18.0, 0.0),
            (3, 5, 8, 0.0, None, 2.0, None, None, 5.0, 0.0, 0.0),
        ]
    )
    assert feature_table(spark, f"{tmp_path}/out").read([3]).count() == 3


def test_features_are_added_without_shuffling_cells(spark, small_tables):
    inputs = read_inputs(spark, small_tables)
    plan = get_final_plan(
        build_features(inputs.daily_sales, inputs.scoring_pairs, inputs.item_catalog)
    )
    assert "Exchange" not in plan.partition("ObjectHashAggregate")[0]


def test_drift_report_matches_hand_computed_values(spark, tables):
    category_dimensions = ["category", "main", "minor"]
    assert to_row_multiset(scoring_drift_report(spark, tables, SPEC)) == Counter(
        [
            *(
                (month, name, num_cells, 0.25, 0.25)
                for month, num_cells in [(0, 4), (2, 2)]
                for name in ("shop", "city")
            ),
            (0, "item", 4, 0.25, 0.25),
            *((0, name, 4, 0.0, 0.0) for name in category_dimensions),
            *((2, name, 2, 0.5, 0.5) for name in ["item", *category_dimensions]),
        ]
    )


def test_cells_per_task_are_bounded_without_changing_features(
    spark, sparse_tables, monkeypatch
):
    inputs = read_inputs(spark, sparse_tables)
    args = inputs.daily_sales, inputs.scoring_pairs, inputs.item_catalog, SPEC
    expected = to_row_multiset(build_features(*args))
    monkeypatch.setattr(
        sizing,
        "_tasks_for_files",
        lambda df: sizing.max_tasks(spark) + 2,
        raising=False,
    )
    monkeypatch.setattr("tillgrid.operators.grid.MAX_CELLS_PER_TASK", 150)
    rows = build_features(*args).withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) <= 600
