"""Tests for counting duplicate rows in input too large for the session's configured partition count."""

import pytest

from tests.samples import NAN, get_final_plan, to_row_multiset, make_sale, write_tables
from tillgrid import sizing
from tillgrid.operators.duplicates import count_duplicates
from tillgrid.plans.validation import validation_report
from tillgrid.sources.tables import read_table


def test_count_duplicates_uses_fixed_size_partitions_and_one_shuffle(
    spark, sparse_tables, small_tasks
):
    counts_df = count_duplicates(read_table(spark, sparse_tables, "daily_sales"))
    assert counts_df.rdd.getNumPartitions() >= small_tasks
    assert get_final_plan(counts_df).count("Exchange") == 1


@pytest.mark.parametrize(("frequent_from", "routes"), [(50, 2), (500_000, 1)])
def test_validation_report_is_the_same_with_and_without_skew_handling(
    spark, tmp_path, request, monkeypatch, frequent_from, routes
):
    sales = [make_sale(0, None, 1, units=units) for units in (NAN, None, 0.0, -0.0)] + [
        make_sale(0, 1, 2)
    ] * 200
    tables_dir = write_tables(
        tmp_path, daily_sales=sales + [make_sale(1, 1, item) for item in range(900)]
    )
    expected = to_row_multiset(validation_report(spark, tables_dir))
    request.getfixturevalue("small_tasks")
    monkeypatch.setattr(sizing, "FREQUENT_KEY_ROWS", frequent_from)
    report = validation_report(spark, tables_dir)
    assert to_row_multiset(report) == expected and ("duplicate", "*", 201) in expected
    plan = get_final_plan(report)
    assert plan.count("FileScan") == routes and "REPARTITION_BY_NUM" in plan
