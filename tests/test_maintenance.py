from collections import Counter
from datetime import date

import pytest

from tests.compare import assert_matches_sql
from tests.samples import to_row_multiset, make_sale, write_tables
from tillgrid import BadValueError, PanelSpec, history_cells
from tillgrid.maintenance.codes import item_code_book_extend
from tillgrid.maintenance.panel import (
    backfill,
    cells_table,
    cells_with_placeholders,
    panel_late_refresh,
    panel_month_rollover,
    refresh_panel,
    roll_over_month,
    summarize_stored_months,
)
from tillgrid.maintenance.totals import merge_sales, monthly_totals_upsert, totals_table
from tillgrid.sources import files
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.sources.workspace import literal_table
from tillgrid.streaming.batches import SALES_SCHEMA


def test_merge_is_atomic_and_idempotent(spark, tmp_path, stop_before_commit):
    totals = totals_table(spark, str(tmp_path))

    def read_totals():
        return to_row_multiset(
            totals.read().select(
                "date_block_num", "item_id", "item_cnt_month", "sale_rows"
            )
        )

    merge_sales(
        totals,
        literal_table(
            spark, [make_sale(0, 1, 7, 2.0), make_sale(1, 1, 7, 30.0)], SALES_SCHEMA
        ),
        "first",
    )
    month_0_files = totals.read([0]).inputFiles()
    late_sales = literal_table(
        spark, [make_sale(1, 1, 7, -3.0), make_sale(1, 1, 8)], SALES_SCHEMA
    )
    with stop_before_commit("monthly_totals"):
        merge_sales(totals, late_sales, "second")
    assert read_totals() == Counter([(0, 7, 2.0, 1), (1, 7, 30.0, 1)])

    for _ in range(2):
        merge_sales(totals, late_sales, "second")
    assert read_totals() == Counter([(0, 7, 2.0, 1), (1, 7, 27.0, 2), (1, 8, 1.0, 1)])
    assert totals.read([0]).inputFiles() == month_0_files


def test_rerun_ingests_new_rows_and_replay_is_noop(spark, tmp_path):
    tables = tmp_path / "tables"
    output = f"{tmp_path}/out"
    sales = [
        make_sale(0, 1, 7),
        make_sale(32, 1, 8),
        make_sale(32, 1, 8, received="2023-09-10 20:00:00.000001"),
        make_sale(33, 1, 9),
    ]
    backdated_sale = make_sale(1, 2, 7)
    for rows in (sales[:2], sales, [*sales, backdated_sale]):
        write_tables(tables, daily_sales=rows)
        for job in (monthly_totals_upsert, item_code_book_extend):
            assert_matches_sql(
                job(spark, str(tables), output).toArrow(), job, str(tables)
            )

    paths_before = set(tmp_path.rglob("*"))
    for job in (monthly_totals_upsert, item_code_book_extend):
        job(spark, str(tables), output)
    assert set(tmp_path.rglob("*")) == paths_before
    with pytest.raises(BadValueError, match="lacks 4 of the rows"):
        monthly_totals_upsert(
            spark, write_tables(tables, daily_sales=sales[:1]), output
        )


def test_out_of_range_months_share_one_partition_without_data_loss(spark, tmp_path):
    totals = totals_table(spark, str(tmp_path))
    months = [3, -1, -7, *range(5_000, 5_100)]
    merge_sales(
        totals,
        literal_table(
            spark, [(month, *make_sale(0, 1, 7)[1:]) for month in months], SALES_SCHEMA
        ),
        "first",
    )
    assert set(totals.partitions()) == {"3", "-1"}
    assert to_row_multiset(totals.read().select("date_block_num")) == Counter(
        zip(months)
    )


def test_resumed_backfill_matches_uninterrupted_backfill(spark, odd_tables, tmp_path):
    sales = read_sales(spark, odd_tables)
    panel = cells_table(spark, str(tmp_path))
    original_write = files.write_new_text

    def fail_in_month_17(spark, path, text):
        if path.startswith(panel.path) and "date_block_num=17" in text:
            raise InterruptedError
        original_write(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_new_text", fail_in_month_17)
        backfill(panel, sales, run=1)
    assert (
        panel.read().filter("date_block_num >= 17").isEmpty()
        and len(panel.unused_folders()) == 1
    )

    committed_files = set(panel.read().inputFiles())
    backfill(panel, sales, run=2)
    assert set(panel.read(range(17)).inputFiles()) == committed_files
    assert to_row_multiset(panel.read()) == to_row_multiset(history_cells(sales))
    run_by_month = dict(
        summarize_stored_months(panel)
        .select("date_block_num", "written_by_run")
        .collect()
    )
    assert run_by_month == {
        month: 1 if month < 17 else 2 for month in range(34) if month not in (5, 20)
    }
    assert panel.batches() == [f"month-{month}" for month in range(34)]


def test_refresh_adds_zero_cells_and_is_idempotent(spark, tmp_path):
    sales = [
        make_sale(0, 1, 7),
        make_sale(1, 1, 7, 25.0),
        make_sale(1, 1, 7, 1.0, received="2023-10-20"),
        make_sale(2, 1, 7),
        make_sale(2, 1, 7, -1.0, received="2023-10-20"),
        make_sale(2, 2, 8, received="2023-10-16"),
    ]
    tables = write_tables(tmp_path / "tables", daily_sales=sales)
    output = f"{tmp_path}/out"
    assert to_row_multiset(panel_late_refresh(spark, tables, output)) == Counter(
        [
            (2, 1, 7, "updated", 1.0, 0.0),
            (2, 1, 8, "inserted", None, 0.0),
            (2, 2, 7, "inserted", None, 0.0),
            (2, 2, 8, "inserted", None, 1.0),
        ]
    )
    assert panel_late_refresh(spark, tables, output).isEmpty()
    panel = cells_table(spark, output)
    assert to_row_multiset(panel.read()) == to_row_multiset(
        history_cells(read_sales(spark, tables))
    )
    assert [directory.rsplit("/", 1)[1] for directory in panel.unused_folders()] == [
        "date_block_num=2"
    ]


def test_rollover_rewrites_two_months_and_is_idempotent(spark, odd_tables, tmp_path):
    for _ in range(2):
        panel_month_rollover(spark, odd_tables, str(tmp_path))
    panel = cells_table(spark, str(tmp_path))
    expected = cells_with_placeholders(
        read_sales(spark, odd_tables), read_table(spark, odd_tables, "scoring_pairs")
    )
    assert to_row_multiset(panel.read()) == to_row_multiset(expected)
    assert [directory.rsplit("/", 1)[1] for directory in panel.unused_folders()] == [
        "date_block_num=33"
    ]


def test_backfill_rollover_and_refresh_match_full_rebuild(spark, odd_tables, tmp_path):
    sales = read_sales(spark, odd_tables)
    scoring_pairs = read_table(spark, odd_tables, "scoring_pairs")
    early_sales = sales.filter("cast(received_at as date) < '2023-10-16'")
    panel = cells_table(spark, str(tmp_path))
    backfill(panel, early_sales, run=1, spec=PanelSpec(scoring_month=33))
    roll_over_month(panel, early_sales, scoring_pairs)
    refresh_panel(panel, sales, date(2023, 10, 16))
    assert to_row_multiset(panel.read()) == to_row_multiset(
        cells_with_placeholders(sales, scoring_pairs)
    )
