"""Tests for streaming state across micro-batches and recovery from mid-batch failures."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.samples import (
    NAN,
    SALES_HEADER,
    write_landing_file,
    to_row_multiset,
    make_sale,
    write_rows,
)
from tillgrid import SALES_CONTRACT
from tillgrid.maintenance.panel import cells_table
from tillgrid.maintenance.totals import totals_table
from tillgrid.model import SALE_COLUMNS
from tillgrid.operators import merge
from tillgrid.operators.merge import find_existing_rows
from tillgrid.session import with_settings
from tillgrid.sources.deliveries import stream_deliveries
from tillgrid.sources.workspace import literal_table
from tillgrid.streaming.batches import run_available_now, read_sales_stream
from tillgrid.streaming.ingest import (
    read_accepted_lines,
    create_ingest_writer,
    read_quarantined_lines,
)
from tillgrid.streaming.monitor import get_monitor_table, monitor_writer
from tillgrid.streaming.month_close import MonthClose
from tillgrid.streaming.resent import (
    get_deduplicated_sales_table,
    distinct_sales_writer,
)
from tillgrid.streaming.revenue import get_revenue_table, create_revenue_writer
from tillgrid.streaming.totals import panel_writer, stream_monthly_totals, totals_writer


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/out"


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a helper that lands any given sales, then runs a writer from its checkpoint over all available data."""

    def run_stream(create_writer, *rows):
        landing = tmp_path / "landing"
        if rows:
            write_rows(
                landing / f"{len(list(landing.glob('*')))}.parquet",
                "daily_sales",
                list(rows),
            )
        run_available_now(create_writer(read_sales_stream(spark, str(landing)), output))

    return run_stream


def test_totals_count_rows_exactly_once_after_restart(
    spark, feed, output, stop_at_commit
):
    feed(totals_writer, make_sale(0, 1, 7, 25.0), make_sale(0, None, 7))
    with stop_at_commit("monthly_totals"):
        feed(
            totals_writer,
            make_sale(0, 1, 7, -3.0, received="2023-01-01"),
            make_sale(40, 1, 7, NAN),
        )
    feed(totals_writer)
    totals_df = (
        totals_table(spark, output)
        .read()
        .select("date_block_num", "item_cnt_month", "sale_rows")
    )
    assert to_row_multiset(totals_df) == Counter([(0, 22.0, 2), (40, 0.0, 1)])


def test_panel_is_complete_after_every_batch(spark, feed, output, stop_at_commit):
    first_received = datetime(2021, 1, 10, 20)
    second_received = datetime(2021, 3, 1)
    cells = [
        (0, 1, 7, 2.0, first_received),
        (0, 1, 8, 0.0, second_received),
        (0, 2, 7, 0.0, second_received),
        (0, 2, 8, 3.0, second_received),
    ]
    expected_by_batch = {1: Counter(cells[:1]), 2: Counter(cells)}
    panel = cells_table(spark, output)

    feed(panel_writer, make_sale(0, 1, 7, 2.0))
    assert to_row_multiset(panel.read()) == expected_by_batch[1]
    with stop_at_commit("panel_cells") as committed:
        feed(panel_writer, make_sale(0, 2, 8, 3.0, received="2021-03-01"))
    assert to_row_multiset(panel.read()) == expected_by_batch[2 if committed else 1]
    feed(panel_writer)
    assert to_row_multiset(panel.read()) == expected_by_batch[2]


def test_panel_upserts_only_new_or_changed_cells(spark, feed, output):
    panel = cells_table(spark, output)

    def ingest_and_get_written_cells(row):
        folders_before = set(panel.current_folders())
        feed(panel_writer, row)
        assert folders_before <= set(panel.current_folders())
        new_layers = [
            spark.read.parquet(folder)
            for folder in set(panel.current_folders()) - folders_before
        ]
        return sorted(
            cell
            for layer in new_layers
            for cell in layer.select("shop_id", "item_id", "target").collect()
        )

    feed(panel_writer, make_sale(0, 1, 7), make_sale(0, 2, 8, 25.0), make_sale(0, 2, 9))
    assert ingest_and_get_written_cells(
        make_sale(0, 1, 8, 2.0, received="2023-01-01")
    ) == [(1, 8, 2.0)]
    assert (
        ingest_and_get_written_cells(make_sale(0, 2, 8, -1.0, received="2023-01-02"))
        == []
    )
    assert ingest_and_get_written_cells(
        make_sale(0, 3, 7, 4.0, received="2023-01-03")
    ) == [(3, 7, 4.0), (3, 8, 0.0), (3, 9, 0.0)]
    assert ingest_and_get_written_cells(
        make_sale(0, 3, 9, 1.0, received="2022-01-01")
    ) == [(3, 7, 4.0), (3, 8, 0.0), (3, 9, 1.0)]
    assert to_row_multiset(panel.read().select("known_since")) == {
        (datetime(2021, 1, 10, 20),): 6,
        (datetime(2022, 1, 1),): 3,
    }


def test_closed_months_are_immutable(spark, feed, output, stop_at_commit):
    month_close = MonthClose(spark, output)

    def create_writer(sales_df, _):
        return month_close.writer(sales_df)

    feed(
        create_writer,
        make_sale(0, 1, 7, 2.0),
        make_sale(0, 1, 7, 1.0, received="2021-02-05 23:59:59.999999"),
    )
    assert month_close.closed.read().isEmpty()
    with stop_at_commit("closed_totals"):
        feed(
            create_writer,
            make_sale(0, 1, 7, 5.0, received="2021-02-06"),
            make_sale(1, 1, 7, 4.0),
        )
    feed(create_writer)
    assert to_row_multiset(month_close.closed.read()) == Counter([(0, 1, 2, 3.0)])

    feed(create_writer, make_sale(0, 2, 7, 9.0, received="2021-02-20"))
    assert (
        to_row_multiset(month_close.closed.read()) == Counter([(0, 1, 2, 3.0)])
        and month_close.late.read().count() == 2
    )
    month_close.close_months()
    assert to_row_multiset(month_close.summary()) == Counter(
        [(0, 1, 2, 3.0, 1, 5.0), (0, 2, 0, 0.0, 1, 9.0), (1, 1, 1, 4.0, 0, 0.0)]
    )


def test_on_time_row_for_closed_month_is_stored_separately_and_not_marked_late(
    spark, feed, output
):
    month_close = MonthClose(spark, output)
    feed(
        lambda sales_df, _: month_close.writer(sales_df),
        make_sale(0, 1, 7, 2.0),
        make_sale(1, 1, 7),
    )
    feed(lambda sales_df, _: month_close.writer(sales_df), make_sale(0, 1, 7, 5.0))
    assert to_row_multiset(month_close.summary()) == Counter([(0, 1, 2, 7.0, 0, 0.0)])
    assert to_row_multiset(month_close.closed.read()) == Counter([(0, 1, 1, 2.0)])
    assert (
        to_row_multiset(month_close.stragglers.read())
        == Counter([make_sale(0, 1, 7, 5.0)])
        and month_close.late.read().isEmpty()
    )


def test_monitor_counts_rows_exactly_once_after_restart(
    spark, feed, output, stop_at_commit
):
    feed(monitor_writer, make_sale(0, 1, 7, price=-1.0), make_sale(1, 1, 7, price=NAN))
    with stop_at_commit("validation_monitor"):
        feed(monitor_writer, make_sale(0, 1, 7, price=float("inf")))
    feed(monitor_writer)
    feed(monitor_writer, make_sale(0, 1, 7))
    price_metrics_df = (
        get_monitor_table(spark, output)
        .read()
        .filter("column_name = 'item_price'")
        .drop("column_name")
    )
    assert to_row_multiset(price_metrics_df) == Counter(
        [
            (date(2021, 1, 10), 3, 0, 2, 1, -1.0, float("inf")),
            (date(2021, 2, 10), 1, 1, 0, 0, None, None),
        ]
    )


def test_deduplicates_against_stored_sales_after_restart(
    spark, feed, output, stop_at_commit
):
    null_sale = (None,) * 6 + (datetime(2021, 1, 1),)
    feed(
        distinct_sales_writer,
        make_sale(0, 1, 7, None),
        make_sale(0, 1, 7, None),
        null_sale,
    )
    with stop_at_commit("distinct_sales"):
        feed(
            distinct_sales_writer,
            make_sale(0, 1, 7, NAN, received="2030-01-01"),
            make_sale(0, 1, 8),
            null_sale,
        )
    feed(distinct_sales_writer)
    stored_df = get_deduplicated_sales_table(spark, output).read().drop("sale_month")
    assert to_row_multiset(stored_df) == Counter(
        [make_sale(0, 1, 7, None), make_sale(0, 1, 8), null_sale]
    )


def test_deduplication_prunes_scan_to_batch_dates(spark, feed, output):
    other_day_sale = (*make_sale(0, 1, 7)[:5], date(2021, 1, 20), datetime(2021, 1, 21))
    feed(
        distinct_sales_writer,
        make_sale(0, 1, 7),
        make_sale(0, 1, 8),
        other_day_sale,
        make_sale(1, 1, 7),
    )
    table = get_deduplicated_sales_table(spark, output)
    batch_df = literal_table(
        spark, [(*make_sale(0, 1, 7), 202101)], table.read().schema
    )
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        duplicates_df = find_existing_rows(table, batch_df, SALE_COLUMNS, "sale_date")
        assert (
            "EqualTo(sale_date,2021-01-10)"
            in duplicates_df._jdf.queryExecution().executedPlan().toString()
        )
    assert duplicates_df.count() == 1 and all(
        "sale_month=202101" in path for path in duplicates_df.inputFiles()
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_days"), [(1 << 20, 100), (-1, 100), (-1, 1)]
)
def test_deduplicates_edge_cases_across_broadcast_and_pruning_limits(
    spark, feed, tmp_path, output, monkeypatch, broadcast_bytes, most_days
):
    monkeypatch.setattr(merge, "MAX_PRUNING_VALUES", most_days)
    # Synthetic sales, some with deliberately missing or corrupt dates.
    days = [
        None,
        date(1900, 1, 1),
        date(9999, 12, 31),
        date(2021, 1, 10),
        date(2021, 1, 11),
    ]
    existing_rows = [(0, None, 7, 0.0, None, day, datetime(2021, 2, 1)) for day in days]
    duplicate_rows = [
        (0, None, 7, -0.0, NAN, day, datetime(2021, 1, 1)) for day in days
    ]
    new_rows = [(0, 0, 7, 0.0, None, day, datetime(2021, 3, 1)) for day in days]
    with with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        feed(distinct_sales_writer, *existing_rows)
        write_rows(tmp_path / "landing" / "empty.parquet", "daily_sales", [])
        feed(distinct_sales_writer)
        feed(distinct_sales_writer, *duplicate_rows, *new_rows, *new_rows)
    assert to_row_multiset(
        get_deduplicated_sales_table(spark, output).read().drop("sale_month")
    ) == Counter(existing_rows + new_rows)


def test_late_sales_are_aggregated_by_sale_date(spark, feed, output, stop_at_commit):
    catalog_df = literal_table(
        spark, [(7, 3)], "item_id bigint, item_category_id bigint"
    )

    def create_writer(sales_df, output_dir):
        return create_revenue_writer(sales_df, output_dir, catalog_df)

    feed(create_writer, make_sale(0, 1, 7, 2.0), make_sale(0, 1, None))
    with stop_at_commit("category_revenue"):
        feed(
            create_writer,
            make_sale(0, 1, 7, -1.0, price=None, received="2023-01-01"),
            make_sale(0, 1, 999),
        )
    feed(create_writer)
    sale_date = date(2021, 1, 10)
    stored_df = get_revenue_table(spark, output).read().drop("sale_year")
    assert to_row_multiset(stored_df) == Counter(
        [(sale_date, 3, 2, 1.0, 20.0), (sale_date, None, 2, 2.0, 20.0)]
    )


def test_ingest_loads_or_quarantines_each_line_exactly_once(
    spark, tmp_path, output, stop_at_commit
):
    landing = tmp_path / "landing"

    def run_ingest():
        run_available_now(
            create_ingest_writer(
                stream_deliveries(spark, str(landing)), output, SALES_CONTRACT
            )
        )

    # The invalid lines are synthetic test data.
    write_landing_file(landing, 1, [SALES_HEADER, "0,1,7,5,1", "0,1,7,5,1", "oops"])
    run_ingest()
    write_landing_file(
        landing, 2, [SALES_HEADER, "0,1,7,5,1", "99999999999,1,7,5,1", "0,1,7,NA,1"]
    )
    with stop_at_commit("ingested_lines"):
        run_ingest()
    run_ingest()
    assert to_row_multiset(read_accepted_lines(spark, output)) == Counter(
        {(1, 0, 1, 7, 5.0, 1.0): 2, (2, 0, 1, 7, 5.0, 1.0): 1}
    )
    assert to_row_multiset(read_quarantined_lines(spark, output)) == Counter(
        [
            (1, "oops", "malformed", "*"),
            (2, "99999999999,1,7,5,1", "range", "date_block_num"),
            (2, "0,1,7,NA,1", "missing", "item_price"),
        ]
    )


def test_stream_can_start_with_empty_landing_folder(spark, tmp_path, output):
    landing = tmp_path / "landing"
    landing.mkdir()
    query = create_ingest_writer(
        stream_deliveries(spark, str(landing)), output, SALES_CONTRACT
    ).start()
    try:
        write_landing_file(tmp_path / "upload", 5, [SALES_HEADER, "0,1,7,5,1"])
        (tmp_path / "upload" / "file_id=5").rename(landing / "file_id=5")
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_row_multiset(read_accepted_lines(spark, output)) == Counter(
        [(5, 0, 1, 7, 5.0, 1.0)]
    )


def test_job_resumes_from_checkpoint_and_processes_new_files(
    spark, tmp_path, output, stop_at_commit
):
    landing = tmp_path / "landing"
    write_rows(landing / "first.parquet", "daily_sales", [make_sale(0, 1, 7, 15.0)])
    with stop_at_commit("monthly_totals"):
        stream_monthly_totals(spark, str(landing), output)
    write_rows(
        landing / "second.parquet",
        "daily_sales",
        [make_sale(0, 1, 7, 10.0), make_sale(1, 1, 7)],
    )
    for _ in range(2):
        totals_df = stream_monthly_totals(spark, str(landing), output)
        assert to_row_multiset(totals_df) == Counter(
            [(0, 1, 7, 2, 25.0, 20.0), (1, 1, 7, 1, 1.0, 1.0)]
        )
