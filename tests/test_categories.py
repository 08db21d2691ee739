"""Tests for applying catalog changes to a stored panel. The malformed lines are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.samples import (
    ITEM_HEADER,
    write_landing_file,
    list_files,
    get_final_plan,
    to_row_multiset,
    make_sale,
    corrupt_file,
    write_rows,
    write_tables,
)
from tillgrid import BadValueError, sum_by_cell
from tillgrid.maintenance.categories import (
    CATEGORY_ATTRIBUTES,
    categorized_panel,
    get_panel_items,
    get_latest_change_id,
    get_category_changes_since,
    read_panel_as_of,
    panel_recategorize,
    recategorize,
    write_panel_cells,
)
from tillgrid.operators.buckets import bucket_count
from tillgrid.sources.tables import read_table
from tillgrid.sources.workspace import literal_table

CATEGORIES = [(10, "Books - Guides"), (20, "Games - Cards"), (30, None)]
CATALOG = [
    (1, "moves", 10),
    (2, "stays", 20),
    (3, "loses its category", 10),
    (4, "to unknown", None),
    (6, "", 10),
]
SALES = [
    *(make_sale(0, 1, item, units=item * 5.0) for item in range(1, 7)),
    make_sale(1, 1, 1),
    make_sale(1, 2, 2),
]
PANEL_INPUTS = ["daily_sales", "item_catalog", "item_categories"]


@pytest.fixture
def folders(tmp_path) -> tuple[str, str, str]:
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        9,
        [
            ITEM_HEADER,
            "a,1,30",
            "b,2,10",
            "c,3,NA",
            "d,4,99",
            "newly listed,5,10",
            "unsold,7,10",
        ],
    )
    write_landing_file(
        landing_dir,
        10,
        [
            ITEM_HEADER,
            "a,1,10",
            '"a, again",1,20',
            "b,2,20",
            "f,6,30",
            "too,2,many,10",
            "no id,,10",
        ],
    )
    tables_dir = write_tables(
        tmp_path / "tables",
        daily_sales=SALES,
        item_catalog=CATALOG,
        item_categories=CATEGORIES,
    )
    return tables_dir, str(landing_dir), f"{tmp_path}/out"


def test_writes_only_changed_cells_and_rerun_is_idempotent(spark, folders):
    assert to_row_multiset(panel_recategorize(spark, *folders)) == Counter(
        [
            *(
                (month, shop, 1, 10, 20, 1, 0)
                for month, shop in [(0, 1), (1, 1), (1, 2)]
            ),
            (0, 1, 3, 10, None, None, None),
            (0, 1, 4, None, 99, None, None),
            (0, 1, 5, None, 10, 0, 1),
            (0, 1, 6, 10, 30, None, None),
        ]
    )
    panel = categorized_panel(spark, folders[2])
    attributes = {
        1: (20, 1, 0),
        2: (20, 1, 0),
        3: (None,) * 3,
        4: (99, None, None),
        5: (10, 0, 1),
        6: (30, None, None),
    }
    cells = [(0, 1, item, min(item * 5, 20)) for item in range(1, 7)]
    cells += [
        (1, shop, item, float(shop == item)) for shop in (1, 2) for item in (1, 2)
    ]
    assert to_row_multiset(panel.read()) == Counter(
        (*cell, *attributes[cell[2]]) for cell in cells
    )
    assert spark.read.parquet(f"{panel.path}/data").count() == len(cells) + 7

    files_before = list_files(folders[2])
    assert (
        panel_recategorize(spark, *folders).isEmpty()
        and list_files(folders[2]) == files_before
    )


def test_retry_after_crash_applies_changes_and_new_category_shifts_all_codes(
    spark, folders, tmp_path, stop_before_commit
):
    panel_recategorize(spark, *folders)
    panel = categorized_panel(spark, folders[2])
    before = to_row_multiset(panel.read())

    write_landing_file(tmp_path / "landing", 11, [ITEM_HEADER, "back again,1,10"])
    write_rows(
        tmp_path / "tables/item_categories.parquet",
        "item_categories",
        [*CATEGORIES, (99, "Art - Dice")],
    )
    with stop_before_commit("categorized_panel"):
        panel_recategorize(spark, *folders)
    assert to_row_multiset(panel.read()) == before
    assert {row[2:] for row in panel_recategorize(spark, *folders).collect()} == {
        (1, 20, 10, 1, 2)
    }
    after = to_row_multiset(panel.read())
    assert Counter(row[:4] for row in after.elements()) == Counter(
        row[:4] for row in before
    )
    assert {row[4:] for row in after} == {
        (10, 1, 2),
        (20, 2, 0),
        (99, 0, 1),
        (30, None, None),
        (None, None, None),
    }


def test_unchanged_assignment_is_noop_and_panel_is_not_shuffled(
    spark, folders, as_if_huge
):
    panel_recategorize(spark, *folders)
    panel = categorized_panel(spark, folders[2])
    categories = read_table(spark, folders[0], "item_categories")
    unchanged_df = literal_table(
        spark, [(2, 20)], "item_id bigint, item_category_id bigint"
    )
    files_before = list_files(folders[2])
    assert (
        recategorize(panel, unchanged_df, categories).isEmpty()
        and list_files(folders[2]) == files_before
    )
    with pytest.raises(BadValueError, match="more than once"):
        recategorize(panel, unchanged_df.union(unchanged_df), categories)
    assert (
        get_final_plan(
            panel.read().join(unchanged_df.select("item_id"), "item_id")
        ).count("Exchange")
        == 1
    )


def test_incremental_run_reads_only_new_file_and_affected_bucket(
    spark, folders, tmp_path
):
    panel_recategorize(spark, *folders)
    panel = categorized_panel(spark, folders[2])
    num_buckets = bucket_count(panel.current_folders()[0].split("/")[-2])
    bucket_id = (
        spark.range(2, 3).select(F.pmod(F.hash("id"), F.lit(num_buckets))).first()[0]
    )
    cell_files = tmp_path.glob("out/categorized_panel/**/*.parquet")
    other_bucket_files = [
        path for path in cell_files if f"_{bucket_id:05d}." not in path.name
    ]
    for path in [*other_bucket_files, *tmp_path.glob("landing/*/*")]:
        corrupt_file(path)

    write_landing_file(
        tmp_path / "landing", 11, [ITEM_HEADER, "moves at last,2,10", "restated,6,30"]
    )
    changes_df = panel_recategorize(spark, *folders)
    assert other_bucket_files and to_row_multiset(changes_df) == {
        (month, shop, 2, 20, 10, 0, 1): 1 for month, shop in [(0, 1), (1, 1), (1, 2)]
    }
    assert to_row_multiset(get_panel_items(panel).filter("item_id IN (2, 6)")) == {
        (2, 10, 0, 1): 1,
        (6, 30, None, None): 1,
    }


def test_updates_cells_written_by_another_job_without_duplicates(
    spark, folders, monkeypatch
):
    monkeypatch.setattr("tillgrid.maintenance.categories.MAX_PRUNING_VALUES", 0)
    panel_recategorize(spark, *folders)
    panel = categorized_panel(spark, folders[2])
    categories = read_table(spark, folders[0], "item_categories")
    panel.merge(
        literal_table(spark, [(2, 1, 2, 3.0, 30, None, None)], panel.read().schema)
    )
    assignments_df = literal_table(
        spark, [(2, 10)], "item_id bigint, item_category_id bigint"
    )
    changes_df = recategorize(panel, assignments_df, categories).select(
        "date_block_num", "shop_id", "old_category_id"
    )
    assert to_row_multiset(changes_df) == Counter(
        [(0, 1, 20), (1, 1, 20), (1, 2, 20), (2, 1, 30)]
    )
    assert to_row_multiset(get_panel_items(panel)) == to_row_multiset(
        panel.read().select("item_id", *CATEGORY_ATTRIBUTES).distinct()
    )


def test_change_log_survives_crash_and_supports_time_travel(
    spark, folders, tmp_path, stop_before_commit
):
    panel = categorized_panel(spark, folders[2])
    write_panel_cells(
        panel, *(read_table(spark, folders[0], name) for name in PANEL_INPUTS)
    )
    snapshots = [to_row_multiset(panel.read())]
    panel_recategorize(spark, *folders)
    snapshots.append(to_row_multiset(panel.read()))

    write_landing_file(tmp_path / "landing", 11, [ITEM_HEADER, "back again,1,10"])
    write_rows(
        tmp_path / "tables/item_categories.parquet",
        "item_categories",
        [*CATEGORIES, (99, "Art - Dice")],
    )
    with stop_before_commit("categorized_panel_items"):
        panel_recategorize(spark, *folders)
    snapshots.append(to_row_multiset(panel.read()))
    assert (
        panel_recategorize(spark, *folders).isEmpty()
        and get_latest_change_id(panel) == 2
    )
    assert to_row_multiset(get_category_changes_since(panel, 1)) == {
        (2, *month_shop, 1, 20, 10, 1, 2): 1 for month_shop in [(0, 1), (1, 1), (1, 2)]
    }
    assert (
        get_category_changes_since(panel, 0).count() == 10
        and get_category_changes_since(panel, 2).isEmpty()
    )
    assert [
        to_row_multiset(read_panel_as_of(panel, change_id)) for change_id in range(3)
    ] == snapshots
    with pytest.raises(ValueError, match="0 to 2, and not 3"):
        read_panel_as_of(panel, 3)


def test_rebuilt_panel_reprocesses_landing_files(spark, folders):
    changes = to_row_multiset(panel_recategorize(spark, *folders))
    panel = categorized_panel(spark, folders[2])
    write_panel_cells(
        panel, *(read_table(spark, folders[0], name) for name in PANEL_INPUTS)
    )
    assert (
        to_row_multiset(panel_recategorize(spark, *folders)) == changes
        and get_latest_change_id(panel) == 1
    )


def test_bucket_count_scales_with_cell_count(
    spark, sparse_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillgrid.operators.grid.MAX_CELLS_PER_TASK", 300)
    panel = categorized_panel(spark, str(tmp_path))
    write_panel_cells(
        panel, *(read_table(spark, sparse_tables, name) for name in PANEL_INPUTS)
    )
    assert bucket_count(panel.current_folders()[0].split("/")[-2]) == pytest.approx(
        9_300 / 300, rel=0.2
    )
    assert panel.read().count() == 9_300
    assert to_row_multiset(get_panel_items(panel)) == to_row_multiset(
        panel.read().select("item_id", *CATEGORY_ATTRIBUTES).distinct()
    )


def test_large_sales_table_is_aggregated_in_fixed_size_partitions(
    spark, sparse_tables, small_tasks
):
    sales = read_table(spark, sparse_tables, "daily_sales")
    totals = sum_by_cell(sales)
    assert totals.rdd.getNumPartitions() >= small_tasks
    assert to_row_multiset(totals) == to_row_multiset(
        sales.select("date_block_num", "shop_id", "item_id", "item_cnt_day")
    )
