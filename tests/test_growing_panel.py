"""Test that the number of cells per task stays bounded as the streamed panel grows."""

import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.samples import get_final_plan, to_row_multiset
from tillgrid.maintenance.panel import cells_table
from tillgrid.operators import grid, merge
from tillgrid.session import with_settings
from tillgrid.sizing import max_tasks
from tillgrid.sources.workspace import literal_table
from tillgrid.streaming.totals import stream_panel_cells


def test_large_batch_expansion_bounds_cells_per_task(
    spark, sparse_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(grid, "MAX_CELLS_PER_TASK", 300)
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{sparse_tables}/daily_sales.parquet", tmp_path / "landing")
    assert (
        stream_panel_cells(spark, f"{tmp_path}/landing", f"{tmp_path}/out").count()
        == 9_300
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("out/panel_cells/data/**/*.parquet")
        )
        <= 600
    )


def test_merge_on_read_bounds_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "MAX_KEYS_PER_TASK", 100, raising=False)
    panel = cells_table(spark, str(tmp_path))
    for start_id, target in [(0, 1), (1_000, 2)]:
        columns = (
            "0 AS date_block_num",
            "nullif(id % 2, 0) AS shop_id",
            "id AS item_id",
            f"{target}D AS target",
        )
        panel.merge(spark.range(start_id, start_id + 2_000).selectExpr(*columns))
    assert to_row_multiset(panel.read()) == {
        (0, item % 2 or None, item, 1.0 + (item >= 1_000)): 1 for item in range(3_000)
    }
    assert "Broadcast" not in get_final_plan(panel.read())
    assert (
        max(to_row_multiset(panel.read().select(F.spark_partition_id())).values())
        <= 150
    )


def test_partitioned_write_avoids_sort_regardless_of_session_config(
    spark, sparse_tables, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = merge.MergeOnReadTable._write
    plans = []

    def explain_and_write(table, df, directory):
        if table.partition_by == "date_block_num":
            storage_clause = f"USING parquet PARTITIONED BY (date_block_num) LOCATION '{tmp_path}/explained'"
            df.sparkSession.sql(
                f"CREATE TABLE explained_cells ({df.schema.toDDL()}) {storage_clause}"
            )
            explain_sql = (
                "EXPLAIN INSERT INTO explained_cells BY NAME SELECT * FROM {rows}"
            )
            plans.append(df.sparkSession.sql(explain_sql, rows=df).first()[0])
        original_write(table, df, directory)

    monkeypatch.setattr(merge.MergeOnReadTable, "_write", explain_and_write)
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{sparse_tables}/daily_sales.parquet", tmp_path / "landing")
    with with_settings(spark, {conf_key: 0}):
        assert (
            stream_panel_cells(spark, f"{tmp_path}/landing", f"{tmp_path}/out").count()
            == 9_300
        )
        assert spark.conf.get(conf_key) == "0"
    (plan,) = plans
    assert "WriteFiles" in plan and not re.search(r"WriteFiles\s+\+- Sort", plan)


@pytest.mark.parametrize("most_keys", [10, 10_000], ids=["shuffled", "broadcast"])
def test_upserts_handle_null_and_repeated_keys(spark, tmp_path, monkeypatch, most_keys):
    monkeypatch.setattr(merge, "MAX_KEYS_PER_TASK", most_keys)
    panel, expected = cells_table(spark, str(tmp_path)), {}
    for items, target in [
        (range(300), 1.0),
        (range(100, 400), 2.0),
        (range(0, 400, 7), None),
    ]:
        updates = {
            (0, shop, item or None): target
            for shop in (None, 0)
            for item in items
            if shop is None or item % 2
        }
        schema = "date_block_num int, shop_id bigint, item_id bigint, target double"
        panel.merge(
            literal_table(
                spark, [(*key, value) for key, value in updates.items()], schema
            )
        )
        expected |= updates
    assert to_row_multiset(panel.read()) == {
        (*key, value): 1 for key, value in expected.items()
    }


def test_anti_join_builds_hash_table_from_delta_keys_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "MAX_KEYS_PER_TASK", 10)
    panel = cells_table(spark, str(tmp_path))
    num_tasks = max_tasks(spark) + 1
    for num_cells in (3_000, 10 * num_tasks - 1):
        panel.merge(
            spark.range(num_cells).selectExpr(
                "0 AS date_block_num", "1L AS shop_id", "id AS item_id", "1D target"
            )
        )
    plan = get_final_plan(panel.read())
    assert "ShuffledHashJoin" in plan and "LeftAnti, BuildRight" in plan
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z_]+,", plan)
        == [str(num_tasks)] * 3
    )
