from __future__ import annotations

import os
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tillgrid import sizing
from tillgrid.operators import grid
from tillgrid.session import get_session, with_settings
from tillgrid.sources import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with a large UTC offset and daylight saving time to expose any time zone dependence.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the code paths for very large ones."""
    monkeypatch.setattr(grid, "MAX_BROADCAST_SHOPS_PER_MONTH", -1)
    monkeypatch.setattr(sizing, "SINGLE_TASK_BYTES", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sparse_tables(tmp_path_factory) -> str:
    """Write three months of sales in which 300 items each sell in one of 10 shops, plus 30 new items in the last."""
    item_count_by_month = {0: 300, 1: 300, 2: 330}
    return samples.write_tables(
        tmp_path_factory.mktemp("sparse"),
        daily_sales=[
            samples.make_sale(
                month,
                item % 10,
                item,
                units=1.0 + item * (month + 1) % 7,
                price=1.0 + item,
            )
            for month, item_count in item_count_by_month.items()
            for item in range(item_count)
        ],
        scoring_pairs=[(item, item % 10, item) for item in range(340)],
        shops=[(shop, f"Town{shop % 3} Mall") for shop in range(10)],
        item_catalog=[(item, "thing", item % 2) for item in range(340)],
        item_categories=[(0, "Books - Maps"), (1, "Games - Cards")],
    )


@pytest.fixture
def small_tasks(spark, sparse_tables, monkeypatch) -> int:
    """Lower ``TASK_BYTES`` so that the ``sparse_tables`` sales need three times the default number of shuffle tasks."""
    num_tasks = 3 * sizing.max_tasks(spark)
    task_bytes = os.path.getsize(f"{sparse_tables}/daily_sales.parquet") // num_tasks
    monkeypatch.setattr(sizing, "TASK_BYTES", task_bytes, raising=False)
    return num_tasks


@contextmanager
def _inject_commit_failure(table: str, after_commit: bool):
    original_write = files.write_new_text

    def failing_write(spark, path, text):
        is_target = f"/{table}/_commits/" in path
        if after_commit or not is_target:
            original_write(spark, path, text)
        if is_target:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_new_text", failing_write)
        yield after_commit


@pytest.fixture
def stop_before_commit():
    """Return a context manager that injects and expects a failure between writing a table's files and the commit."""
    return partial(_inject_commit_failure, after_commit=False)


@pytest.fixture(params=[False, True], ids=["stop before commit", "stop after commit"])
def stop_at_commit(request):
    """Like ``stop_before_commit``, but also parametrized to fail right after the commit, which forces a replay."""
    return partial(_inject_commit_failure, after_commit=request.param)
