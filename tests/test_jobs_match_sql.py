"""Check that each job with a reference SQL query returns the same rows as that query in DuckDB."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, get_sql_path
from tillgrid.jobs import JOBS

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]
LANDING_JOBS = [
    name for name, job in JOBS.items() if "landing" in inspect.signature(job).parameters
]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL + LANDING_JOBS]
JOBS_WITH_SIZE_CHECKS = [
    "training_panel",
    "period_grid",
    "label_encode_keys",
    "price_outliers",
    "panel_late_refresh",
    "item_code_book_extend",
    "panel_feature_table",
]


def run_jobs_concurrently(spark, request, test_func, tables: str) -> dict[str, Future]:
    """Run the jobs for all selected cases of ``test_func`` concurrently, as each is mostly idle on small test data."""
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, tables).toArrow(), JOBS[name])
            for name in sorted(job_names)
        }


@pytest.fixture(scope="module", params=["small_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, tables):
    return run_jobs_concurrently(spark, request, test_job_matches_its_sql, tables)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(results, tables, name):
    assert_matches_sql(results[name].result(), JOBS[name], tables)
