"""Tests that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.plans.catalog import JOBS
from tests.comparing import assert_tables_equal, run_sql


def load_reference_queries() -> dict[str, str]:
    """Map job names to the matching uppercase SQL constant in each job's sibling `_sql` module, where defined."""
    queries = {}
    for name, job in JOBS.items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name):
            queries[name] = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
    return {name: sql for name, sql in queries.items() if sql}


REFERENCE_QUERIES = load_reference_queries()


@pytest.fixture(scope="module")
def results(request, spark, small_data, odd_data, empty_data):
    """Yield futures for the selected tests' jobs. On tables this small, it is faster to run jobs concurrently."""
    data_dirs = {"small": small_data, "odd": odd_data, "empty": empty_data}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(data: str, name: str):
        expected = (
            run_sql(REFERENCE_QUERIES[name], data_dirs[data])
            if name in REFERENCE_QUERIES
            else None
        )
        return JOBS[name](spark, data_dirs[data]).toArrow(), expected

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("data", ["small", "odd", "empty"])
def test_job_matches_reference_sql(results, data, name):
    assert_tables_equal(*results[data, name].result())


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in REFERENCE_QUERIES]
)
@pytest.mark.parametrize("data", ["empty"])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(results, data, name):
    actual, _ = results[data, name].result()
    assert actual.num_rows == 0
