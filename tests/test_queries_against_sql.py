"""Tests that each query with a SQL reference returns the same rows and has a scalable physical plan."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from dissensus.queries import all_queries
from tests.compare import assert_matches_sql, physical_plan
from tests.conftest import LARGE_DATA_CONF

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def check(session, name, folder):
    result_df = QUERIES[name](session, folder)
    plan = physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_sql(result_df, SQL_STATEMENTS[name], folder)


@pytest.fixture(
    scope="module",
    params=["medium_data", "awkward_data", "single_row_data", "empty_data"],
)
def checks(request, spark):
    """Run the selected checks on one dataset concurrently, since they mostly wait on query planning."""
    session = spark.newSession()
    if request.param == "awkward_data":
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_matches_sql"
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check, session, name, data_dir) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql(checks, name):
    checks[name].result()
