"""Tests that queries with reference SQL return the same columns, types and rows as DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from isohyet.plans.catalog import QUERIES
from tests.support import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


FILE_DEPENDENT_QUERY = "ingest_incremental_job"
CASES = [
    (name, tables)
    for tables in ("data_dir", "odd_dir", "empty_dir")
    for name in QUERIES
    if get_reference_sql(name) and (name, tables) != (FILE_DEPENDENT_QUERY, "empty_dir")
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently as each leaves most cores idle."""

    def run_query(name, input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_sql(request, results, name, tables):
    result = results.pop((name, tables)).result()
    assert_matches_sql(result, request.getfixturevalue(tables), get_reference_sql(name))


def test_ingest_raises_without_input_files(spark, empty_dir):
    with pytest.raises(FileNotFoundError, match="no file of readings"):
        QUERIES[FILE_DEPENDENT_QUERY](spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_raises_on_missing_tables(spark, folder, name):
    with pytest.raises(FileNotFoundError, match="not found"):
        QUERIES[name](spark, folder)
