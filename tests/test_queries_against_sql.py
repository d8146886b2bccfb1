"""Tests that each query with DuckDB reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_dicts, run_sql, get_reference_sql
from trunkwatch.plans import all_queries

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected tests' queries concurrently, since each uses only one core on small tables."""

    def run_query(name, data_dir):
        return collect_dicts(QUERIES[name](spark, data_dir))

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(runs, request, name, tables):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(tables)
    )
    assert expected, "the comparison would prove nothing"
    assert_same_rows(runs[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_tables(runs, empty_dir, name, tables):
    sql = get_reference_sql(QUERIES[name])
    assert_same_rows(
        runs[name, tables].result(), run_sql(sql, empty_dir) if sql else []
    )
