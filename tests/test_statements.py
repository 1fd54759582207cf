"""Tests that each query with an exact result matches its reference SQL statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from larder.queries import QUERIES
from larder.session import overridden
from larder.statements import get_statement_files
from tests.awkward import LARGE_DATA_SETTINGS
from tests.comparing import assert_results_equal, run_named_statement

QUERIES_WITH_SQL = [name for name in QUERIES if name in get_statement_files()]


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the queries for the selected tests that use the requesting fixture.

    Queries run concurrently because each spends most of its time waiting.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_query), name)
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with overridden(spark, LARGE_DATA_SETTINGS):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(sample_results, sample_dir, name):
    assert_results_equal(
        sample_results[name].result(), run_named_statement(name, sample_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_skew_handling(
    awkward_results, awkward_dir, name
):
    expected = run_named_statement(name, awkward_dir)
    assert expected.num_rows
    assert_results_equal(awkward_results[name].result(), expected)
