"""Tests for every exact-result query against its reference SQL, on three test warehouses."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.comparison import assert_matches_reference_sql
from tillstock.catalog import discover_queries
from tillstock.definitions import list_sql_definitions

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since one small query leaves most cores idle."""

    @inheritable_thread_target(spark)
    def run_query(name, warehouse_dir):
        return QUERIES[name](spark, warehouse_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["warehouse"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, warehouse): pool.submit(
            run_query, name, request.getfixturevalue(warehouse)
        )
        for name, warehouse in cases
        if warehouse != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(list_sql_definitions().intersection(QUERIES)))
@pytest.mark.parametrize("warehouse", ["hostile_dir", "sample_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, warehouse):
    warehouse_dir = request.getfixturevalue(warehouse)
    assert_matches_reference_sql(results[name, warehouse].result(), name, warehouse_dir)
