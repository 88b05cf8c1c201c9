"""Test that every query with reference SQL returns the same columns, types and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.tables import LARGE_INPUT_CONF, settings
from waybill.cli import discover_queries
from waybill.crosscheck import build_duckdb_sql, list_sql_queries

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in list_sql_queries()
}
SETTINGS_BY_INPUT = {"small_dir": {}, "awkward_dir": LARGE_INPUT_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=SETTINGS_BY_INPUT)
def comparisons(request, spark):
    """Run all comparisons for one dataset concurrently, as they mostly wait on query planning."""
    data_dir = request.getfixturevalue(request.param)

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), build_duckdb_sql(name), data_dir
        )

    with settings(spark, SETTINGS_BY_INPUT[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {name: pool.submit(compare, name) for name in QUERIES}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
