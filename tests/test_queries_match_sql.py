"""Compare every query that can be expressed in SQL with its reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.queries import (
    cleaning_sql,
    dashboards_sql,
    files_sql,
    incremental_sql,
    network_sql,
)
from spokehouse.queries.registry import discover_queries
from tests.support import ALL_DATA_FIXTURES, assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        files_sql,
        cleaning_sql,
        incremental_sql,
        dashboards_sql,
        network_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since one small query cannot saturate all cores."""

    def compare_with_sql(name: str, data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                compare_with_sql, case["name"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ALL_DATA_FIXTURES)
def test_query_matches_sql(comparisons, name, data):
    comparisons[name, data].result()
