"""Validate every query that has an exact expected result against its DuckDB reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.queries.expected import expected_sql
from tests.support import discover_queries, assert_matches_sql, get_physical_plan


def compare(spark, query, data_dir):
    result_df = query(spark.newSession(), data_dir)
    assert_matches_sql(result_df, expected_sql(query), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(result_df)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, find_tables):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [
        (params["query"], find_tables(params["data_dir"])) for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, spark, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", [query for query in discover_queries() if expected_sql(query)]
)
def test_query_matches_reference_sql(comparisons, data_dir, query):
    comparisons[query, data_dir].result()
