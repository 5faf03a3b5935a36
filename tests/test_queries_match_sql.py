"""Check that every named query with reference SQL matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.sql_check import QUERIES, assert_matches_sql, get_query_sql


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons on four threads, since a single small query leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            assert_matches_sql,
            spark,
            case["name"],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
