"""Test that every exact query matches its independent reference SQL statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from staylens.queries import sql
from staylens.queries.catalog import get_all_queries
from tests.support import assert_matches_sql

QUERIES = get_all_queries()


@pytest.fixture(scope="module", params=["messy_dir", "sample_dir", "empty_dir"])
def comparisons(spark, request) -> dict[str, Future]:
    """Run the selected comparisons on one dataset concurrently to keep all cores busy."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(sql.names())))
def test_estimates_and_models_handle_empty_tables(spark, empty_dir, name):
    expected_row_count = {"retention_decay_fit": 11}.get(name, 0)
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_count
