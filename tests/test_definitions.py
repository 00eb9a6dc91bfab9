"""Test each query against its reference SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from routeshift.queries.catalog import all_queries, definition_sql, has_definition
from routeshift.session import temporary_settings
from tests.support import NO_BROADCAST, assert_matches_sql

QUERIES = {name: query for name, query in all_queries().items() if has_definition(name)}


def _submit_comparisons(
    spark, data_dir: str, request: pytest.FixtureRequest
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' comparisons concurrently, since Spark is mostly idle on tables this small."""

    def compare(name: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, definition_sql(name)
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_comparisons(spark, data_dir, request):
    yield from _submit_comparisons(spark, data_dir, request)


@pytest.fixture(scope="class")
def odd_comparisons(spark, odd_dir, request):
    with temporary_settings(spark, NO_BROADCAST):
        yield from _submit_comparisons(spark, odd_dir, request)


@pytest.mark.parametrize("name", QUERIES)
class TestSampleFeed:
    def test_query_matches_sql_definition(self, sample_comparisons, name):
        assert sample_comparisons[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
class TestEdgeCaseFeedWithoutBroadcastJoins:
    def test_query_matches_sql_definition(self, odd_comparisons, name):
        assert odd_comparisons[name].result() > 0
