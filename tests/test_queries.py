"""Compare every exact query with its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillhouse.queries.catalog import get_all_queries, get_expected_sql

QUERIES = get_all_queries()
EXACT_QUERIES = [name for name, query in QUERIES.items() if get_expected_sql(query)]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


@pytest.fixture(scope="module")
def folders(data_root, odd_dir, empty_dir):
    return {"sample": str(data_root / "sf0.001"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Submit the selected cases to a thread pool up front, as one query leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in request.session.items
        if test.originalname == "test_query_matches_its_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_its_sql(results, folders, name, data):
    assert_matches_sql(results[name, data].result(), QUERIES[name], folders[data])


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
