"""Compare queries with their reference SQL, where defined, on typical, edge-case and empty datasets."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from curbsignal.queries import catalog
from tests.support import assert_same_rows, records, run_duckdb_sql


def _get_reference_sql(query) -> str | None:
    if importlib.util.find_spec(f"{query.__module__}_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in catalog().items() if _get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, since one query on small tables leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> list[dict]:
        return records(QUERIES_WITH_SQL[name](spark, data_dir))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["city"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["city"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("city", ["small_city", "odd_city", "empty_city"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, city):
    expected = run_duckdb_sql(
        _get_reference_sql(QUERIES_WITH_SQL[name]), request.getfixturevalue(city)
    )
    assert expected or city == "empty_city"
    assert_same_rows(results[name, city].result(), expected)
