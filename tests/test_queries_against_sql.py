"""Every query expressible in SQL must match its reference SQL on both typical and edge-case data."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, run_duckdb_sql

ANALYTICS_MODULES = ["customers", "concentration", "lifecycle", "reports"]
ALL_MODULES = ["ingest", "names", "masters", "runs", "streams", *ANALYTICS_MODULES]
MODULES_BY_DATASET = {
    "sample": ALL_MODULES,
    "awkward": ALL_MODULES,
    "empty": ALL_MODULES,
    "brief": ANALYTICS_MODULES,
}


def get_queries_with_sql(module_name: str) -> list[tuple]:
    """Return (query, SQL) pairs for queries with a same-named statement in the sibling `_sql` module."""
    query_module = importlib.import_module(f"ebbline.queries.{module_name}")
    statements = vars(importlib.import_module(f"ebbline.queries.{module_name}_sql"))
    return [
        (query, statements[name.upper()])
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if name.upper() in statements and not name.startswith("_")
    ]


CASES = [
    pytest.param(folder, query, sql, id=f"{folder}-{query.__name__}")
    for folder, module_names in MODULES_BY_DATASET.items()
    for module_name in module_names
    for query, sql in get_queries_with_sql(module_name)
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since one query on small data leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (folder, query): pool.submit(
                run_query, query, request.getfixturevalue(folder)
            )
            for folder, query in ((case["folder"], case["query"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "query", "sql"), CASES)
def test_query_matches_reference_sql(request, results, folder, query, sql):
    expected = run_duckdb_sql(sql, request.getfixturevalue(folder))
    assert_tables_equal(results[folder, query].result(), expected)
