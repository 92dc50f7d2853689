"""Tests that compare each analysis with its reference SQL query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketweave.queries import catalog
from tests.support.results import assert_matches_sql

ANALYSES = catalog.discover_analyses()
STATEMENTS = catalog.discover_sql_statements()
# The edge-case tables exercise the large-data strategies; the others use the default ones.
SESSIONS = {
    "sample_tables": "spark",
    "odd_tables": "cramped_spark",
    "empty_tables": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Yield result futures for the selected tests. The jobs are small, so they run concurrently."""
    selected_tests = request.session.items
    cases = [
        test.callspec.params
        for test in selected_tests
        if "results" in test.fixturenames
    ]

    def run_analysis(name, session, folder):
        return ANALYSES[name](session, folder).toArrow()

    def submit_analysis(name, tables):
        session, folder = map(request.getfixturevalue, (SESSIONS[tables], tables))
        return pool.submit(run_analysis, name, session, folder)

    pool = ThreadPoolExecutor(6)
    yield {(case["name"], case["tables"]): submit_analysis(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_an_analysis():
    assert STATEMENTS.keys() <= ANALYSES.keys()


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", SESSIONS)
def test_result_matches_sql(request, results, tables, name):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(results[name, tables].result(), STATEMENTS[name], folder)


@pytest.mark.parametrize("name", [name for name in ANALYSES if name not in STATEMENTS])
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_analyses_without_reference_sql_handle_empty_input(results, tables, name):
    actual = results[name, tables].result().to_pylist()
    if name == "approx_mining_size":
        assert [list(row.values())[1:] for row in actual] == [[0, 0, 0, None, None]] * 3
    else:
        assert actual == []
