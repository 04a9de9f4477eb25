"""Test that every query matches its reference SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, physical_plan, force_skew_handling
from twinsite.catalog import all_queries
from twinsite.definitions import load_sql_definitions

DEFINITIONS = load_sql_definitions()
QUERIES = all_queries()
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython"


@pytest.fixture(scope="class")
def checks(request, spark, tables) -> Iterator[dict[str, Future]]:
    """Run the checks for the class's selected tests concurrently, since a small query uses at most one core."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, tables)
        assert not re.findall(UNSCALABLE_OPERATOR_PATTERN, physical_plan(result_df))
        if name in DEFINITIONS:
            assert_matches_sql(result_df, DEFINITIONS[name], tables)
        else:
            assert result_df.isEmpty()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, small_tables) -> str:
        return small_tables

    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_query_matches_sql_definition(self, checks, name):
        checks[name].result()


class TestOnAwkwardTablesWithHotKeys:
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, awkward_tables) -> Iterator[str]:
        with pytest.MonkeyPatch.context() as monkeypatch:
            force_skew_handling(monkeypatch)
            yield awkward_tables

    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_query_matches_sql_definition(self, checks, name):
        checks[name].result()
