"""Check that each query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re

import pytest

from propensa import queries
from tests.compare import assert_same_rows, get_physical_plan, rows, run_sql
from tests.running import in_background, nothing_broadcast


def discover_queries_with_sql():
    for module_info in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            statement = getattr(module, f"{name.upper()}_SQL", None)
            if statement and query.__module__ == module.__name__:
                yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(discover_queries_with_sql()))
class MatchesSql:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, tables):
        def run_query(query):
            result_df = query(spark, tables)
            return result_df, rows(result_df)

        selected_tests = [
            item for item in request.session.items if item.cls is request.cls
        ]
        with in_background(
            run_query, [item.callspec.params["query"] for item in selected_tests]
        ) as futures:
            yield futures

    def test_query(self, results, tables, query, statement):
        result_df, actual_rows = results[query].result()
        expected_dtypes, expected_rows = run_sql(tables, statement)
        assert result_df.dtypes == expected_dtypes
        assert_same_rows(actual_rows, expected_rows)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )


class TestOnSampleTables(MatchesSql):
    @pytest.fixture(scope="class")
    @staticmethod
    def tables(data_dir):
        return data_dir


class TestOnOddRowsWithNothingBroadcast(MatchesSql):
    @pytest.fixture(scope="class")
    @staticmethod
    def tables(spark, odd_dir):
        with nothing_broadcast(spark):
            yield odd_dir
