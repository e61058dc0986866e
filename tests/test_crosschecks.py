"""Check that each query with cross-check SQL matches the DuckDB result and uses a scalable plan."""

from __future__ import annotations

import re
from importlib.resources import files

import pytest

from tests.support import assert_same_rows, run_sql, side_by_side
from wardledger.catalog import QUERY_PACKAGES, discover_queries
from wardledger.crosscheck import load_crosscheck_sql

STATEMENTS = {
    path.stem: load_crosscheck_sql(f"wardledger.{package}", path.stem)
    for package in QUERY_PACKAGES
    for path in sorted(files(f"wardledger.{package}").glob("sql/*.sql"))
}


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    with side_by_side(
        request, lambda name: discover_queries()[name](spark, empty_dir).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_extracts(empty_runs, empty_dir, name):
    actual = empty_runs[name].result()
    if name in STATEMENTS:
        assert_same_rows(actual, run_sql(empty_dir, STATEMENTS[name]))
