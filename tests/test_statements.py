"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import re
from importlib import resources

import pytest

from tests.support import DuckDBRunner, physical_plan
from tradeloom.cli import named_queries
from tradeloom.statements import load_statement

QUERIES = {
    f"{query.__module__.split('.')[1]}/{name}": query
    for name, query in named_queries().items()
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (resources.files("tradeloom") / f"{name.replace('/', '/sql/')}.sql").is_file()
]

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\((spec|\S+ (A|DE)SC)"
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_book, name):
    result_df = QUERIES[name](spark, odd_book)
    DuckDBRunner(odd_book).assert_returns(result_df, load_statement(name))
    assert not UNSCALABLE_PLAN_PATTERN.search(physical_plan(result_df))
