"""Every deterministic query matches its reference SQL definition run in DuckDB."""

import inspect

import pytest

from roadstead.queries import (
    definitions,
    evaluation,
    features,
    ingestion,
    live,
    pings,
    quality,
    visits,
)
from tests.comparing import assert_same_rows, run_reference_query

QUERIES_WITH_SQL = {
    name: query
    for module in (ingestion, pings, visits, features, quality, evaluation, live)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and definitions.has_sql_definition(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, archive, name):
    expected = run_reference_query(name, archive)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES_WITH_SQL[name](spark, archive), expected)
