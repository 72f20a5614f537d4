"""Tests that each query matches its reference SQL, where its module defines one."""

import inspect

import pytest

from corpus_stats.queries.catalog import all_queries
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)
