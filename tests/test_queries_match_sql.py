"""Tests that each query with a reference SQL statement returns the same rows and column types."""

import pytest

from rosterforge.queries import sql
from rosterforge.queries.catalog import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql.build_statement(name))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["build_silver", "stream_silver"])
def test_silver_matches_reference_sql_except_cleaned_at(spark, data_dir, name):
    silver = QUERIES[name](spark, data_dir).toArrow()
    assert silver["cleaned_at"].null_count == 0
    assert_same_rows(
        silver.drop_columns("cleaned_at"),
        run_sql(data_dir, sql.build_statement("silver_rows")),
    )
