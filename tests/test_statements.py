"""Tests that each query with a reference SQL statement returns exactly the same result."""

import pytest

from hopgauge.queries.catalog import QUERIES
from hopgauge.queries.sql import load_statement, list_statement_names
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(spark, odd_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), odd_tables, load_statement(name)
    )
