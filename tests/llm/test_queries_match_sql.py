"""Test that corpus queries with a SQL equivalent return the same schema and rows as that SQL."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.plain_sql import render_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_phrases"])
def test_query_matches_reference_sql(spark, small_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_dir), render_sql(name), small_dir
    )
