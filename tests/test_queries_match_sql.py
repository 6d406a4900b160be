"""Every built-in query expressible in plain SQL must return the same columns, types and rows as its reference SQL."""

from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.catalog import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys()
    & {file.stem for file in Path(tallyhouse.__file__).parent.glob("*/sql/*.sql")}
)


def test_only_approximate_clustering_and_ml_queries_lack_sql():
    queries_without_sql = {
        name
        for name in QUERIES.keys() - QUERIES_WITH_SQL
        if not QUERIES[name].__module__.startswith("tallyhouse.ml")
    }
    assert queries_without_sql == {
        "approx_heavy_urls",
        "approx_order_value_quantiles",
        "approx_unique_visitors",
        "cluster_table",
    }
