"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import queries, sketches
from tallyhouse.plain_sql import render_sql
from tests.compare import connect_duckdb


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_visitor_estimates_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(render_sql("exact_visitors"))
    expected = {
        (period, start): visitors for period, start, visitors in exact.fetchall()
    }
    estimates = {
        (period, start): n
        for period, start, n in queries.approx_unique_visitors(
            spark, data_dir
        ).collect()
    }
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[key] - expected[key]) <= 0.05 * expected[key] for key in expected
    )


def test_daily_sketch_has_bounded_size_and_counts_empty_id(spark):
    anonymous_id = F.when(F.col("id") > 0, F.col("id").cast("string")).otherwise("")
    day = F.when(F.col("id") > 0, "2025-06-02").otherwise("2025-06-03").cast("date")
    events = spark.range(500_001).select(
        anonymous_id.alias("anonymous_id"), day.alias("date_partition")
    )
    daily_sketches = sketches.daily_visitor_sketches(events)
    assert daily_sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    busy_day, quiet_day = (
        sketches.visitors_by_period(daily_sketches, ["day"])
        .orderBy("period_start")
        .collect()
    )
    assert (
        busy_day.visitors == pytest.approx(500_000, rel=0.03)
        and quiet_day.visitors == 1
    )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_month = dict(
        connect_duckdb(data_dir).sql(render_sql("monthly_order_values")).fetchall()
    )
    estimates = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (month, p) for month in values_by_month for p in (25, 50, 75, 90, 99)
    }
    for month, percentile, count, value in estimates:
        values = values_by_month[month]
        tolerance = count / 1000 + 1
        assert count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - tolerance
            <= percentile * count / 100
            <= bisect_right(values, value) + tolerance
        )


def assert_heavy_hitters(result_rows, exact_counts: dict, total: int):
    estimates = {row.url: row.estimated_events for row in result_rows}
    assert {row.total_events for row in result_rows} == {total}
    assert estimates.keys() >= {
        url for url, count in exact_counts.items() if count >= 0.002 * total
    }
    assert all(
        exact_counts[url] >= 0.001 * total >= abs(estimate - exact_counts[url])
        for url, estimate in estimates.items()
    )


def test_finds_all_heavy_hitter_urls(spark, data_dir):
    counts = dict(connect_duckdb(data_dir).sql(render_sql("url_counts")).fetchall())
    assert_heavy_hitters(
        queries.approx_heavy_urls(spark, data_dir).collect(),
        counts,
        sum(counts.values()),
    )


def test_finds_heavy_hitter_urls_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    url = (
        F.when(row_id % 500 < 40, row_id % 500)
        .when(row_id % 1100 == 99, -1)
        .otherwise(1000 + row_id % 60_000)
    )
    events = spark.range(0, 400_000, numPartitions=16).select(
        url.cast("string").alias("url")
    )
    assert_heavy_hitters(
        sketches.find_frequent_urls(events).collect(),
        dict(events.groupBy("url").count().collect()),
        400_000,
    )
