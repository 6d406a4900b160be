"""Approximate aggregations using mergeable, bounded-size sketches, where exact results would need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import explode_periods, period_start

# A HyperLogLog sketch with 2 ** 14 registers takes at most 16 KB and has a standard error of 0.8%.
VISITOR_SKETCH_BITS = 14

# For n rows, a frequent-items sketch tracking k items has a count error of at most this factor times n / k.
FREQUENT_ITEMS_ERROR = 3.5

# Per-partition URL sketches are first merged in this many tasks, so that no single task reads them all.
SKETCH_MERGE_TASKS = 256


def daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build one HLL sketch of browser ids per day. Duplicates don't affect it, so events need no deduplication."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("anonymous_id"), VISITOR_SKETCH_BITS)
    browser_events = events.filter(F.col("anonymous_id").isNotNull())
    return browser_events.groupBy(F.col("date_partition").alias("day")).agg(
        sketch.alias("sketch")
    )


def visitors_by_period(
    sketches: DataFrame, periods: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct browsers per period by merging the daily sketches."""
    per_period = sketches.select("sketch", explode_periods("day", periods)).groupBy(
        "period", "period_start"
    )
    return per_period.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")
    )


def order_value_quantiles(
    completed_orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly percentiles. Each is an actual order value with relative rank error at most ``1 / accuracy``."""
    per_month = completed_orders.groupBy(
        period_start("created_at", "month").alias("order_month")
    ).agg(
        F.count("*").alias("order_count"),
        F.lit(list(percentiles)).alias("percentile"),
        F.percentile_approx(
            "total_amt", [p / 100 for p in percentiles], accuracy
        ).alias("order_value"),
    )
    exploded = per_month.select(
        "order_month",
        "order_count",
        F.inline(F.arrays_zip("percentile", "order_value")),
    )
    return exploded.select("order_month", "percentile", "order_count", "order_value")


def find_frequent_urls(
    events: DataFrame, guaranteed_share: float = 0.002, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter URLs in a single pass, without shuffling event rows.

    Every URL with at least ``guaranteed_share`` of events is reported, and none below ``min_share``. The sketch is
    sized so that its error is less than half the gap between the two, and their midpoint is used as the threshold.
    """
    max_results = math.ceil(1 / min_share)
    max_tracked = max(
        max_results,
        math.ceil(2 * FREQUENT_ITEMS_ERROR / (guaranteed_share - min_share)),
    )
    partial_sketches = (
        events.filter(F.col("url").isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_TASKS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(url, {max_tracked})").alias("sketch"),
            F.count("*").alias("events"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_results})"
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch to decode.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        top_k.alias("top"), F.sum("events").alias("total_events")
    )
    url_counts = summary.select(
        F.inline("top").alias("url", "estimated_events"), "total_events"
    )
    return url_counts.filter(
        F.col("estimated_events")
        >= F.col("total_events") * ((guaranteed_share + min_share) / 2)
    )
