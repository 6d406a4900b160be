"""Customer analytics: cohort retention, RFM scoring, active users and identity stitching."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.functions.business import days_since
from tallyhouse.functions.money import exact_sum, to_cents
from tallyhouse.functions.times import period_start
from tallyhouse.operators.components import find_component_roots
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.scratch import materialize

# Trailing window length, in days, for each active user metric.
ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def cohort_retention(completed_orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, grouping customers by the month of their first order."""
    customer_months = (
        completed_orders.filter(F.col("created_at").isNotNull())
        .groupBy("user_id", period_start("created_at", "month").alias("month"))
        .agg(exact_sum("total_amt").alias("spent"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_activity = customer_months.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count("*").alias("active_customers"), exact_sum("spent").alias("revenue"))
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def compute_rfm_metrics(order_facts: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's recency in days, order count and total spend from their completed orders."""
    return (
        order_facts.filter(F.col("is_completed") & F.col("created_at").isNotNull())
        .groupBy("user_id")
        .agg(
            days_since(F.max("created_at"), as_of_date).alias("recency_days"),
            F.count("*").alias("frequency"),
            to_cents(F.sum("total_amt")).alias("monetary"),
        )
    )


def rfm_scores(rfm_metrics: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM metric from 1 to ``num_buckets`` by the fraction of customers with a strictly worse value.

    With five buckets, a value beats at least k/5 of all customers if and only if it exceeds the k-th quintile.
    Four exact quantiles per metric therefore replace a global ranking, and scoring is a simple projection.
    """
    rfm_metrics = materialize(rfm_metrics)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivot_cols = [to_cents(metric).alias(score) for score, metric in metrics.items()]
    fractions = {f"cut_{k}": Fraction(k, num_buckets) for k in range(1, num_buckets)}
    quantiles = exact_quantiles(
        rfm_metrics.unpivot([], unpivot_cols, "score", "value"),
        ["score"],
        "value",
        fractions,
    )
    thresholds = {
        row["score"]: [row[name] for name in fractions] for row in quantiles.collect()
    }
    return rfm_metrics.withColumns(
        {
            score: sum(
                (
                    (metric > F.lit(threshold)).cast("int")
                    for threshold in thresholds.get(score, [])
                ),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """For each day with events, count exact distinct signed-in users over each window in ``ACTIVITY_WINDOW_DAYS``.

    Only a user's most recent active day matters, so each active day starts an interval that lasts until their
    next one. Users are aggregated per interval first, and only those counts are exploded into daily rows.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    user_days = events.select(
        "user_id", F.col("date_partition").alias("active_day")
    ).distinct()
    next_active_day = F.lead("active_day").over(
        Window.partitionBy("user_id").orderBy("active_day")
    )
    interval_counts = (
        user_days.withColumn(
            "days",
            F.least(F.datediff(next_active_day, "active_day"), F.lit(max_window_days)),
        )
        .groupBy("active_day", "days")
        .agg(F.count("user_id").alias("users"))
    )
    age = F.col("age")
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("active_day", age).alias("day"))
        .agg(
            F.bool_or(age == 0).alias("has_events"),
            *[
                F.sum(F.when(age < days, F.col("users"))).alias(name)
                for name, days in ACTIVITY_WINDOW_DAYS.items()
            ],
        )
        .filter("has_events")
        .drop("has_events")
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Map each browser to an identity: its connected component in the graph of co-occurring browser and user ids.

    The identity id is the component's lowest user id. Each browser is first collapsed into its lowest user id,
    so the connected components algorithm only iterates over the few users who share a browser.
    """
    id_pairs = materialize(
        events.select("anonymous_id", "user_id")
        .dropna(subset="anonymous_id")
        .distinct()
    )
    edges = with_group_aggregates(
        id_pairs.dropna(), "anonymous_id", "user_id", anchor=(F.min, "user_id")
    )
    roots = find_component_roots(edges, "user_id", "anchor")

    browsers = id_pairs.groupBy("anonymous_id").agg(F.min("user_id").alias("node"))
    identity_id = F.coalesce("root", "node").alias("identity_id")
    resolved_browsers = (
        browsers.dropna()
        .join(roots, "node", "left")
        .select("anonymous_id", identity_id)
    )
    members = materialize(
        union_by_name(
            [
                resolved_browsers,
                roots.select("node", F.col("root").alias("identity_id")),
            ]
        )
    )
    is_browser = F.col("anonymous_id").isNotNull()
    members_with_counts = with_group_aggregates(
        members,
        "identity_id",
        F.struct("anonymous_id", "node"),
        further_users=(F.sum, (~is_browser).cast("bigint")),
        browser_count=(F.sum, is_browser.cast("bigint")),
    )
    identified_browsers = members_with_counts.filter(is_browser).select(
        "anonymous_id",
        "identity_id",
        (F.col("further_users") + 1).alias("user_count"),
        "browser_count",
    )
    anonymous_browsers = browsers.filter(F.col("node").isNull()).select(
        "anonymous_id", F.lit(0).alias("user_count"), F.lit(1).alias("browser_count")
    )
    return union_by_name([identified_browsers, anonymous_browsers])
