"""Fact tables and daily marts built from the staged sources."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.business import is_completed
from tallyhouse.functions.money import percentage, rounded_ratio, to_cents
from tallyhouse.functions.times import MICROS_PER_MINUTE, days_between, micros_between
from tallyhouse.operators.matching import matching, null_safe_anti_join

# Composite key of a session in the marts.
FACT_KEY = ("session_id", "user_id", "device", "browser")


def session_facts(staged_events: DataFrame) -> DataFrame:
    """Aggregate events to one row per session, user, device and browser. Events are not deduplicated."""
    event_type = F.col("event_type")
    summary = staged_events.groupBy(*FACT_KEY).agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count("*").alias("event_count"),
        F.count_distinct("page_type").alias("unique_page_types"),
        F.count_if(event_type == "add_to_cart").alias("add_to_cart_events"),
        F.count_if(event_type == "purchase").alias("purchase_events"),
        F.count_if(event_type == "search").alias("search_events"),
    )
    return summary.withColumns(
        {
            "session_duration_min": micros_between("session_start", "session_end")
            / MICROS_PER_MINUTE,
            "session_date": F.to_date("session_start"),
            "converted": F.col("purchase_events") > 0,
        }
    )


def session_facts_since(
    staged_events: DataFrame, since: date | str | None
) -> DataFrame:
    """Build facts for sessions starting on or after ``since``, or for all sessions if it is None.

    These sessions have no earlier events, so only recent and null-timestamp events are aggregated. Earlier events
    are only scanned for the recent sessions' keys, to exclude sessions that started before ``since``.
    """
    if since is None:
        return session_facts(staged_events)
    is_earlier = F.col("event_ts") < F.lit(since).cast("timestamp")
    already_started = matching(
        staged_events.filter(is_earlier), staged_events.filter(~is_earlier), FACT_KEY
    )
    recent_sessions = session_facts(
        staged_events.filter(F.col("event_ts").isNull() | ~is_earlier)
    )
    return null_safe_anti_join(
        recent_sessions.dropna(subset="session_date"),
        already_started.select(*FACT_KEY).distinct(),
        FACT_KEY,
    )


def order_facts(staged_orders: DataFrame) -> DataFrame:
    """Build order facts with a completion flag (counts as revenue) and the days from creation to delivery."""
    return staged_orders.select(
        "order_id",
        "user_id",
        "status",
        "order_date",
        "total_amt",
        "payment_method",
        "item_count",
        "created_at",
        F.coalesce(is_completed(), F.lit(False)).alias("is_completed"),
        days_between("created_at", "delivered_at").alias("fulfillment_days"),
    )


def user_activity(
    staged_users: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Join each user to aggregates of their completed order facts and their session facts.

    ``session_micros`` and ``timed_sessions`` let the customer dimension compute the exact mean duration.
    """
    order_totals = (
        orders.filter("is_completed")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_amt").alias("spent"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    session_totals = sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"), *_duration_aggregates()
    )
    users = staged_users.join(order_totals, "user_id", "left").join(
        session_totals, "user_id", "left"
    )
    total_minutes = F.col("session_micros").cast("double") / MICROS_PER_MINUTE
    return users.select(
        "user_id",
        "email",
        "segment",
        "acquisition_channel",
        "created_at",
        F.zeroifnull("orders").alias("total_orders"),
        to_cents(F.zeroifnull("spent")).alias("lifetime_value"),
        F.zeroifnull(F.col("spent").cast("double") / F.col("orders")).alias(
            "avg_order_value"
        ),
        "first_order_at",
        "last_order_at",
        F.zeroifnull("sessions").alias("total_sessions"),
        F.try_divide(total_minutes, "timed_sessions").alias("avg_session_min"),
        "session_micros",
        "timed_sessions",
    )


def revenue_mart(orders: DataFrame, since: date | str | None = None) -> DataFrame:
    """Aggregate order facts of all statuses by date. ``cancelled_revenue`` covers every non-completed order.

    ``since`` keeps only orders on or after that date, using a predicate that is pushed down to the source.
    """
    if since:
        orders = orders.filter(F.col("created_at") >= F.lit(since).cast("timestamp"))
    revenue = F.sum("total_amt")
    return orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"),
        to_cents(revenue).alias("gross_revenue"),
        rounded_ratio(revenue, F.count("*")).alias("avg_order_value"),
        F.count_distinct("user_id").alias("unique_customers"),
        to_cents(
            F.sum(F.when(F.col("is_completed"), 0).otherwise(F.col("total_amt")))
        ).alias("cancelled_revenue"),
    )


def funnel_mart(sessions: DataFrame, since: date | str | None = None) -> DataFrame:
    """Aggregate session facts by start date, with rates as percentages.

    ``since`` keeps only sessions starting on or after that date. It filters sessions, not events, because
    session length is unbounded and dropping a session's early events would shift it to a later date.
    """
    if since:
        sessions = sessions.filter(F.col("session_date") >= since)
    daily_metrics = sessions.groupBy("session_date").agg(
        F.count("*").alias("total_sessions"),
        F.count_if(F.col("add_to_cart_events") > 0).alias("sessions_with_cart"),
        F.count_if("converted").alias("converted_sessions"),
        F.sum("event_count").alias("events"),
        *_duration_aggregates(),
    )
    return daily_metrics.select(
        "session_date",
        "total_sessions",
        "sessions_with_cart",
        "converted_sessions",
        rounded_session_minutes().alias("avg_session_min"),
        rounded_ratio("events", "total_sessions").alias("avg_events_per_session"),
        percentage("sessions_with_cart", "total_sessions", precision=6).alias(
            "cart_rate_pct"
        ),
        percentage("converted_sessions", "total_sessions", precision=6).alias(
            "conversion_rate_pct"
        ),
    )


def rounded_session_minutes() -> Column:
    """Compute mean session minutes to two decimal places from ``session_micros`` and ``timed_sessions``."""
    return rounded_ratio(
        "session_micros",
        F.col("timed_sessions").cast("decimal(19,0)") * MICROS_PER_MINUTE,
    )


def _duration_aggregates() -> list[Column]:
    # Cast to decimal because summing microseconds over billions of sessions overflows a bigint.
    duration_micros = micros_between("session_start", "session_end").cast(
        "decimal(18,0)"
    )
    return [
        F.sum(duration_micros).alias("session_micros"),
        F.count("session_start").alias("timed_sessions"),
    ]
