"""Gold tables: daily revenue, the daily conversion funnel and customer lifetime metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.business import customer_tier, is_completed
from tallyhouse.functions.money import exact_sum
from tallyhouse.functions.times import whole_seconds_between
from tallyhouse.models.cleaning import user_columns


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders by creation date. Null dates form one group; days without orders are omitted."""
    revenue = exact_sum("total_amt")
    return (
        orders.filter(is_completed())
        .groupBy(F.col("date_partition").alias("order_date"))
        .agg(
            F.count("*").alias("order_count"),
            revenue.alias("gross_revenue"),
            F.sum("subtotal").alias("subtotal_revenue"),
            F.sum("tax_amt").alias("total_tax"),
            F.sum("shipping_cost").alias("total_shipping"),
            (revenue / F.count("*")).alias("avg_order_value"),
            F.count_distinct("user_id").alias("unique_customers"),
        )
    )


def conversion_funnel(sessions: DataFrame) -> DataFrame:
    """Count sessions, carts and conversions by start date. A conversion does not require an add-to-cart event.

    Rows with a null session id are excluded only from ``total_sessions``, so a rate can exceed 1.
    ``session_rows`` and ``session_seconds`` let reports compute the exact mean duration.
    """
    total_seconds = F.sum(whole_seconds_between("session_start", "session_end"))
    daily_metrics = sessions.groupBy("date_partition").agg(
        F.count("session_id").alias("total_sessions"),
        F.count_if(F.col("add_to_cart_count") > 0).alias("sessions_with_cart"),
        F.count_if("converted").alias("converted_sessions"),
        (total_seconds / 60 / F.count("*")).alias("avg_session_min"),
        F.avg("event_count").alias("avg_events_per_session"),
        F.count("*").alias("session_rows"),
        total_seconds.alias("session_seconds"),
    )
    return daily_metrics.withColumns(
        {
            "cart_rate": F.try_divide("sessions_with_cart", "total_sessions"),
            "conversion_rate": F.try_divide("converted_sessions", "total_sessions"),
        }
    )


def customer_metrics(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every user with their completed order totals and a value tier.

    Orders are aggregated before the join, so both sides have one row per user regardless of order count.
    """
    order_totals = (
        orders.filter(is_completed())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            exact_sum("total_amt").alias("spent"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    return users.join(order_totals, "user_id", "left").select(
        *user_columns(),
        F.zeroifnull("orders").alias("lifetime_orders"),
        F.zeroifnull("spent").alias("lifetime_value"),
        (F.col("spent") / F.col("orders")).alias("avg_order_value"),
        "first_order_at",
        "last_order_at",
        customer_tier(F.round("spent", 2)).alias("customer_tier"),
    )
