"""Order analytics: last-touch attribution, fulfillment times and totals by shipping country."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.functions import evaluate_once
from tallyhouse.functions.business import STORE_HOST
from tallyhouse.functions.jsontext import parse_json
from tallyhouse.functions.text import url_host
from tallyhouse.functions.times import days_between, period_start
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.timeline import with_previous
from tallyhouse.schemas import ARRIVAL_ORDER
from tallyhouse.sources.scratch import materialize

ATTRIBUTION_WINDOW = timedelta(days=7)

# Partial order message schema for reading the shipping country. Bronze only keeps the address in the raw payload.
SHIPMENT_SCHEMA = (
    "order_id string, total_amt double, shipping_address struct<country: string>"
)


def attribute_orders(
    completed_orders: DataFrame,
    events: DataFrame,
    lookback: timedelta = ATTRIBUTION_WINDOW,
    own_host: str = STORE_HOST,
) -> DataFrame:
    """Attribute each order to the customer's last external referrer within the lookback window, if any.

    This is an as-of join, implemented by unioning touches and orders into one timeline per user. A regular join
    on user id would produce every order-touch combination, which is expensive for highly active users.
    """
    host = url_host("referrer")
    touches = events.filter(
        F.col("user_id").isNotNull() & ~host.isin("", own_host)
    ).select(
        "user_id",
        F.col("event_ts").alias("at"),
        F.struct(
            F.col("event_id").alias("id"),
            F.col("event_ts").alias("at"),
            host.alias("host"),
        ).alias("touch"),
    )
    orders = completed_orders.select(
        "order_id", "user_id", "total_amt", F.col("created_at").alias("at")
    )
    timeline = materialize(union_by_name([orders, touches]))

    # On timestamp ties, touches sort before orders because their order id is null, and then by event id.
    with_last_touch = with_previous(
        timeline, "user_id", ["at", "order_id", "touch"], {"last": F.col("touch")}
    )
    null_timestamp_rows = timeline.filter(F.col("at").isNull())
    attributed_touch = F.when(F.col("last.at") >= F.col("at") - lookback, F.col("last"))
    return (
        union_by_name([with_last_touch, null_timestamp_rows])
        .filter(F.col("order_id").isNotNull())
        .select(
            "order_id",
            "user_id",
            "total_amt",
            attributed_touch["host"].alias("source_host"),
            attributed_touch["id"].alias("touch_event_id"),
            attributed_touch["at"].alias("touch_ts"),
        )
    )


def fulfillment_by_carrier(staged_orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact p90 and maximum days from order to delivery per carrier and month."""
    delivery_times = staged_orders.select(
        "carrier",
        period_start("created_at", "month").alias("order_month"),
        days_between("created_at", "delivered_at").alias("days"),
    ).filter(F.col("days") >= 0)
    stats = exact_quantiles(
        delivery_times,
        ["carrier", "order_month"],
        "days",
        {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)},
        also={"avg_days": F.avg("days"), "max_days": F.max("days")},
    )
    delivered_orders = F.col("value_count").alias("delivered_orders")
    return stats.select(
        "carrier",
        "order_month",
        delivered_orders,
        "avg_days",
        "median_days",
        "p90_days",
        "max_days",
    )


def orders_by_country(order_messages: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate raw order messages by shipping country, using the latest message for each order.

    Every country in the lookup table gets a row. Orders with a missing or unknown code share one additional row.
    """
    shipment = evaluate_once(
        parse_json(F.col("msg_value").cast("string"), SHIPMENT_SCHEMA)
    )
    parsed_messages = order_messages.withColumn("shipment", shipment).select(
        *ARRIVAL_ORDER, "shipment.*"
    )
    latest_orders = keep_last(
        parsed_messages.filter(F.col("order_id").isNotNull()),
        ["order_id"],
        ARRIVAL_ORDER,
    )
    per_country_code = latest_orders.groupBy(
        F.upper(F.trim("shipping_address.country")).alias("code")
    ).agg(F.count("*").alias("order_count"), F.sum("total_amt").alias("order_total"))
    return (
        per_country_code.join(countries, F.col("code") == F.col("country_code"), "full")
        .groupBy("country_code", "country_name", "region")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("order_count", "order_total")
            ]
        )
    )
