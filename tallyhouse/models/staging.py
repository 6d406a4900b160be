"""Row-level staging models for the marts' sources. Nothing is deduplicated, so no shuffle is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import conform_to_schema
from tallyhouse.functions.text import is_email, labels
from tallyhouse.functions.times import read_time

STAGED_EVENTS_SCHEMA = """
    event_id string, session_id string, user_id bigint, anonymous_id string, event_type string, page_type string,
    url string, referrer string, device string, browser string, os string, event_ts timestamp
"""

STAGED_ORDERS_SCHEMA = """
    order_id string, user_id bigint, status string, item_count int, subtotal decimal(12,2),
    shipping_cost decimal(10,2), tax_amt decimal(10,2), total_amt decimal(12,2), payment_method string,
    carrier string, tracking_number string, created_at timestamp, updated_at timestamp, shipped_at timestamp,
    delivered_at timestamp, order_date date
"""

STAGED_USERS_SCHEMA = """
    user_id bigint, email string, username string, first_name string, last_name string, phone string,
    is_active boolean, segment string, acquisition_channel string, created_at timestamp, updated_at timestamp
"""

STAGED_PRODUCTS_SCHEMA = """
    product_id bigint, sku string, product_name string, category string, subcategory string, brand string,
    price decimal(10,2), discount_pct decimal(5,4), final_price decimal(10,2), stock_qty int, rating decimal(3,1),
    review_count int, is_active boolean, created_at timestamp, updated_at timestamp
"""


def stage_events(events: DataFrame) -> DataFrame:
    """Stage raw events with a non-null event ID, session ID and timestamp. Unparseable timestamps become null."""
    valid_df = events.filter(
        "event_id IS NOT NULL AND session_id IS NOT NULL AND timestamp IS NOT NULL"
    )
    normalized_df = valid_df.withColumns(
        {
            **labels("event_type", "page_type", "device"),
            "event_ts": read_time("timestamp"),
        }
    )
    return conform_to_schema(normalized_df, STAGED_EVENTS_SCHEMA)


def stage_orders(orders: DataFrame) -> DataFrame:
    """Stage orders with an ID, a user and a positive total, casting amounts to decimal and adding ``order_date``."""
    valid_df = orders.filter(
        "order_id IS NOT NULL AND user_id IS NOT NULL AND total_amt > 0"
    )
    normalized_df = valid_df.withColumns(
        {**labels("status", "payment_method"), "order_date": F.to_date("created_at")}
    )
    return conform_to_schema(normalized_df, STAGED_ORDERS_SCHEMA)


def stage_users(users: DataFrame) -> DataFrame:
    """Stage users with an ID and a valid email. Addresses with surrounding whitespace are rejected, not trimmed."""
    valid_df = users.filter(F.col("user_id").isNotNull() & is_email("email"))
    return conform_to_schema(
        valid_df.withColumns(labels("email", "segment", "acquisition_channel")),
        STAGED_USERS_SCHEMA,
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Stage active and inactive products with an ID and a positive price, normalizing their categories."""
    valid_df = products.filter(
        "product_id IS NOT NULL AND price > 0"
    ).withColumnRenamed("name", "product_name")
    return conform_to_schema(
        valid_df.withColumns(labels("category", "subcategory")), STAGED_PRODUCTS_SCHEMA
    )
