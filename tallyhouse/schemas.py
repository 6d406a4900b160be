"""Schemas for the store's messages and files, as Spark DDL strings."""

EVENT_MESSAGE_SCHEMA = """
    event_id string, session_id string, user_id bigint, anonymous_id string, event_type string,
    page_type string, url string, referrer string, device string, browser string, os string,
    ip_address string, timestamp string, properties map<string, string>
"""

ORDER_MESSAGE_SCHEMA = """
    order_id string, user_id bigint, status string,
    items array<struct<
        product_id: bigint, quantity: int, unit_price: double, discount_amt: double, line_total: double
    >>,
    item_count int, subtotal double, shipping_cost double, tax_amt double, total_amt double,
    payment_method string, created_at string, updated_at string, carrier string, tracking_number string,
    shipped_at string, delivered_at string
"""

USER_MESSAGE_SCHEMA = """
    user_id bigint, email string, username string, first_name string, last_name string, phone string,
    is_active boolean, segment string, acquisition_channel string, created_at string, updated_at string
"""

PRODUCT_FEED_SCHEMA = """
    product_id bigint, sku string, name string, price double, stock_qty int, is_active boolean, updated_at string
"""

# JSON feeds have two more fields than CSV feeds.
JSON_PRODUCT_FEED_SCHEMA = (
    f"{PRODUCT_FEED_SCHEMA}, weight_kg double, tags array<string>"
)

COUNTRY_LOOKUP_SCHEMA = "country_code string, country_name string, region string"

# Sort keys that order a topic's messages by arrival, most significant first.
ARRIVAL_ORDER = ("arrived_at", "msg_offset", "msg_partition")

# Composite key that identifies a message within its topic.
MESSAGE_ID = ("msg_partition", "msg_offset")
