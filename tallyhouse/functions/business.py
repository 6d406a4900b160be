"""Shared business rules, accepted values and thresholds for the store."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, column

STORE_HOST = "store.example"

# Accepted values for event, order and user columns.
EVENT_TYPES = (
    "page_view",
    "click",
    "add_to_cart",
    "remove_from_cart",
    "purchase",
    "search",
    "wishlist_add",
)
DEVICES = ("desktop", "mobile", "tablet")
ORDER_STATUSES = (
    "pending",
    "confirmed",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
)
SEGMENTS = ("new", "returning", "loyal", "at_risk", "churned")
ACQUISITION_CHANNELS = (
    "organic",
    "paid_search",
    "social",
    "email",
    "referral",
    "direct",
)

# Order statuses that count towards revenue.
COMPLETED_STATUSES = ("confirmed", "shipped", "delivered")

# Minimum lifetime value per customer tier, and minimum rating per product band.
TIER_THRESHOLDS = {"platinum": 1000, "gold": 500, "silver": 100}
RATING_THRESHOLDS = {"excellent": 4.5, "good": 3.5, "average": 2.5}

# Maximum days since the last order for active and at-risk customers, and the quantity below which stock is low.
ACTIVE_DAYS = 30
AT_RISK_DAYS = 90
HEALTHY_STOCK = 10


def is_completed(status: ColumnOrName = "status") -> Column:
    """Check whether a normalised status counts towards revenue. Returns null for a null status."""
    return column(status).isin(*COMPLETED_STATUSES)


def customer_tier(lifetime_value: ColumnOrName) -> Column:
    """Map a customer's lifetime value to a tier."""
    return _bucket_by_thresholds(column(lifetime_value), TIER_THRESHOLDS, "bronze")


def rating_band(rating: ColumnOrName = "rating") -> Column:
    """Map a product rating to a band. Null ratings map to ``poor``."""
    return _bucket_by_thresholds(column(rating), RATING_THRESHOLDS, "poor")


def stock_status(quantity: ColumnOrName = "stock_qty") -> Column:
    """Classify product availability. Negative (oversold) quantities are ``low_stock`` and nulls are ``in_stock``."""
    quantity = column(quantity)
    return (
        F.when(quantity == 0, "out_of_stock")
        .when(quantity < HEALTHY_STOCK, "low_stock")
        .otherwise("in_stock")
    )


def days_since(timestamp: ColumnOrName, today: date) -> Column:
    """Return the number of calendar days from ``timestamp`` to ``today``."""
    return F.datediff(F.lit(today), F.to_date(timestamp))


def recency_status(last_order_at: ColumnOrName, today: date) -> Column:
    """Classify customer engagement by days since the last order."""
    days_since_order = days_since(last_order_at, today)
    return (
        F.when(days_since_order.isNull(), "never_purchased")
        .when(days_since_order <= ACTIVE_DAYS, "active")
        .when(days_since_order <= AT_RISK_DAYS, "at_risk")
        .otherwise("churned")
    )


def _bucket_by_thresholds(
    value: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    return F.coalesce(
        *[F.when(value >= threshold, name) for name, threshold in thresholds.items()],
        F.lit(default)
    )
