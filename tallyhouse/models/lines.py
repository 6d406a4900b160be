"""Explode orders into order lines and enrich them with product data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_cents


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode cleaned orders into one row per item, with a 1-based ``line_no``."""
    return orders.select("*", F.posexplode("items").alias("position", "item")).select(
        "order_id",
        (F.col("position") + 1).alias("line_no"),
        "user_id",
        "status",
        F.col("date_partition").alias("order_date"),
        "created_at",
        "item.*",
    )


def with_product(lines: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Left join the given product columns onto order lines. They are null for unknown products.

    There is no broadcast hint because the catalogue grows with the store. Spark broadcasts it while it is
    small, and otherwise adaptive query execution splits the partitions skewed by best sellers.
    """
    return lines.join(
        products.select("product_id", *columns), "product_id", "left"
    ).select(*lines.columns, *columns)


def with_list_price(lines: DataFrame, product_history: DataFrame) -> DataFrame:
    """Add the product version and list price in effect at order time, using a point-in-time join.

    ``price_gap`` is the price paid minus that list price. Each line is compared only with its own product's versions.
    """
    versions = product_history.selectExpr(
        "product_id AS listed_id",
        "version_no",
        "price AS list_price",
        "valid_from",
        "valid_to",
    )
    placed_at = F.col("created_at")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    is_effective = (
        placed_at.isNotNull()
        & (valid_from.isNull() | (valid_from <= placed_at))
        & (valid_to.isNull() | (valid_to > placed_at))
    )
    priced_lines = lines.join(
        versions, (F.col("product_id") == F.col("listed_id")) & is_effective, "left"
    )
    price_gap = to_cents(to_cents("unit_price") - F.col("list_price"))
    return priced_lines.select(
        *lines.columns, "version_no", "list_price", price_gap.alias("price_gap")
    )
