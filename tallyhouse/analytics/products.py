"""Product analytics: sales, market basket analysis, conversion and return rates."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df, union_by_name
from tallyhouse.functions.business import STORE_HOST, stock_status
from tallyhouse.functions.money import exact_sum, to_cents
from tallyhouse.functions.text import label, url_page
from tallyhouse.functions.times import period_start
from tallyhouse.models.cleaning import ORDER_RULES
from tallyhouse.models.lines import explode_order_lines, with_product
from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.dedup import top_n_per_key

PRODUCT_URL_PATTERN = rf"^https://{re.escape(STORE_HOST)}/product/([0-9]+)\z"


def category_revenue(
    completed_orders: DataFrame, staged_products: DataFrame
) -> DataFrame:
    """Roll up order lines, units, revenue, orders and customers by subcategory, category and grand total.

    Each order has one customer, so aggregating by order and then by customer gives exact distinct counts of both.
    Two distinct counts in a single aggregation would make Spark expand the rows by another factor of three.
    """
    lines = with_product(
        explode_order_lines(completed_orders),
        staged_products,
        "category",
        "subcategory",
    )
    keys = ["user_id", "order_id"]
    rollup_level = F.when(F.grouping("category") == 1, "total").when(
        F.grouping("subcategory") == 1, "category"
    )
    per_order = lines.groupingSets(
        [[*keys, "category", "subcategory"], [*keys, "category"], keys],
        *keys,
        "category",
        "subcategory",
    ).agg(
        rollup_level.otherwise("subcategory").alias("level"),
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.lit(1).alias("order_count"),
    )

    group_cols = ["level", "category", "subcategory"]
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("line_count", "units", "revenue", "order_count")
    ]
    per_customer = per_order.groupBy(*group_cols, "user_id").agg(*sum_exprs)
    placeholder_total_row = create_literal_df(
        lines.sparkSession, [["total"]], "level string"
    )
    grouped = union_by_name([per_customer, placeholder_total_row]).groupBy(*group_cols)
    return grouped.agg(*sum_exprs, F.count("user_id").alias("customer_count"))


def top_products_by_category(
    completed_orders: DataFrame, staged_products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each category's top products by revenue with their stock status, breaking ties by lowest product id."""
    sales = (
        explode_order_lines(completed_orders)
        .groupBy("product_id")
        .agg(
            F.zeroifnull(F.sum("quantity")).alias("units"),
            to_cents(F.zeroifnull(exact_sum("line_total"))).alias("revenue"),
        )
    )
    order_by = [F.desc("revenue"), F.asc("product_id")]
    ranked = top_n_per_key(
        sales.join(staged_products, "product_id"),
        ["category"],
        order_by,
        limit,
        rank="sales_rank",
    )
    return ranked.select(
        "category",
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
        stock_status().alias("stock_status"),
    )


def find_product_pairs(completed_orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_orders`` orders, with their lift (observed / expected co-occurrence)."""
    baskets = completed_orders.select(
        F.col("order_id").alias("basket_id"), F.col("items.product_id").alias("items")
    )
    lift = (
        F.col("pair_baskets")
        / F.col("baskets_a")
        * F.col("all_baskets")
        / F.col("baskets_b")
    )
    return find_frequent_pairs(baskets, min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("pair_baskets").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        lift.alias("lift"),
    )


def product_conversion(events: DataFrame) -> DataFrame:
    """Count sessions per product with a view, an add-to-cart, a purchase, and all three in any order."""
    action = label("event_type")
    steps = {
        "viewed_sessions": "page_view",
        "cart_sessions": "add_to_cart",
        "purchase_sessions": "purchase",
    }
    prop_id = F.regexp_extract(F.col("properties")["product_id"], r"^[0-9]+\z", 0)
    raw_id = F.when(
        action == "page_view", F.regexp_extract(url_page("url"), PRODUCT_URL_PATTERN, 1)
    ).otherwise(prop_id)
    product_sessions = (
        events.filter(action.isin(*steps.values()))
        .groupBy(raw_id.try_cast("bigint").alias("product_id"), "session_id")
        .agg(*[F.bool_or(action == step).alias(name) for name, step in steps.items()])
        .dropna()
    )
    counts = product_sessions.groupBy("product_id").agg(
        *[F.count_if(name).alias(name) for name in steps],
        F.count_if(F.least(*steps)).alias("all_steps_sessions"),
    )
    rates = {"cart_rate": "cart_sessions", "conversion_rate": "purchase_sessions"}
    return counts.withColumns(
        {
            rate: F.try_divide(numerator, "viewed_sessions")
            for rate, numerator in rates.items()
        }
    )


def return_rates(order_messages: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Compute the return rate of delivered orders per category and order month.

    Returned orders count as delivered even if the delivery message is missing. Each order's latest version with
    either status is used, and the order is counted once in each of its categories.
    """
    delivered_orders = ORDER_RULES.kept(
        order_messages.filter(label("status").isin("delivered", "returned"))
    )
    order_lines = delivered_orders.select(
        "order_id",
        period_start("created_at", "month").alias("order_month"),
        (F.col("status") == "returned").alias("is_returned"),
        F.explode_outer("items.product_id").alias("product_id"),
    )
    order_categories = (
        with_product(order_lines, staged_products, "category")
        .drop("product_id")
        .distinct()
    )
    counts = order_categories.groupBy("category", "order_month").agg(
        F.count("*").alias("delivered_orders"),
        F.count_if("is_returned").alias("returned_orders"),
    )
    return counts.withColumn(
        "return_rate", F.col("returned_orders") / F.col("delivered_orders")
    )
