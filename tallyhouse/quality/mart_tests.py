"""Data tests for the mart job's sources and models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.functions.business import ORDER_STATUSES
from tallyhouse.quality.rules import check, in_set, not_null, primary_key

COLUMN_TESTS = {
    "db_orders": [*primary_key("order_id"), not_null("user_id"), not_null("total_amt")],
    "bronze_clickstream": primary_key("event_id"),
    "db_users": [*primary_key("user_id"), not_null("email")],
    "db_products": primary_key("product_id"),
    "stage_orders": [
        *primary_key("order_id"),
        not_null("user_id"),
        not_null("total_amt"),
        in_set("status", ORDER_STATUSES),
    ],
    "stage_users": [*primary_key("user_id"), *primary_key("email")],
    "stage_products": [*primary_key("product_id"), not_null("price")],
    "revenue_mart": [*primary_key("order_date"), not_null("gross_revenue")],
    "funnel_mart": primary_key("session_date"),
    "customer_dimension": primary_key("user_id"),
    "product_dimension": primary_key("product_id"),
}


def run_column_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``COLUMN_TESTS`` against the corresponding tables and return one row per rule."""
    return union_by_name(
        check(tables[name], rules).select(F.lit(name).alias("table_name"), "*")
        for name, rules in COLUMN_TESTS.items()
    )


def orphan_orders(staged_orders: DataFrame, staged_users: DataFrame) -> DataFrame:
    """Return orders whose user is unknown or was rejected during staging."""
    return staged_orders.join(staged_users, "user_id", "left_anti").select(
        "order_id", "user_id"
    )


def find_negative_revenue_days(revenue_mart: DataFrame) -> DataFrame:
    """Return the date and gross revenue of each day with negative revenue."""
    return revenue_mart.filter(F.col("gross_revenue") < 0).select(
        "order_date", "gross_revenue"
    )


def check_negative_revenue(revenue_mart: DataFrame) -> DataFrame:
    """Return a summary row with the number of negative-revenue days and the minimum daily revenue."""
    failed_count = F.count_if(F.col("gross_revenue") < 0)
    return revenue_mart.agg(
        F.count("*").alias("evaluated"),
        failed_count.alias("failed"),
        F.min("gross_revenue").alias("lowest_revenue"),
        (failed_count == 0).alias("success"),
    )


def run_all_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the column tests and both row-level tests, returning ``(table_name, rule, column_name, failed, success)``."""
    orphans = orphan_orders(tables["stage_orders"], tables["stage_users"])
    negative_days = find_negative_revenue_days(tables["revenue_mart"])
    return union_by_name(
        [
            run_column_tests(tables).drop("evaluated"),
            _expect_no_rows(orphans, "stage_orders", "orphan_orders", "user_id"),
            _expect_no_rows(
                negative_days, "revenue_mart", "negative_revenue", "gross_revenue"
            ),
        ]
    )


def _expect_no_rows(
    violations: DataFrame, table_name: str, rule_name: str, column: str
) -> DataFrame:
    return violations.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(rule_name).alias("rule"),
        F.lit(column).alias("column_name"),
        F.count("*").alias("failed"),
        (F.count("*") == 0).alias("success"),
    )
