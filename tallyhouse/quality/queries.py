"""Predefined data quality checks and audits. Each takes a Spark session and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.functions.business import ACQUISITION_CHANNELS, SEGMENTS
from tallyhouse.models import dimensions, marts
from tallyhouse.models.views import Views
from tallyhouse.quality import audits, drift, mart_tests, rules, suites
from tallyhouse.schemas import (
    EVENT_MESSAGE_SCHEMA,
    ORDER_MESSAGE_SCHEMA,
    USER_MESSAGE_SCHEMA,
)
from tallyhouse.sources.dataset import SNAPSHOT_DAY, Dataset


def suite_bronze_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the nine rules for bronze clickstream events."""
    return suites.BRONZE_CLICKSTREAM.check(Views(spark, data_dir).bronze_events)


def suite_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six rules for bronze order messages."""
    return suites.BRONZE_ORDERS.check(Views(spark, data_dir).bronze_orders)


def suite_silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four rules for silver clickstream events."""
    return suites.SILVER_CLICKSTREAM.check(Views(spark, data_dir).events)


def suite_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven rules for silver orders."""
    return suites.SILVER_ORDERS.check(Views(spark, data_dir).orders)


def suite_gold_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six rules for gold daily revenue."""
    return suites.GOLD_DAILY_REVENUE.check(Views(spark, data_dir).daily_revenue)


def validate_layer(spark: SparkSession, data_dir: str, layer: str = "all") -> DataFrame:
    """Return one summary row per suite for the tables derived from the dataset, without writing them."""
    views = Views(spark, data_dir)
    tables = {
        suites.BRONZE_CLICKSTREAM.name: views.bronze_events,
        suites.BRONZE_ORDERS.name: views.bronze_orders,
        suites.SILVER_CLICKSTREAM.name: views.events,
        suites.SILVER_ORDERS.name: views.orders,
        suites.GOLD_DAILY_REVENUE.name: views.daily_revenue,
    }
    return union_by_name(
        suite.verdict(tables[suite.name]) for suite in suites.get_suites(layer)
    )


def suite_model_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 32 column tests on the mart job's sources and models."""
    views = Views(spark, data_dir)
    return mart_tests.run_column_tests(
        {
            **{
                name: views.dataset.read(name)
                for name in ("db_orders", "db_users", "db_products")
            },
            "bronze_clickstream": views.bronze_events,
            "stage_orders": views.staged_orders,
            "stage_users": views.staged_users,
            "stage_products": views.staged_products,
            "revenue_mart": marts.revenue_mart(views.order_facts),
            "funnel_mart": marts.funnel_mart(views.session_facts),
            "customer_dimension": dimensions.customer_dimension(
                views.user_activity, SNAPSHOT_DAY
            ),
            "product_dimension": dimensions.product_dimension(views.staged_products),
        }
    )


def order_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each operational order column that is required at order creation."""
    orders = Dataset(spark, data_dir).database.read("orders")
    required_cols = orders.drop(
        "carrier", "tracking_number", "shipped_at", "delivered_at"
    ).columns
    return rules.check(orders, [rules.not_null(name) for name in required_cols])


def shared_user_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who share an email, username or phone number, which may indicate duplicate accounts."""
    users = Dataset(spark, data_dir).database.read("users")
    return rules.check(
        users, [rules.unique(name) for name in ("email", "username", "phone")]
    )


def unknown_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users whose segment or acquisition channel doesn't exactly match a value defined by marketing."""
    accepted_value_rules = [
        rules.in_set("segment", SEGMENTS),
        rules.in_set("acquisition_channel", ACQUISITION_CHANNELS),
    ]
    return rules.check(
        Dataset(spark, data_dir).database.read("users"), accepted_value_rules
    )


def implausible_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products with an out-of-range price, discount, stock quantity or rating."""
    range_rules = [
        rules.between("price", low=0.01),
        rules.between("discount_pct", low=0, high=1),
        rules.between("stock_qty", low=0),
        rules.between("rating", low=1, high=5),
    ]
    return rules.check(Dataset(spark, data_dir).database.read("products"), range_rules)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with no matching staged user."""
    views = Views(spark, data_dir)
    return mart_tests.orphan_orders(views.staged_orders, views.staged_users)


def negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the revenue mart for days with negative revenue."""
    return mart_tests.check_negative_revenue(
        marts.revenue_mart(Views(spark, data_dir).order_facts)
    )


def ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, replayed and late messages per topic partition."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        audits.audit_ingestion(dataset.read(table), event_time_col).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table, event_time_col in [
            ("bronze_clickstream", "timestamp"),
            ("bronze_orders", "updated_at"),
        ]
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field and JSON type in the pending topic messages against the declared schemas."""
    dataset = Dataset(spark, data_dir)
    topic_schemas = {
        "clickstream_topic": EVENT_MESSAGE_SCHEMA,
        "orders_topic": ORDER_MESSAGE_SCHEMA,
        "users_topic": USER_MESSAGE_SCHEMA,
    }
    return union_by_name(
        drift.detect_schema_drift(dataset.read(topic), schema).select(
            F.lit(topic).alias("topic"), "*"
        )
        for topic, schema in topic_schemas.items()
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the lake and the operational database."""
    views = Views(spark, data_dir)
    return audits.reconcile_orders(views.orders, views.staged_orders)


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose line items, subtotal and total are inconsistent."""
    return audits.audit_order_amounts(Views(spark, data_dir).orders)
