"""Predefined queries for the models exposed as views. Each takes a SparkSession and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import lines, sessions
from tallyhouse.models.views import Views


def stage_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clickstream events that have an id, with normalised labels and a parsed timestamp."""
    return Views(spark, data_dir).staged_events


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operational orders with decimal amounts and an order date."""
    return Views(spark, data_dir).staged_orders


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a well-formed email address."""
    return Views(spark, data_dir).staged_users


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a positive price."""
    return Views(spark, data_dir).staged_products


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged events aggregated by session."""
    return Views(spark, data_dir).session_facts


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with their completion flag and days to delivery."""
    return Views(spark, data_dir).order_facts


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged user with completed order and web session metrics."""
    return Views(spark, data_dir).user_activity.drop("session_micros", "timed_sessions")


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line, with the product's name, category and brand."""
    views = Views(spark, data_dir)
    exploded_lines = lines.explode_order_lines(views.orders).drop("created_at")
    return lines.with_product(
        exploded_lines, views.staged_products, "product_name", "category", "brand"
    )


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the time since the previous event in its session."""
    return sessions.compute_event_gaps(Views(spark, data_dir).events)


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each browser's events using a 30-minute inactivity timeout."""
    return sessions.sessionize_events(Views(spark, data_dir).events)
