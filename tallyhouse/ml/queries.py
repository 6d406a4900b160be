"""Predefined queries that train a model on a dataset or lake and return predictions for the holdout period.

The model and its ``quality.json`` are written to ``model_dir``, which defaults to a new shared scratch path.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.customers import compute_rfm_metrics
from tallyhouse.functions.business import is_completed
from tallyhouse.ml import churn, conversion, demand, recommender, segments
from tallyhouse.models.cleaning import clean_orders
from tallyhouse.plans.views import open_views
from tallyhouse.sources.dataset import SNAPSHOT_DAY, Dataset
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.streaming.ingest import decode_orders

# Number of trailing days held out for evaluating models that have no prediction horizon of their own.
HELD_OUT_SESSION_DAYS = 16
HELD_OUT_PURCHASE_DAYS = 30


def session_conversion_model(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each recent session's conversion probability from its first three events."""
    cutoff = today - timedelta(days=HELD_OUT_SESSION_DAYS)
    events = open_views(spark, data_dir).events
    return conversion.train(
        events, cutoff, model_dir or new_scratch_path(spark, "conversion")
    )


def churn_model(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's churn probability as of 30 days ago. Churn means no completed order since."""
    cutoff = today - timedelta(days=churn.HORIZON_DAYS)
    orders = open_views(spark, data_dir).completed_orders
    return churn.train(orders, cutoff, model_dir or new_scratch_path(spark, "churn"))


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) metrics with one of five cluster labels."""
    rfm_metrics = compute_rfm_metrics(open_views(spark, data_dir).order_facts, today)
    return segments.train(rfm_metrics, model_dir or new_scratch_path(spark, "segments"))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on purchases up to 30 days ago."""
    cutoff = today - timedelta(days=HELD_OUT_PURCHASE_DAYS)
    orders = open_views(spark, data_dir).completed_orders
    return recommender.train(
        orders, cutoff, model_dir or new_scratch_path(spark, "tastes")
    )


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Backtest the demand model on the last four weeks, returning forecast and actual units per product."""
    cutoff = today - timedelta(days=demand.PERIOD_DAYS)
    orders = open_views(spark, data_dir).completed_orders
    return demand.train(orders, cutoff, model_dir or new_scratch_path(spark, "demand"))


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast days of stock cover per product. Requires a dataset, as next week's orders are not yet ingested."""
    views = open_views(spark, data_dir)
    forecast = demand.train(
        views.completed_orders, today, model_dir or new_scratch_path(spark, "demand")
    )
    future_orders = clean_orders(
        decode_orders(Dataset(spark, data_dir).topics.read("orders"))
    )
    return demand.stock_cover(
        views.staged_products, forecast, future_orders.filter(is_completed()), today
    )
