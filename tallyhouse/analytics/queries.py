"""Predefined analytics queries. Each takes a Spark session and a dataset or data lake directory.

Only ``country_lookup`` requires a dataset, because it reads messages that have not been ingested yet.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, journeys, orders, products, sketches
from tallyhouse.models.cleaning import EVENT_RULES
from tallyhouse.models.marts import revenue_mart
from tallyhouse.plans.views import open_views
from tallyhouse.sources.dataset import SNAPSHOT_DAY, Dataset
from tallyhouse.sources.files import read_country_lookup
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.table import Table


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by subcategory, category and grand total."""
    views = open_views(spark, data_dir)
    return products.category_revenue(views.completed_orders, views.staged_products)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five products by revenue, with their stock status."""
    views = open_views(spark, data_dir)
    return products.top_products_by_category(
        views.completed_orders, views.staged_products
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that appear in at least three orders, with their lift."""
    return products.find_product_pairs(open_views(spark, data_dir).completed_orders)


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count view, add-to-cart and purchase sessions per product."""
    return products.product_conversion(open_views(spark, data_dir).events)


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate of delivered orders per category and order month."""
    views = open_views(spark, data_dir)
    return products.return_rates(views.bronze_orders, views.staged_products)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort of first-time customers."""
    return customers.cohort_retention(open_views(spark, data_dir).completed_orders)


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(
        customers.compute_rfm_metrics(
            open_views(spark, data_dir).order_facts, as_of_date
        )
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of signed-in users per day and over the trailing 7 and 30 days."""
    return customers.rolling_active_users(open_views(spark, data_dir).events)


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each browser to an identity shared by all browsers and accounts ever linked to it."""
    return customers.stitch_identities(open_views(spark, data_dir).events)


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each completed order to the customer's last external referrer in the preceding seven days."""
    views = open_views(spark, data_dir)
    return orders.attribute_orders(views.completed_orders, views.events)


def fulfillment_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th-percentile days to delivery per carrier and month."""
    return orders.fulfillment_by_carrier(open_views(spark, data_dir).staged_orders)


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders read directly from the ``orders`` topic by shipping country and region."""
    dataset = Dataset(spark, data_dir)
    countries = read_country_lookup(spark, dataset.path("country_codes"))
    return orders.orders_by_country(dataset.topics.read("orders"), countries)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day that reach each funnel step in order: view, add to cart, checkout, purchase."""
    return journeys.ordered_funnel(open_views(spark, data_dir).events)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with an abandoned cart, along with the cart value."""
    return journeys.abandoned_carts(open_views(spark, data_dir).events)


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, zero-result searches and converted sessions per search term."""
    return journeys.search_terms(open_views(spark, data_dir).events)


def page_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's probability of leading to a purchase within ten transitions."""
    return journeys.page_conversion_probability(open_views(spark, data_dir).events)


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct browsers per day, week and month from persisted daily sketches."""
    table = Table(spark, new_scratch_path(spark, "visitor-sketches"))
    table.overwrite(
        sketches.daily_visitor_sketches(
            EVENT_RULES.valid(open_views(spark, data_dir).bronze_events)
        )
    )
    return sketches.visitors_by_period(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per month."""
    return sketches.order_value_quantiles(open_views(spark, data_dir).completed_orders)


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most visited URLs with their estimated event counts."""
    return sketches.find_frequent_urls(open_views(spark, data_dir).events)
