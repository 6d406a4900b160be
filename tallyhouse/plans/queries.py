"""Convenience queries that run a job on a dataset directory and return its stored output.

Each writes to a new lake or warehouse in the shared scratch directory. To write the tables to your own
location, call the jobs with a ``Lake`` or a ``Warehouse``, or use the CLI.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.models import lines, staging
from tallyhouse.models.views import Views
from tallyhouse.operators.history import iter_extracts, init_scd2_history
from tallyhouse.plans import gold, silver
from tallyhouse.plans.bronze import ingest_topic
from tallyhouse.plans.lake import Lake
from tallyhouse.plans.nightly import run_nightly
from tallyhouse.plans.validation import quarantine
from tallyhouse.plans.warehouse import MartSources, Warehouse
from tallyhouse.sources.dataset import SNAPSHOT_DAY, Dataset
from tallyhouse.sources.files import read_country_lookup


def clean_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver events, with the properties map replaced by its size."""
    lake = Lake.over(spark, data_dir)
    silver.write_events(lake)
    return lake.events.read().select(
        *(
            "event_id",
            "session_id",
            "user_id",
            "anonymous_id",
            "event_type",
            "page_type",
            "url",
            "referrer",
        ),
        *("device", "browser", "os", "ip_address", "event_ts"),
        F.array_size(F.map_keys("properties")).alias("property_count"),
        "arrived_at",
        "date_partition",
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver orders, with the line items replaced by their count."""
    lake = Lake.over(spark, data_dir)
    silver.write_orders(lake)
    return lake.orders.read().select(
        *("order_id", "user_id", "status"),
        F.array_size("items").alias("line_count"),
        *(
            "item_count",
            "subtotal",
            "shipping_cost",
            "tax_amt",
            "total_amt",
            "payment_method",
            "created_at",
        ),
        *(
            "updated_at",
            "carrier",
            "tracking_number",
            "shipped_at",
            "delivered_at",
            "date_partition",
        ),
    )


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver users."""
    lake = Lake.over(spark, data_dir)
    silver.merge_users(lake)
    return lake.users.read().drop("last_message")


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver sessions, with the visited page types as a comma-separated string."""
    table = Lake.over(spark, data_dir).sessions
    table.overwrite(Views(spark, data_dir).sessions)
    return table.read().withColumn("pages_visited", F.array_join("pages_visited", ","))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full silver stage and return row and user counts per table and date."""
    lake = Lake.over(spark, data_dir)
    silver.run_silver(lake)
    return silver.summarize_silver(lake)


def bronze_to_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial silver load, ingest the pending messages, and then load only those incrementally."""
    lake = Lake.over(spark, data_dir)
    silver.run_silver(lake, incremental=True)
    for topic in ("clickstream", "orders"):
        ingest_topic(lake, lake.archive.topics, topic)
    silver.run_silver(lake, incremental=True)
    return silver.summarize_silver(lake)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table of daily revenue from completed orders."""
    table = Lake.over(spark, data_dir).daily_revenue
    table.overwrite(gold.with_processing_time(Views(spark, data_dir).daily_revenue))
    return table.read().drop("processed_at")


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table of daily sessions, carts and conversions."""
    table = Lake.over(spark, data_dir).conversion_funnel
    table.overwrite(gold.with_processing_time(Views(spark, data_dir).conversion_funnel))
    return table.read().drop("processed_at", "session_rows", "session_seconds")


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table of lifetime orders and value tier per user."""
    table = Lake.over(spark, data_dir).customer_metrics
    table.overwrite(gold.with_processing_time(Views(spark, data_dir).customer_metrics))
    return table.read().drop("processed_at")


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stage, build gold from the stored silver tables, and return the gold control totals."""
    lake = Lake.over(spark, data_dir)
    silver.run_silver(lake)
    gold.run_gold(lake)
    return gold.compute_control_totals(lake)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that cleaning rejects, and return each with its rejection reason."""
    lake = Lake.over(spark, data_dir)
    quarantine(lake)
    return union_by_name(
        lake.table(f"quarantine/{name}")
        .read()
        .selectExpr(
            f"'bronze_{name}' AS source_table",
            "msg_partition",
            "msg_offset",
            f"{key} AS record_id",
            "reason",
        )
        for name, key in [("clickstream", "event_id"), ("orders", "order_id")]
    )


def revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue mart, covering orders of all statuses."""
    warehouse = Warehouse(spark)
    warehouse.refresh_revenue(Views(spark, data_dir).order_facts)
    return warehouse.table("revenue_mart").read().drop("updated_at")


def funnel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conversion mart, with rates as percentages."""
    warehouse = Warehouse(spark)
    warehouse.refresh_funnel(Views(spark, data_dir).staged_events)
    return warehouse.table("funnel_mart").read().drop("updated_at")


def customer_dimension(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the customer dimension, with a value tier and a recency status."""
    warehouse = Warehouse(spark)
    warehouse.replace_customers(Views(spark, data_dir).user_activity, today)
    return warehouse.table("customer_dimension").read().drop("updated_at")


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with a stock status and a rating band."""
    warehouse = Warehouse(spark)
    warehouse.replace_products(Views(spark, data_dir).staged_products)
    return warehouse.table("product_dimension").read()


def scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full SCD Type 2 product history, built by applying the extracts one at a time."""
    return _build_product_history(spark, data_dir).select(
        *(
            "product_id",
            "version_no",
            "product_name",
            "category",
            "price",
            "final_price",
            "stock_qty",
        ),
        *("updated_at", "valid_from", "valid_to"),
    )


def order_lines_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's unit price and the product's historical list price as of the order time."""
    exploded = lines.explode_order_lines(Views(spark, data_dir).orders)
    order_lines = exploded.select(
        "order_id", "line_no", "product_id", "created_at", "unit_price"
    )
    return lines.with_list_price(order_lines, _build_product_history(spark, data_dir))


def warehouse_build(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run the full mart build and return the row, test and failed test counts for each model."""
    dataset = Dataset(spark, data_dir)
    sources = MartSources.of(dataset.read("bronze_clickstream"), dataset.database)
    countries = read_country_lookup(spark, dataset.path("country_codes"))
    return Warehouse(spark).build(sources, countries, datetime.combine(today, time()))


def _build_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark)
    extracts = Dataset(spark, data_dir).read("product_extracts")
    for extracted_at, extract in iter_extracts(extracts):
        warehouse.snapshot_products(staging.stage_products(extract), extracted_at)
    history = warehouse.table("product_history")
    return (
        history.read()
        if history.exists()
        else init_scd2_history(staging.stage_products(extracts), "product_id")
    )
