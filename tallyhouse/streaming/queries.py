"""Built-in queries that run a streaming job over a dataset to completion and return its output table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.bronze import ingest_topic
from tallyhouse.plans.lake import Lake
from tallyhouse.plans.live import LiveTables
from tallyhouse.plans.silver import merge_users


def ingest_clickstream(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Ingest unconsumed event messages and return the bronze rows, with properties formatted as ``key=value``."""
    lake = Lake.over(spark, data_dir)
    ingest_topic(lake, lake.archive.topics, "clickstream", batch_limit)
    events = lake.bronze_events.read()
    entries = F.sort_array(F.map_entries("properties"))
    kv_pairs = F.transform(
        entries,
        lambda entry: F.concat_ws(
            "=", entry["key"], F.ifnull(entry["value"], F.lit(""))
        ),
    )
    return events.select(
        *_flat_columns(events),
        F.array_join(kv_pairs, ";").alias("properties_text"),
        "date_partition",
    )


def ingest_orders(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Ingest unconsumed order messages and return the bronze rows, with line items aggregated into totals."""
    lake = Lake.over(spark, data_dir)
    ingest_topic(lake, lake.archive.topics, "orders", batch_limit)
    orders = lake.bronze_orders.read()
    return orders.select(
        *_flat_columns(orders),
        F.array_size("items").alias("line_count"),
        _array_sum(F.col("items.quantity"), "bigint").alias("units"),
        _array_sum(F.col("items.line_total"), "double").alias("lines_total"),
        "date_partition",
    )


def ingest_users(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Ingest unconsumed sign-ups and profile changes, and return the silver users table."""
    lake = Lake.over(spark, data_dir)
    merge_users(lake)
    ingest_topic(lake, lake.archive.topics, "users", batch_limit)
    return lake.users.read().drop("last_message")


def stream_clean_clickstream(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Return deduplicated valid events, keeping the first delivery of each."""
    events = _replay(spark, data_dir, batch_limit).clean_events().read()
    return events.select(
        "event_id",
        "session_id",
        "user_id",
        "event_type",
        "device",
        "event_ts",
        "arrived_at",
        "date_partition",
    )


def stream_gap_sessions(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Return each browser's sessions, including open ones, using a 30-minute inactivity timeout."""
    return (
        _replay(spark, data_dir, batch_limit)
        .sessions()
        .read()
        .drop("batch", "end_date")
    )


def stream_traffic_windows(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Return event counts by type in one-hour windows that slide every 15 minutes."""
    return _replay(spark, data_dir, batch_limit).traffic().read().drop("batch")


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Return daily revenue, computed incrementally from the stream of order versions."""
    revenue = _replay(spark, data_dir, batch_limit).daily_revenue().read()
    return revenue.select(
        "order_date", "order_count", "gross_revenue", "unique_customers"
    )


def stream_purchase_order_match(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Return purchase events joined to orders placed around the same time, including unmatched purchases."""
    return _replay(spark, data_dir, batch_limit).purchase_matches().read().drop("day")


def _replay(spark: SparkSession, data_dir: str, batch_limit: int | None) -> LiveTables:
    return LiveTables(Lake.over(spark, data_dir), batch_limit=batch_limit)


def _flat_columns(df: DataFrame) -> list[str]:
    return df.drop(
        "raw_json", "properties", "items", "ingested_at", "date_partition"
    ).columns


def _array_sum(values: Column, result_type: str) -> Column:
    """Return the sum of an array's non-null values, or null if it has none."""
    initial_value = F.lit(None).cast(result_type)
    return F.aggregate(
        values, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
    )
