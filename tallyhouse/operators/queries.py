"""Predefined queries that each apply one generic operator, given a SparkSession and a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.operators import layout, merge
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.history import iter_extracts
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.table import Table


def last_known_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extracted record for each product, so that deleted products can still be looked up."""
    return keep_last(
        Dataset(spark, data_dir).read("product_extracts"),
        ["product_id"],
        ["extracted_at"],
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price list by upserting each product extract, updating only price, stock and ``updated_at``."""
    price_list = Table(spark, new_scratch_path(spark, "price-list"))
    update_cols = ["price", "stock_qty", "updated_at"]
    columns = ["product_id", "name", "review_count", *update_cols]
    extracts_df = Dataset(spark, data_dir).read("product_extracts")
    for _, extract_df in iter_extracts(extracts_df):
        merge.upsert(
            price_list, extract_df.select(*columns), ["product_id"], update=update_cols
        )
    return price_list.read(if_absent=extracts_df.select(*columns).schema)


def lookback_cutoff(
    spark: SparkSession, data_dir: str, lookback_days: int = merge.LOOKBACK_DAYS
) -> DataFrame:
    """Return each fact table's incremental cutoff date and the number of rows to reprocess."""
    dataset = Dataset(spark, data_dir)
    timestamp_cols = {
        "db_orders": "created_at",
        "bronze_orders": "arrived_at",
        "bronze_clickstream": "arrived_at",
    }
    return union_by_name(
        merge.summarize_lookback(
            dataset.read(name), timestamp_col, lookback_days
        ).select(F.lit(name).alias("table_name"), "*")
        for name, timestamp_col in timestamp_cols.items()
    )


def cluster_table(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("user_id", "arrived_at"),
    min_files: int = 32,
) -> DataFrame:
    """Write bronze events clustered for user and time lookups, and return each event with its output file number."""
    clustered_table = Table(spark, new_scratch_path(spark, "clustered-events"))
    layout.cluster(
        clustered_table,
        columns,
        min_files=min_files,
        source=Dataset(spark, data_dir).read("bronze_clickstream"),
    )
    file_no = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    output_cols = ["event_id", "user_id", "arrived_at", "msg_partition", "msg_offset"]
    return clustered_table.read().select(*output_cols, file_no.alias("file_no"))
