"""Upsert supplier feed files into the product table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.functions.times import read_time
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.merge import upsert
from tallyhouse.schemas import PRODUCT_FEED_SCHEMA
from tallyhouse.sources.files import read_csv, read_json
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

PRICE_TYPE = "decimal(10,2)"
MIN_PRICE = Decimal("0.01")


def read_offers(spark: SparkSession, feed_dir: str, receipts: DataFrame) -> DataFrame:
    """Read the latest valid feed record for each product. ``receipts`` has ``file_name`` and ``received_at``.

    A valid record has a product ID, a parseable timestamp and a price within the product table's range.
    Ties on ``updated_at`` are broken by the most recently received file, then by the last position in that file.
    """
    raw_df = union_by_name(
        reader(spark, feed_dir, PRODUCT_FEED_SCHEMA, numbered=True)
        for reader in (read_csv, read_json)
    )
    typed_df = raw_df.withColumns(
        {
            "price": F.col("price").try_cast(PRICE_TYPE),
            "updated_at": read_time("updated_at"),
        }
    )
    valid_df = typed_df.dropna(subset=["product_id", "updated_at"]).filter(
        F.col("price") >= MIN_PRICE
    )
    joined_df = valid_df.join(
        receipts.selectExpr("file_name AS source_file", "received_at"),
        "source_file",
        "left",
    )
    order_cols = ["updated_at", "received_at", "source_file", "position"]
    return keep_last(joined_df, ["product_id"], order_cols).drop(*order_cols[1:])


def merge_offers(products: Table, offers: DataFrame) -> DataFrame:
    """Upsert offers into the product table and return each offer's ``product_id`` and ``outcome``.

    New products are ``inserted``. Existing products are ``updated`` with the offer's price, stock and timestamp,
    unless the stored row is newer, in which case the offer is ``stale``. ``final_price`` is recomputed from the new price.
    """
    offers = materialize(offers)
    is_current = ~F.coalesce(
        F.col("target.updated_at") > F.col("source.updated_at"), F.lit(False)
    )
    join_condition = F.col("target.product_id") == F.col("source.product_id")
    outcome = (
        F.when(F.col("target.product_id").isNull(), "inserted")
        .when(is_current, "updated")
        .otherwise("stale")
    )
    joined_df = offers.alias("source").join(
        products.read().alias("target"), join_condition, "left"
    )
    outcomes = materialize(
        joined_df.select("source.product_id", outcome.alias("outcome"))
    )

    def select_from_source(*names: str) -> dict[str, Column]:
        return {name: F.col(f"source.{name}") for name in names}

    discounted_price = (
        F.col("source.price") * (1 - F.zeroifnull("target.discount_pct"))
    ).try_cast(PRICE_TYPE)
    update_values = select_from_source("price", "stock_qty", "updated_at") | {
        "final_price": discounted_price
    }
    insert_values = select_from_source(*offers.columns) | {
        "final_price": F.col("source.price")
    }
    upsert(
        products,
        offers,
        ["product_id"],
        update_values,
        insert_values,
        update_if=is_current,
    )
    return outcomes
