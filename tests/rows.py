"""Builders for small input tables. Tests specify only the fields they need; all values are synthetic."""

import os
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import create_literal_df
from tallyhouse.models.staging import (
    STAGED_ORDERS_SCHEMA,
    STAGED_PRODUCTS_SCHEMA,
    STAGED_USERS_SCHEMA,
)
from tallyhouse.plans.lake import Lake
from tallyhouse.schemas import EVENT_MESSAGE_SCHEMA, ORDER_MESSAGE_SCHEMA

NOON = datetime(2025, 6, 10, 12)
ENVELOPE_SCHEMA = "msg_partition bigint, msg_offset bigint, arrived_at timestamp"


def at(**offset) -> datetime:
    """Return a timestamp at the given offset from noon UTC on 10 June 2025."""
    return NOON + timedelta(**offset)


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    assert all(row.keys() <= set(columns) for row in rows)
    return create_literal_df(
        spark, [[row.get(column) for column in columns] for row in rows], schema
    )


def landed_events(spark: SparkSession, *events: dict) -> DataFrame:
    """Build bronze events in arrival order, generating a unique event_id unless one is provided."""
    defaults = {
        "session_id": "s",
        "user_id": 1,
        "anonymous_id": "b",
        "event_type": "page_view",
        "timestamp": NOON,
    }
    rows = [
        {**defaults, "event_id": f"e{n:03d}", **_make_envelope(n), **event}
        for n, event in enumerate(events)
    ]
    return make_df(spark, f"{EVENT_MESSAGE_SCHEMA}, {ENVELOPE_SCHEMA}", rows)


def landed_orders(spark: SparkSession, *orders: dict) -> DataFrame:
    """Build bronze order messages in arrival order, generating a unique order_id unless one is provided."""
    defaults = {
        "user_id": 1,
        "status": "delivered",
        "total_amt": 10.0,
        "created_at": NOON,
        "updated_at": NOON,
    }
    rows = [
        {**defaults, "order_id": f"o{n}", **_make_envelope(n), **order}
        for n, order in enumerate(orders)
    ]
    return make_df(spark, f"{ORDER_MESSAGE_SCHEMA}, {ENVELOPE_SCHEMA}", rows)


def stored_orders(spark: SparkSession, *orders: dict) -> DataFrame:
    defaults = {
        "user_id": 1,
        "status": "delivered",
        "total_amt": Decimal(10),
        "created_at": NOON,
    }
    rows = [
        {**defaults, "order_id": f"o{n}", **order} for n, order in enumerate(orders)
    ]
    return make_df(spark, STAGED_ORDERS_SCHEMA, rows).drop("order_date")


def stored_users(spark: SparkSession, *users: dict) -> DataFrame:
    rows = [
        {"user_id": n, "email": f"user{n}@mail.test", **user}
        for n, user in enumerate(users, start=1)
    ]
    return make_df(spark, STAGED_USERS_SCHEMA, rows)


def stored_products(spark: SparkSession, *products: dict) -> DataFrame:
    rows = [
        {"product_id": n, "price": Decimal(5), **product}
        for n, product in enumerate(products, start=1)
    ]
    return make_df(spark, STAGED_PRODUCTS_SCHEMA.replace("product_name", "name"), rows)


def with_ingestion_columns(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "*", "to_date(arrived_at) AS date_partition", "now() AS ingested_at"
    )


def overwrite_bronze(lake: Lake, events=(), orders=()) -> None:
    """Overwrite the bronze events and orders tables with the given messages."""
    lake.bronze_events.overwrite(
        with_ingestion_columns(landed_events(lake.spark, *events))
    )
    lake.bronze_orders.overwrite(
        with_ingestion_columns(landed_orders(lake.spark, *orders))
    )


def append_source_file(data_dir: Path, table: str, rows: pa.Table) -> None:
    """Append a Parquet file to a source table, setting its mtime so a stream reads it after the existing files."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(rows, table_dir / f"part-{part_index}.parquet")
    mtime = at(seconds=part_index).replace(tzinfo=UTC).timestamp()
    os.utime(table_dir / f"part-{part_index}.parquet", (mtime, mtime))


def _make_envelope(offset: int) -> dict:
    return {"msg_partition": 0, "msg_offset": offset, "arrived_at": at(seconds=offset)}
