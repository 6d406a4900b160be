"""Ingestion of broker messages into bronze. Every message produces one row, even if it can't be decoded."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import evaluate_once
from tallyhouse.functions.jsontext import parse_json
from tallyhouse.functions.times import read_time
from tallyhouse.models.cleaning import user_columns, filter_valid_users
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.merge import upsert
from tallyhouse.schemas import (
    ARRIVAL_ORDER,
    EVENT_MESSAGE_SCHEMA,
    MESSAGE_ID,
    ORDER_MESSAGE_SCHEMA,
    USER_MESSAGE_SCHEMA,
)
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import Batch, StreamRun, append_once, computed_once


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode web events into bronze rows, partitioned by arrival date because client clocks are unreliable."""
    decoded = _decode(
        messages, parse_json("raw_json", EVENT_MESSAGE_SCHEMA, fractions_as_text=True)
    )
    return decoded.withColumn("date_partition", F.to_date("arrived_at"))


def decode_orders(messages: DataFrame) -> DataFrame:
    """Decode orders into bronze rows, partitioned by creation date to colocate all versions of an order."""
    decoded = _decode(messages, parse_json("raw_json", ORDER_MESSAGE_SCHEMA))
    return decoded.withColumn("date_partition", F.to_date(read_time("created_at")))


def decode_users(messages: DataFrame) -> DataFrame:
    """Decode sign-ups and profile changes into bronze rows, partitioned by arrival date."""
    decoded = _decode(messages, parse_json("raw_json", USER_MESSAGE_SCHEMA))
    return decoded.withColumn("date_partition", F.to_date("arrived_at"))


def land_events(messages: DataFrame, bronze: Table, run: StreamRun) -> None:
    """Append a stream of web event messages to bronze with exactly-once semantics."""
    run.consume(decode_events(messages), partial(_append_to_bronze, bronze))


def land_orders(messages: DataFrame, bronze: Table, run: StreamRun) -> None:
    """Append a stream of order messages to bronze with exactly-once semantics."""
    run.consume(decode_orders(messages), partial(_append_to_bronze, bronze))


def land_users(
    messages: DataFrame, bronze: Table, silver: Table, run: StreamRun
) -> None:
    """Append a stream of user messages to bronze, and upsert each user's latest valid message into silver.

    Silver stores that message's arrival order in ``last_message``, so a lagging topic partition can't
    overwrite a newer change, and replays are idempotent. Only the buckets affected by the batch are rewritten.
    """
    target_position = F.col("target.last_message")
    source_position = F.col("source.last_message")

    @computed_once
    def write_batch(rows: DataFrame, batch: Batch) -> None:
        _append_to_bronze(bronze, rows, batch)
        latest = keep_last(filter_valid_users(rows), ["user_id"], ARRIVAL_ORDER)
        changes = latest.select(
            *user_columns(), F.struct(*ARRIVAL_ORDER).alias("last_message")
        )
        upsert(
            silver,
            changes,
            ["user_id"],
            update_if=target_position.isNull() | (target_position < source_position),
        )

    run.consume(decode_users(messages), write_batch)


def _append_to_bronze(bronze: Table, rows: DataFrame, batch: Batch) -> None:
    append_once(
        bronze, rows.withColumn("ingested_at", F.current_timestamp()), MESSAGE_ID, batch
    )


def _decode(messages: DataFrame, payload: Column) -> DataFrame:
    decoded = messages.withColumn(
        "raw_json", F.col("msg_value").cast("string")
    ).withColumn("payload", evaluate_once(payload))
    return decoded.select(
        *MESSAGE_ID,
        "arrived_at",
        F.make_valid_utf8("raw_json").alias("raw_json"),
        "payload.*"
    )
