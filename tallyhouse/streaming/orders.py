"""Streaming tables built from bronze orders. Late data is never dropped."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import partition_values, union_by_name
from tallyhouse.functions.business import is_completed
from tallyhouse.functions.text import label
from tallyhouse.functions.times import read_time, time_bucket
from tallyhouse.models.cleaning import ORDER_RULES
from tallyhouse.models.gold import daily_revenue
from tallyhouse.operators.merge import replace_rows
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import Batch, StreamRun, computed_once

# An order matches a purchase event if it was created at most ORDER_LEAD before it or ORDER_LAG after it.
ORDER_LEAD = timedelta(minutes=1)
ORDER_LAG = timedelta(minutes=5)

REVENUE_FIELDS = (
    "user_id",
    "status",
    "total_amt",
    "subtotal",
    "tax_amt",
    "shipping_cost",
    "date_partition",
)


def track_daily_revenue(
    bronze_orders: DataFrame, revenue: Table, completed: Table, run: StreamRun
) -> None:
    """Maintain a daily revenue table, retracting an order's revenue when it is cancelled or returned.

    The state holds each order's latest version and every date it has counted toward. ``completed`` holds the
    currently completed orders and must be partitioned by ``date_partition``. Each micro-batch overwrites only the
    partitions of changed orders and recomputes those dates' totals. Dates with no remaining orders are removed.
    """
    latest = F.max(F.struct(*ORDER_RULES.order, *REVENUE_FIELDS))
    # Wrap the date in a struct because collect_set would drop a null date.
    revenue_dates = F.collect_set(F.when(is_completed(), F.struct("date_partition")))
    orders = (
        ORDER_RULES.valid(bronze_orders)
        .groupBy("order_id")
        .agg(latest.alias("newest"), revenue_dates.alias("counted_on"))
    )

    @computed_once
    def write_batch(changed_orders: DataFrame, batch: Batch) -> None:
        order_dates = changed_orders.select("order_id", F.inline("counted_on"))
        affected_partitions = completed.partitions_of(order_dates)
        updates = changed_orders.select(
            "order_id", *[f"newest.{name}" for name in REVENUE_FIELDS]
        )
        unchanged = completed.read(affected_partitions, if_absent=updates.schema).join(
            updates, "order_id", "left_anti"
        )
        completed.replace_partitions(
            union_by_name([unchanged, updates.filter(is_completed())]),
            affected_partitions,
        )

        days = {day for day, *_ in affected_partitions}
        totals = daily_revenue(completed.read(days))
        is_replaced = F.coalesce(
            F.col("order_date").cast("string").isin(days - {None}), F.lit(None in days)
        )
        revenue.overwrite(
            union_by_name(
                [revenue.read(if_absent=totals.schema).filter(~is_replaced), totals]
            )
        )

    run.consume(orders, write_batch, output_mode="update")


def match_purchases(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join ``(event_id, user_id, event_ts)`` to ``(order_id, user_id, created_at)`` by user and time range.

    An unmatched purchase produces one row. The join keys are user and time bucket, so a high-volume account's
    purchases are compared only with orders created within minutes of them.
    """
    bucket_width = ORDER_LEAD + ORDER_LAG
    earliest = F.col("created_at") - ORDER_LAG
    latest = F.col("created_at") + ORDER_LEAD
    bucketed_orders = orders.withColumnRenamed("user_id", "buyer_id").withColumn(
        "slice",
        F.explode(
            F.sequence(
                time_bucket(earliest, bucket_width), time_bucket(latest, bucket_width)
            )
        ),
    )
    join_conditions = [
        F.col("user_id") == F.col("buyer_id"),
        time_bucket("event_ts", bucket_width) == F.col("slice"),
        F.col("event_ts").between(earliest, latest),
    ]
    return purchases.join(bucketed_orders, join_conditions, "left").select(
        *purchases.columns, "order_id", "created_at"
    )


def track_purchase_matches(
    bronze_events: DataFrame,
    bronze_orders: DataFrame,
    matches: Table,
    input_log: Table,
    run: StreamRun,
) -> None:
    """Maintain a table of purchase events joined to their orders, emitting unmatched purchases immediately.

    A stream-stream outer join would require a watermark, drop late rows and delay unmatched ones. Instead, both
    sides are appended to ``input_log``, and each micro-batch recomputes matches for the affected users and days.
    Both tables must be partitioned by ``day``. A replay logs duplicate inputs, which does not affect the matches.
    """
    purchase_events = bronze_events.filter(label("event_type") == "purchase")
    match_inputs = union_by_name(
        [
            _select_match_inputs(
                purchase_events, "event_id", "timestamp", is_order=False
            ),
            _select_match_inputs(
                bronze_orders, "order_id", "created_at", is_order=True
            ),
        ]
    )
    ts = F.col("at")
    purchase_times = F.when(
        F.col("is_order"), F.array(ts - ORDER_LAG, ts + ORDER_LEAD)
    ).otherwise(F.array(ts))
    purchase_days = purchase_times.cast("array<date>")
    order_days = F.sequence(
        F.array_min(purchase_days) - 1, F.array_max(purchase_days) + 1
    )

    @computed_once
    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        def read_affected_rows(table: Table, days: Column) -> DataFrame:
            user_days = batch_df.select("user_id", F.explode(days).alias("day"))
            return table.read(partition_values(user_days, "day")).join(
                user_days, user_days.columns, "left_semi"
            )

        def read_inputs(days: Column, predicate: str) -> DataFrame:
            return (
                read_affected_rows(input_log, days)
                .filter(predicate)
                .select("id", "user_id", ts)
                .distinct()
            )

        input_log.append(batch_df.distinct().withColumn("day", F.to_date(ts)))
        purchases = read_inputs(purchase_days, "NOT is_order")
        orders = read_inputs(order_days, "is_order")
        new_matches = match_purchases(
            purchases.toDF("event_id", "user_id", "event_ts"),
            orders.toDF("order_id", "user_id", "created_at"),
        ).withColumn("day", F.to_date("event_ts"))
        if matches.exists():
            replace_rows(
                matches, read_affected_rows(matches, purchase_days), new_matches
            )
        else:
            matches.overwrite(new_matches)

    run.consume(match_inputs, write_batch)


def _select_match_inputs(
    df: DataFrame, id_col: str, timestamp_col: str, is_order: bool
) -> DataFrame:
    columns = [
        F.lit(is_order).alias("is_order"),
        F.col(id_col).alias("id"),
        "user_id",
        read_time(timestamp_col).alias("at"),
    ]
    return df.select(*columns).dropna()
