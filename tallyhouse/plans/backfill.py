"""Backfill a date range to pick up late-arriving data."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.models.cleaning import EVENT_RULES, ORDER_RULES
from tallyhouse.models.gold import conversion_funnel, daily_revenue
from tallyhouse.models.sessions import build_sessions
from tallyhouse.operators.matching import matching
from tallyhouse.plans.gold import with_processing_time, write_customer_metrics
from tallyhouse.plans.lake import Lake
from tallyhouse.plans.silver import merge_users
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

log = logging.getLogger(__name__)


def backfill(lake: Lake, start: date, end: date) -> dict[str, int]:
    """Recompute silver and gold from ``start`` to ``end`` inclusive, and return the number of rows written per table.

    The whole range is processed in a single pass. Partitions outside it are untouched, and dates left without
    rows are removed. Customer metrics are fully rebuilt because they span all dates. A task failure is logged
    and raised before the next stage starts; rerunning the same range completes the backfill.

    The date filter is applied after cleaning and sessionization, because a later duplicate may move an event
    out of the range, and a session crossing the range boundary needs all of its events. The remaining history
    is scanned for those duplicates and sessions, but not shuffled.
    """
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    days = [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
    in_range = F.col("date_partition").between(start, end)
    events = materialize(get_overlapping_session_events(lake.landed_events(), in_range))
    orders = ORDER_RULES.kept_of(
        lake.landed_orders(), ORDER_RULES.valid(lake.landed_orders()).filter(in_range)
    )

    def overwrite_date_range(table: Table, date_col: str, df: DataFrame) -> int:
        df = with_processing_time(df)
        out_of_range = table.read(if_absent=df.schema).filter(
            F.col(date_col).isNull() | ~F.col(date_col).between(start, end)
        )
        return table.overwrite(union_by_name([out_of_range, df]))

    silver_tasks = {
        "clickstream": lambda: lake.events.replace_partitions(
            events.filter(in_range), days
        ),
        "orders": lambda: lake.orders.replace_partitions(orders.filter(in_range), days),
        "sessions": lambda: lake.sessions.replace_partitions(
            build_sessions(events).filter(in_range), days
        ),
        "users": lambda: merge_users(lake),
    }
    gold_tasks = {
        "daily_revenue": lambda: overwrite_date_range(
            lake.daily_revenue, "order_date", daily_revenue(lake.orders.read(days))
        ),
        "conversion_funnel": lambda: overwrite_date_range(
            lake.conversion_funnel,
            "date_partition",
            conversion_funnel(lake.sessions.read(days)),
        ),
        "customer_metrics": lambda: write_customer_metrics(lake),
    }
    log.info("backfilling %s to %s", start, end)
    rows_written = run_concurrently(lake.spark, silver_tasks)
    return rows_written | run_concurrently(lake.spark, gold_tasks)


def get_overlapping_session_events(
    bronze_events: DataFrame, in_range: Column
) -> DataFrame:
    """Return cleaned events that fully cover every session with an event in the date range."""
    session_events = matching(
        bronze_events,
        EVENT_RULES.valid(bronze_events).filter(in_range),
        ["session_id", "user_id"],
    )
    return EVENT_RULES.kept_of(bronze_events, session_events)
