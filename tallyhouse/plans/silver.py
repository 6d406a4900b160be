"""Silver stage: clean events, orders and users, and build sessions from the cleaned events."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import partition_values, union_by_name
from tallyhouse.models import cleaning
from tallyhouse.models.sessions import (
    SESSION_KEY,
    build_sessions,
    session_days,
    merge_session_days,
)
from tallyhouse.operators.matching import matching
from tallyhouse.operators.merge import merge_latest, replace_rows, upsert
from tallyhouse.plans.lake import Lake
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

# Topic position of the message that last updated a user; null for users loaded only from extracts.
LAST_MESSAGE_TYPE = (
    "struct<arrived_at: timestamp, msg_offset: bigint, msg_partition: bigint>"
)


def write_events(lake: Lake) -> int:
    """Overwrite the silver events table."""
    return lake.events.overwrite(
        cleaning.clean_events(lake.landed_events(), few_copies=True)
    )


def write_orders(lake: Lake) -> int:
    """Overwrite the silver orders table."""
    return lake.orders.overwrite(cleaning.clean_orders(lake.landed_orders()))


def merge_users(lake: Lake) -> int:
    """Upsert the extracted users into silver. Existing users missing from the extract are retained."""
    users = cleaning.clean_users(lake.extracted("users")).withColumn(
        "last_message", F.lit(None).cast(LAST_MESSAGE_TYPE)
    )
    return upsert(lake.users, users, ["user_id"], update=cleaning.user_columns())


def write_sessions(lake: Lake) -> int:
    """Rebuild the silver sessions table from the stored silver events."""
    return lake.sessions.overwrite(build_sessions(lake.events.read()))


def catch_up_events(lake: Lake) -> int:
    """Incrementally load events ingested since the last run into silver. The result matches a full refresh."""
    progress = lake.table("progress/clickstream")
    return _load_incremental(
        lake.events,
        lake.bronze_events,
        progress,
        cleaning.EVENT_RULES,
        lake.landed_events,
        few_copies=True,
    )


def catch_up_orders(lake: Lake) -> int:
    """Incrementally load orders ingested since the last run into silver. The result matches a full refresh."""
    progress = lake.table("progress/orders")
    return _load_incremental(
        lake.orders,
        lake.bronze_orders,
        progress,
        cleaning.ORDER_RULES,
        lake.landed_orders,
    )


def catch_up_sessions(lake: Lake) -> int:
    """Incrementally update silver sessions, reading only changed event partitions. The result matches a full refresh.

    Sessions have no maximum length, so partial aggregates are stored per event date and merged to rebuild the
    affected sessions. The list of processed event files is saved last, so an interrupted run is safe to retry.
    """
    progress = lake.table("progress/sessions")
    event_files = materialize(
        lake.events.read().select("date_partition", "_metadata.file_name").distinct()
    )
    if progress.exists():
        rows_written = _update_sessions(
            lake,
            partition_values(
                _symmetric_difference(event_files, progress.read()), "date_partition"
            ),
        )
    else:
        lake.session_days.overwrite(session_days(lake.events.read()))
        rows_written = lake.sessions.overwrite(
            merge_session_days(lake.session_days.read())
        )
    progress.overwrite(event_files)
    return rows_written


TASKS = {
    "clickstream": write_events,
    "orders": write_orders,
    "users": merge_users,
    "sessions": write_sessions,
}
INCREMENTAL_TASKS = TASKS | {
    "clickstream": catch_up_events,
    "orders": catch_up_orders,
    "sessions": catch_up_sessions,
}


def run_silver(
    lake: Lake, task: str = "all", incremental: bool = False
) -> dict[str, int]:
    """Run the named task, or all tasks, and return the number of rows written by each.

    ``incremental`` rewrites only the event, order and session partitions affected by new messages. It assumes
    that bronze is append-only and the archive is immutable.
    """
    tasks = INCREMENTAL_TASKS if incremental else TASKS
    if task in tasks:
        return {task: tasks[task](lake)}
    if task != "all":
        raise ValueError(
            f"unknown task {task!r}; choose from {', '.join(tasks)} or all"
        )
    rows_written = run_concurrently(
        lake.spark,
        {name: partial(job, lake) for name, job in tasks.items() if name != "sessions"},
    )
    return {**rows_written, "sessions": tasks["sessions"](lake)}


def summarize_silver(lake: Lake) -> DataFrame:
    """Return row and distinct user counts per silver table and date, for auditing a run."""
    partitioned_tables = {
        "clickstream": lake.events,
        "orders": lake.orders,
        "sessions": lake.sessions,
    }
    dfs = [
        table.read().select(
            F.lit(name).alias("table_name"), "date_partition", "user_id"
        )
        for name, table in partitioned_tables.items()
    ]
    users = lake.users.read().select(F.lit("users").alias("table_name"), "user_id")
    return (
        union_by_name([*dfs, users])
        .groupBy("table_name", "date_partition")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def _load_incremental(
    silver: Table,
    bronze: Table,
    progress: Table,
    rules: cleaning.CleaningRules,
    read_all_bronze: Callable[[], DataFrame],
    few_copies: bool = False,
) -> int:
    """Clean bronze rows and merge them into silver, starting at the earliest batch not recorded in ``progress``.

    The merge is idempotent, so reprocessing a message is safe.
    """
    bronze_df = bronze.read(if_absent=StructType.fromDDL("ingested_at timestamp"))
    batch_counts = materialize(bronze_df.groupBy("ingested_at").count())
    if not progress.exists():
        rows_written = silver.overwrite(rules.kept(read_all_bronze(), few_copies))
    elif (
        since := batch_counts.exceptAll(progress.read())
        .agg(F.min("ingested_at").cast("string"))
        .first()[0]
    ):
        updates = rules.kept(
            bronze_df.filter(F.col("ingested_at") >= since), few_copies
        )
        rows_written = merge_latest(silver, updates, [rules.key], rules.order)
    else:
        return 0
    progress.overwrite(batch_counts)
    return rows_written


def _update_sessions(lake: Lake, changed_days: set[str | None]) -> int:
    if not changed_days:
        return 0
    new_partials = materialize(session_days(lake.events.read(changed_days)))
    affected_sessions = union_by_name(
        [
            new_partials,
            lake.session_days.read(changed_days),
            lake.sessions.read(changed_days),
        ]
    )
    unchanged_partials = lake.session_days.read(
        {day for (day,) in lake.session_days.partitions()} - changed_days
    )
    new_sessions = materialize(
        merge_session_days(
            union_by_name(
                [
                    new_partials,
                    matching(unchanged_partials, affected_sessions, SESSION_KEY),
                ]
            )
        )
    )
    old_sessions = materialize(
        matching(lake.sessions.read(), affected_sessions, SESSION_KEY)
    )
    rows_written = replace_rows(
        lake.sessions,
        old_sessions.exceptAll(new_sessions),
        new_sessions.exceptAll(old_sessions),
    )
    lake.session_days.replace_partitions(new_partials, changed_days)
    return rows_written


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    return union_by_name([left.exceptAll(right), right.exceptAll(left)])
