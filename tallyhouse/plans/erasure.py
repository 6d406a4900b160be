"""Erase user data from the lake's bronze, silver and gold tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.operators.matching import (
    matching,
    null_safe_anti_join,
    split_candidate_matches,
)
from tallyhouse.plans import gold, silver, validation
from tallyhouse.plans.lake import Lake
from tallyhouse.session import run_concurrently, temporarily
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

# Let a task that rewrites a few partitions keep one writer open per partition, avoiding a sort and spill.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def erase_users(lake: Lake, users: DataFrame) -> None:
    """Delete the users with the given ``user_id`` values and refresh the derived tables.

    This deletes their rows, the anonymous events in their sessions, and all duplicates of those events and orders.
    Only affected partitions are rewritten, and their old files are removed. The IDs to erase are persisted first,
    because deletion destroys the links used to find them; a rerun after an interruption includes the saved IDs.
    Live tables, marts and serving tables are not touched and must be rebuilt.
    """
    if lake.archive:
        raise ValueError(
            "an archive is read where it lies, so nobody can be erased from it"
        )
    pending = lake.table("progress/erasure")
    erasure_keys = _find_erasure_keys(
        lake, materialize(users.select(F.col("user_id").cast("bigint")).dropna())
    )
    pending.overwrite(
        union_by_name(
            [erasure_keys, pending.read(if_absent=erasure_keys.schema)]
        ).distinct()
    )

    def match_on(*keys: str) -> list[tuple[DataFrame, list[str]]]:
        return [(pending.read().dropna(subset=key), [key]) for key in keys]

    # Pending session rows have a null user_id, so they match the session's anonymous events.
    event_criteria = [
        *match_on("user_id", "event_id"),
        (pending.read().dropna(subset="session_id"), ["session_id", "user_id"]),
    ]
    criteria_by_table = {
        lake.bronze_events: event_criteria,
        lake.bronze_orders: match_on("user_id", "order_id"),
        lake.events: match_on("event_id"),
        lake.orders: match_on("order_id"),
        lake.copy_of("users"): match_on("user_id"),
        lake.copy_of("orders"): match_on("user_id"),
        lake.bronze_user_changes: match_on("user_id"),
        lake.users: match_on("user_id"),
    }
    delete_tasks = {
        table.path: partial(_delete_matching_rows, table, criteria)
        for table, criteria in criteria_by_table.items()
        if table.exists()
    }
    with temporarily(lake.spark, UNSORTED_WRITE_CONF):
        run_concurrently(lake.spark, delete_tasks)

    sessions_job = (
        silver.catch_up_sessions
        if lake.session_days.exists()
        else silver.write_sessions
    )
    _rebuild_existing_tables(
        lake,
        {
            lake.sessions: sessions_job,
            lake.table("quarantine/clickstream"): validation.quarantine,
        },
    )
    _rebuild_existing_tables(
        lake, {getattr(lake, name): job for name, job in gold.TASKS.items()}
    )
    pending.overwrite(pending.read().limit(0))


def count_rows_and_users(tables: Mapping[str, Table]) -> DataFrame:
    """Return a snapshot of ``(table_name, rows, users)`` counts for auditing an erasure."""
    aggregates = F.count("*").alias("rows"), F.count_distinct("user_id").alias("users")
    counts = [
        table.read().agg(F.lit(name).alias("table_name"), *aggregates)
        for name, table in tables.items()
    ]
    return materialize(union_by_name(counts))


def _find_erasure_keys(lake: Lake, users: DataFrame) -> DataFrame:
    """Return the user, session, event and order IDs to erase. Each row sets one ID and leaves the other three null."""
    events = lake.bronze_events.read()
    user_events = materialize(
        matching(events, users, ["user_id"]).select("session_id", "event_id")
    )
    sessions = user_events.select("session_id").dropna()
    anonymous_events = matching(
        events.filter(F.col("user_id").isNull()), sessions, ["session_id"]
    )
    orders = matching(lake.bronze_orders.read(), users, ["user_id"])
    return union_by_name(
        [
            users,
            sessions,
            user_events.select("event_id"),
            anonymous_events.select("event_id"),
            orders.select("order_id"),
        ]
    )


def _delete_matching_rows(
    table: Table, traces: list[tuple[DataFrame, list[str]]]
) -> None:
    """Delete rows matching any ``(ids, join keys)`` pair in ``traces`` by rewriting the affected partitions.

    The rows already have the table's layout, so only candidate matches are shuffled.
    """
    affected_partitions = table.partitions_of(
        union_by_name(matching(table.read(), ids, keys) for ids, keys in traces)
    )
    candidates, unmatched = split_candidate_matches(
        table.read(affected_partitions), traces
    )
    for ids, keys in traces:
        candidates = null_safe_anti_join(candidates, ids, keys)
    retained = candidates.hint("rebalance", *table.layout().partition_by)
    table.replace_partitions(
        union_by_name([unmatched, retained]), affected_partitions, arranged=True
    )


def _rebuild_existing_tables(
    lake: Lake, jobs: Mapping[Table, Callable[[Lake], object]]
) -> None:
    run_concurrently(
        lake.spark,
        {
            table.path: partial(job, lake)
            for table, job in jobs.items()
            if table.exists()
        },
    )
