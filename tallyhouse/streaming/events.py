"""Streaming tables built from bronze web events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.functions.text import label
from tallyhouse.models.cleaning import EVENT_RULES
from tallyhouse.models.sessions import SESSION_TIMEOUT
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.merge import merge, replace_rows
from tallyhouse.operators.timeline import build_activity_spans, merge_spans
from tallyhouse.schemas import ARRIVAL_ORDER
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import (
    Batch,
    StreamRun,
    append_once,
    computed_once,
    first_seen,
)

# Streaming aggregates exclude events whose event time and arrival time differ by more than this.
CLOCK_SKEW_TOLERANCE = timedelta(days=3)


def append_deduplicated_events(
    bronze_events: DataFrame, table: Table, run: StreamRun
) -> None:
    """Append each event's first valid delivery to a table, dropping later duplicates.

    Duplicates can arrive arbitrarily late, so there is no watermark and every ID stays in state. To limit its
    size, the state stores only IDs: it flags the new ones, and each micro-batch selects their earliest rows.
    """
    valid_events = EVENT_RULES.valid(bronze_events)
    new_ids = first_seen(valid_events.select("event_id")).withColumn(
        "is_new_id", F.lit(True)
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A new ID's marker row has a null arrival time, so it sorts just before that ID's earliest delivery.
        sort_order = [F.asc_nulls_first(name) for name in ARRIVAL_ORDER]
        ranked = top_n_per_key(batch_df, ["event_id"], sort_order, 2, rank="place")
        follows_marker = F.lag("is_new_id").over(
            Window.partitionBy("event_id").orderBy(*sort_order)
        )
        deduplicated = (
            ranked.withColumn("is_new_id", follows_marker)
            .filter("is_new_id")
            .select(*valid_events.columns)
        )
        append_once(table, deduplicated, ["event_id"], batch)

    run.consume(
        union_by_name([valid_events, new_ids]), write_batch, output_mode="update"
    )


def count_traffic(
    bronze_events: DataFrame,
    table: Table,
    run: StreamRun,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> None:
    """Maintain a table of event counts by type and sliding window, including open windows.

    Each row stores the last ``batch`` merged into it, so a replay is not double-counted.
    """
    update_exprs = {
        "event_count": F.expr("target.event_count + source.event_count"),
        "batch": F.col("source.batch"),
    }
    is_new_batch = F.col("target.batch") != F.col("source.batch")

    @computed_once
    def merge_counts(counts: DataFrame, batch: Batch) -> None:
        counts = counts.withColumn("batch", F.lit(batch.number).cast("bigint"))
        existing = table.read(if_absent=counts.schema)
        table.overwrite(
            merge(
                existing,
                counts,
                ["window_start", "event_type"],
                update_exprs,
                update_if=is_new_batch,
            )
        )

    def write_batch(new_events: DataFrame, batch: Batch) -> None:
        counts = new_events.groupBy(
            F.window("event_ts", length, slide), "event_type"
        ).count()
        window_bounds = ["window.start AS window_start", "window.end AS window_end"]
        merge_counts(
            counts.selectExpr(*window_bounds, "event_type", "count AS event_count"),
            batch,
        )

    run.consume(
        _filter_on_time_events(bronze_events, label("event_type").alias("event_type")),
        write_batch,
        output_mode="update",
    )


def track_sessions(
    bronze_events: DataFrame,
    table: Table,
    run: StreamRun,
    timeout: timedelta = SESSION_TIMEOUT,
) -> None:
    """Maintain a table of sessions per browser, including open ones. It must be partitioned by ``end_date``.

    Spark's ``session_window`` would emit a session only after the watermark closes it, days later. Instead, each
    micro-batch is aggregated into spans and merged with the same browsers' stored sessions within the timeout,
    and only the affected partitions are overwritten. Each session stores the ``batch`` that last updated it;
    on a replay, its count already includes every span that merges with it.
    """
    events = _filter_on_time_events(
        bronze_events.filter(F.col("anonymous_id").isNotNull()), F.col("anonymous_id")
    )
    span_renames = {"session_start": "span_start", "session_end": "span_end"}

    def merge_into_sessions(spans: DataFrame, batch: Batch) -> DataFrame:
        return merge_spans(
            spans, "anonymous_id", timeout, ["event_count", "settled_count"]
        ).select(
            "anonymous_id",
            *[
                F.col(span_col).alias(session_col)
                for session_col, span_col in span_renames.items()
            ],
            F.coalesce("settled_count", "event_count").alias("event_count"),
            F.lit(batch.number).cast("bigint").alias("batch"),
            F.to_date("span_end").alias("end_date"),
        )

    @computed_once
    def write_batch(new_events: DataFrame, batch: Batch) -> None:
        count_exprs = {
            "event_count": F.count("*"),
            "settled_count": F.lit(None).cast("bigint"),
        }
        spans = build_activity_spans(
            new_events, "anonymous_id", "event_ts", timeout, count_exprs
        )
        if not table.exists():
            table.overwrite(merge_into_sessions(spans, batch))
            return
        candidates = _read_candidate_sessions(new_events, table, timeout)
        committed_count = F.when(F.col("batch") == batch.number, F.col("event_count"))
        existing_spans = candidates.withColumn(
            "settled_count", committed_count
        ).withColumnsRenamed(span_renames)
        replace_rows(
            table,
            candidates,
            merge_into_sessions(union_by_name([spans, existing_spans]), batch),
        )

    run.consume(events, write_batch, output_mode="update")


def _read_candidate_sessions(
    events: DataFrame, table: Table, timeout: timedelta
) -> DataFrame:
    """Read the stored sessions that could merge with each browser's new events, pruning older partitions."""
    earliest = F.min("event_ts") - timeout
    latest = F.max("event_ts") + timeout
    first_day = events.agg(F.to_date(earliest).cast("string")).first()[0]
    recent_sessions = table.read(
        day for day, *_ in table.partitions() if first_day and day >= first_day
    )
    bounds = events.groupBy(F.col("anonymous_id").alias("browser")).agg(
        earliest.alias("since"), latest.alias("until")
    )
    join_condition = F.expr(
        "anonymous_id = browser AND session_end >= since AND session_start <= until"
    )
    return recent_sessions.join(bounds, join_condition, "left_semi")


def _filter_on_time_events(bronze_events: DataFrame, extra_col: Column) -> DataFrame:
    """Return the distinct ``(event_id, event_ts, extra_col)`` of valid events within the clock skew tolerance.

    One clock may run ahead by the tolerance while another lags by it. A watermark of just over twice the
    tolerance therefore bounds the state without dropping rows, provided the stream is in arrival order.
    If the watermark does drop any rows, the run fails.
    """
    is_on_time = F.col("event_ts").between(
        F.col("arrived_at") - CLOCK_SKEW_TOLERANCE,
        F.col("arrived_at") + CLOCK_SKEW_TOLERANCE,
    )
    watermark_delay = 2 * CLOCK_SKEW_TOLERANCE + timedelta(hours=1)
    events = (
        EVENT_RULES.valid(bronze_events)
        .filter(is_on_time)
        .select("event_id", "event_ts", extra_col)
    )
    return first_seen(
        events.withWatermark(
            "event_ts", f"{int(watermark_delay.total_seconds())} seconds"
        )
    )
