"""Build sessions from cleaned events, either by client session id or by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import whole_seconds_between
from tallyhouse.operators.timeline import (
    build_activity_spans,
    merge_spans,
    with_previous,
)

# Composite key of a session in the lake. Signing in or changing device therefore starts a separate session.
SESSION_KEY = ("session_id", "user_id", "device", "browser", "os")

# Maximum inactivity gap (inclusive) within a browser's session.
SESSION_TIMEOUT = timedelta(minutes=30)


def build_sessions(
    events: DataFrame, key_cols: tuple[str, ...] = SESSION_KEY
) -> DataFrame:
    """Aggregate times, event counts and page types per session, dated by its start. Event types must match exactly."""
    return _finalize_sessions(_aggregate_events(events, key_cols), key_cols)


def session_days(events: DataFrame) -> DataFrame:
    """Compute partial aggregates per session and event date. Changing one date's events affects only its rows."""
    return _aggregate_events(events, (*SESSION_KEY, "date_partition"))


def merge_session_days(daily_aggregates: DataFrame) -> DataFrame:
    """Merge ``session_days`` rows into the output of ``build_sessions``. Requires all rows of each input session."""
    summary = daily_aggregates.groupBy(*SESSION_KEY).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[
            F.sum(name).alias(name)
            for name in ("event_count", "add_to_cart_count", "purchase_count")
        ],
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("pages_visited")))).alias(
            "pages_visited"
        ),
    )
    return _finalize_sessions(summary, SESSION_KEY)


def _aggregate_events(events: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    return events.groupBy(*key_cols).agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_cart_count"),
        F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
        F.sort_array(F.collect_set("page_type")).alias("pages_visited"),
    )


def _finalize_sessions(summary: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    return summary.select(
        *key_cols,
        "session_start",
        "session_end",
        "event_count",
        F.size("pages_visited").cast("bigint").alias("unique_pages"),
        "add_to_cart_count",
        "purchase_count",
        "pages_visited",
        F.to_date("session_start").alias("date_partition"),
        (whole_seconds_between("session_start", "session_end") / 60).alias(
            "session_duration_min"
        ),
        (F.col("purchase_count") > 0).alias("converted"),
    )


def compute_event_gaps(events: DataFrame) -> DataFrame:
    """Return events that have a session id, with the session's previous event timestamp and the gap in minutes."""
    timeline = events.select("event_id", "session_id", "event_ts")
    lagged = with_previous(
        timeline,
        "session_id",
        ["event_ts", "event_id"],
        {"prev_event_ts": F.col("event_ts")},
    )
    return lagged.withColumn(
        "time_since_prev_min", whole_seconds_between("prev_event_ts", "event_ts") / 60
    )


def sessionize_events(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Split each browser's events into numbered sessions wherever the inactivity gap exceeds ``timeout``."""
    counts = {
        "event_count": F.count("*"),
        "purchases": F.count_if(F.col("event_type") == "purchase"),
    }
    spans = build_activity_spans(events, "anonymous_id", "event_ts", timeout, counts)
    return merge_spans(spans, "anonymous_id", timeout, list(counts)).select(
        "anonymous_id",
        F.col("span_no").alias("session_no"),
        F.col("span_start").alias("session_start"),
        F.col("span_end").alias("session_end"),
        "event_count",
        (F.col("purchases") > 0).alias("converted"),
    )
