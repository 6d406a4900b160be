"""Tests that streaming results match batch results across multiple micro-batches, restarts and replays."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.frames import create_literal_df
from tallyhouse.plain_sql import render_sql
from tallyhouse.plans.bronze import ingest_topic
from tallyhouse.plans.lake import Lake
from tallyhouse.plans.live import LiveTables
from tallyhouse.plans.silver import merge_users
from tallyhouse.schemas import ARRIVAL_ORDER
from tallyhouse.sources.broker import Broker, records_to_messages
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import LateRowsError
from tests.compare import assert_rows, connect_duckdb
from tests.rows import at, append_source_file, landed_events, landed_orders

PARTS = 4


@pytest.fixture
def feed(tmp_path) -> Path:
    """Return the source dataset directory, which tests populate incrementally."""
    return tmp_path / "feed"


@pytest.fixture
def lake(spark, tmp_path, feed):
    return Lake(spark, str(tmp_path / "lake"), Dataset(spark, str(feed)))


@pytest.fixture
def run_with_mishaps(feed, awkward_dir, monkeypatch):
    """Return a runner that streams tables in parts, with restarts and one injected failure right after a write."""

    def run(run_stream, tables: list[str], part_order=range(PARTS)):
        def append_parts(*parts: int):
            for table in tables:
                rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
                rows = rows.sort_by([(column, "ascending") for column in ARRIVAL_ORDER])
                part_size = len(rows) // PARTS + 1
                for part in parts:
                    append_source_file(
                        feed, table, rows.slice(part * part_size, part_size)
                    )

        original_write = Table._write

        def write_and_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("power cut")

        append_parts(part_order[0])
        run_stream()
        append_parts(*part_order[1:])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "_write", write_and_crash)
            run_stream()
        run_stream()
        return run_stream()

    return run


def assert_table_matches_sql(table, query_name: str, data_dir: str):
    """Assert that the table matches the result of the named SQL query on their shared columns."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(render_sql(query_name))
        shared_columns = [
            column for column in expected.columns if column in table.read().columns
        ]
        assert len(shared_columns) >= len(expected.columns) - 3
        assert_rows(
            table.read().select(*shared_columns),
            expected.select(*shared_columns).fetchall(),
        )


@pytest.mark.parametrize(
    "topic, table", [("clickstream", "bronze_events"), ("orders", "bronze_orders")]
)
def test_every_message_is_ingested_exactly_once(
    lake, run_with_mishaps, awkward_dir, topic, table
):
    run_with_mishaps(
        lambda: ingest_topic(lake, lake.archive.topics, topic, batch_limit=1),
        [f"{topic}_topic"],
    )
    bronze = getattr(lake, table)
    assert_table_matches_sql(bronze, f"ingest_{topic}", awkward_dir)
    nested_column = "properties" if topic == "clickstream" else "items"
    assert {"raw_json", "ingested_at", nested_column} <= set(bronze.read().columns)


def test_user_upsert_keeps_latest_message_with_out_of_order_batches(
    spark, lake, run_with_mishaps, awkward_dir
):
    merge_users(Lake(spark, lake.root, Dataset(spark, awkward_dir)))
    topics = lake.archive.topics
    run_with_mishaps(
        lambda: ingest_topic(lake, topics, "users", batch_limit=1),
        ["users_topic"],
        [1, 3, 0, 2],
    )
    assert_table_matches_sql(lake.users, "ingest_users", awkward_dir)
    assert (
        lake.bronze_user_changes.read().count()
        == lake.archive.topics.read("users").count()
    )


@pytest.mark.parametrize(
    "live_table, name, tables, order",
    [
        (
            "clean_events",
            "stream_clean_clickstream",
            ["bronze_clickstream"],
            range(PARTS),
        ),
        ("sessions", "stream_gap_sessions", ["bronze_clickstream"], range(PARTS)),
        ("traffic", "stream_traffic_windows", ["bronze_clickstream"], range(PARTS)),
        ("daily_revenue", "stream_daily_revenue", ["bronze_orders"], [2, 0, 3, 1]),
        (
            "purchase_matches",
            "stream_purchase_order_match",
            ["bronze_clickstream", "bronze_orders"],
            [2, 0, 3, 1],
        ),
    ],
)
def test_live_tables_match_batch_results(
    lake, run_with_mishaps, awkward_dir, live_table, name, tables, order
):
    table = run_with_mishaps(
        getattr(LiveTables(lake, batch_limit=1), live_table), tables, order
    )
    assert_table_matches_sql(table, name, awkward_dir)


@pytest.mark.parametrize(
    "live_table, name",
    [
        ("clean_events", "stream_clean_clickstream"),
        ("sessions", "stream_gap_sessions"),
        ("traffic", "stream_traffic_windows"),
    ],
)
def test_interleaved_files_are_replayed_in_arrival_order(
    lake, feed, small_dir, live_table, name
):
    rows = pq.read_table(f"{small_dir}/bronze_clickstream.parquet")
    for part in range(PARTS):
        append_source_file(feed, "bronze_clickstream", rows[part::PARTS])
    assert_table_matches_sql(
        getattr(LiveTables(lake, batch_limit=1), live_table)(), name, small_dir
    )
    assert len(list(Path(lake.root).glob("checkpoints/live/*/commits/[0-9]"))) == PARTS


def test_stream_fails_when_watermark_drops_a_row(spark, lake, feed):
    def process_event(day: int):
        event = {
            "event_id": str(day),
            "timestamp": at(days=day),
            "arrived_at": at(days=day),
        }
        append_source_file(
            feed, "bronze_clickstream", landed_events(spark, event).toArrow()
        )
        LiveTables(lake, state_store="heap", state_partitions=2).traffic()

    process_event(30)
    process_event(31)
    with pytest.raises(LateRowsError, match="batch 2"):
        process_event(0)
    state_dir = Path(lake.checkpoint("live/traffic"), "state", "0")
    assert {file.parent.name for file in state_dir.glob("*/*.delta")} == {"0", "1"}


@pytest.mark.parametrize(
    "live_table, stored",
    [
        ("sessions", "sessions"),
        ("daily_revenue", "completed_orders"),
        ("purchase_matches",) * 2,
    ],
)
def test_single_key_batch_rewrites_only_its_bucket(
    spark, lake, feed, live_table, stored
):
    def run_and_list_files(user_ids: range, minute: int) -> set[str]:
        ts = at(minutes=minute)
        events = [
            {
                "user_id": n,
                "anonymous_id": str(n),
                "event_type": "purchase",
                "timestamp": ts,
            }
            for n in user_ids
        ]
        orders = [{"user_id": n, "updated_at": ts} for n in user_ids]
        append_source_file(
            feed, "bronze_clickstream", landed_events(spark, *events).toArrow()
        )
        append_source_file(
            feed, "bronze_orders", landed_orders(spark, *orders).toArrow()
        )
        getattr(LiveTables(lake), live_table)()
        return set(lake.table(f"live/{stored}").read().inputFiles())

    files_before = run_and_list_files(range(40), 0)
    assert (
        len(files_before) == lake.buckets
        and len(files_before - run_and_list_files(range(1), 1)) == 1
    )


def test_late_event_merges_two_sessions_despite_clock_skew(spark, lake, feed):
    future_event = {
        "anonymous_id": "other",
        "timestamp": at(days=6, minutes=25),
        "arrived_at": at(days=3, minutes=25),
    }
    append_source_file(
        feed,
        "bronze_clickstream",
        landed_events(spark, {}, {"timestamp": at(minutes=50)}, future_event).toArrow(),
    )
    assert LiveTables(lake).sessions().read().count() == 3

    late_event = {
        "event_id": "late",
        "timestamp": at(minutes=25),
        "arrived_at": at(days=3, minutes=25),
    }
    append_source_file(
        feed, "bronze_clickstream", landed_events(spark, late_event).toArrow()
    )
    merged_df = LiveTables(lake).sessions().read().filter("anonymous_id = 'b'")
    assert_rows(merged_df.drop("batch", "end_date"), [("b", at(), at(minutes=50), 3)])


def test_daily_revenue_retracts_returns_and_applies_order_date_corrections(
    spark, lake, feed
):
    def run_daily_revenue(*orders):
        append_source_file(
            feed, "bronze_orders", landed_orders(spark, *orders).toArrow()
        )
        return (
            LiveTables(lake)
            .daily_revenue()
            .read()
            .select("order_date", "gross_revenue")
        )

    initial_df = run_daily_revenue(
        {"order_id": "a"}, {"order_id": "b", "created_at": "not set", "total_amt": 7.0}
    )
    assert_rows(initial_df, [(date(2025, 6, 10), 10.0), (None, 7.0)])
    assert_rows(
        run_daily_revenue(
            {"order_id": "a", "status": "returned", "updated_at": at(days=1)}
        ),
        [(None, 7.0)],
    )
    assert_rows(
        run_daily_revenue({"order_id": "c", "status": "pending"}), [(None, 7.0)]
    )
    corrected_order = {
        "order_id": "b",
        "created_at": at(days=1),
        "updated_at": at(days=1),
    }
    assert_rows(
        run_daily_revenue(corrected_order, {"order_id": "a"}),
        [(date(2025, 6, 11), 10.0)],
    )


def test_late_order_resolves_unmatched_purchase_across_midnight(spark, lake, feed):
    purchase_before_midnight = {"event_type": "purchase", "timestamp": at(minutes=718)}
    append_source_file(
        feed,
        "bronze_clickstream",
        landed_events(spark, purchase_before_midnight).toArrow(),
    )
    append_source_file(
        feed,
        "bronze_orders",
        landed_orders(spark, {"created_at": at(minutes=723, microseconds=1)}).toArrow(),
    )
    assert_rows(
        LiveTables(lake).purchase_matches().read().select("order_id"), [(None,)]
    )
    append_source_file(
        feed,
        "bronze_orders",
        landed_orders(
            spark, {"order_id": "late", "created_at": at(minutes=723)}
        ).toArrow(),
    )
    assert_rows(
        LiveTables(lake).purchase_matches().read().select("order_id"), [("late",)]
    )


def test_streams_handle_extreme_timestamps(spark, lake, feed):
    timestamps = ["0001-01-01T00:00:00+05:30", "9999-12-31T23:59:59-07:00"]
    purchases = [{"event_type": "purchase", "timestamp": ts} for ts in timestamps]
    append_source_file(
        feed, "bronze_clickstream", landed_events(spark, *purchases).toArrow()
    )
    append_source_file(
        feed,
        "bronze_orders",
        landed_orders(spark, *[{"created_at": ts} for ts in timestamps]).toArrow(),
    )
    assert_rows(
        LiveTables(lake).purchase_matches().read().select("order_id"),
        [("o0",), ("o1",)],
    )
    assert_rows(
        LiveTables(lake).daily_revenue().read().select("order_count"), [(1,), (1,)]
    )


def test_live_tables_can_read_raw_topics(spark, tmp_path, tiny_dir):
    lake = Lake(spark, str(tmp_path))
    topics = Dataset(spark, tiny_dir).topics
    ingest_topic(lake, topics, "clickstream")
    clean_df = LiveTables(lake, topics).clean_events().read()
    assert (
        0
        < clean_df.count()
        == clean_df.join(lake.landed_events(), ["event_id", *ARRIVAL_ORDER]).count()
    )


def test_ingest_rejects_unknown_topic(lake):
    with pytest.raises(ValueError, match="unknown topic 'refunds'"):
        ingest_topic(lake, lake.archive.topics, "refunds")


def test_kafka_reader_options_and_message_schema(spark, tiny_dir):
    reader_options = Broker(spark, "broker.test:9092").reader_options
    assert (
        reader_options("orders").items()
        >= dict(subscribe="orders", startingOffsets="earliest").items()
    )
    topic_limits = [
        ("clickstream", None),
        ("clickstream", 0),
        ("orders", None),
        ("orders", 7),
    ]
    assert [
        reader_options(*args).get("maxOffsetsPerTrigger") for args in topic_limits
    ] == ["50000", None, None, "7"]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = create_literal_df(spark, [], schema)
    assert (
        records_to_messages(records).dtypes
        == Dataset(spark, tiny_dir).topics.read("orders").dtypes
    )
