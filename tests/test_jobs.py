"""End-to-end job tests: reruns, partial failures, backfills and the CLI."""

import json
from datetime import date

import pytest

from tallyhouse import cli
from tallyhouse.frames import create_literal_df
from tallyhouse.models.cleaning import clean_events, clean_orders
from tallyhouse.models.sessions import build_sessions
from tallyhouse.operators.layout import compact
from tallyhouse.plans import gold, silver
from tallyhouse.plans.backfill import backfill
from tallyhouse.plans.bronze import extract_tables
from tallyhouse.plans.lake import Lake
from tallyhouse.plans.warehouse import MartSources, Warehouse
from tallyhouse.quality.suites import QualityError
from tallyhouse.schemas import COUNTRY_LOOKUP_SCHEMA
from tests.compare import assert_rows, collect_rows
from tests.rows import (
    at,
    with_ingestion_columns,
    overwrite_bronze,
    landed_events,
    landed_orders,
    stored_orders,
    stored_products,
    stored_users,
)


@pytest.fixture
def lake(spark, tmp_path):
    tmp_lake = Lake(spark, str(tmp_path / "lake"))
    tmp_lake.copy_of("users").overwrite(stored_users(spark, {}))
    return tmp_lake


def rebuild_silver_and_gold(lake: Lake):
    return silver.run_silver(lake) | gold.run_gold(lake)


def broken(lake: Lake):
    raise OSError("disk full")


def test_runs_only_the_requested_task(lake):
    overwrite_bronze(lake, orders=[{}, {"order_id": "o0"}])
    assert silver.run_silver(lake, "orders") == {"orders": 1}
    assert gold.run_gold(lake, "daily_revenue") == {"daily_revenue": 1}
    assert not lake.events.exists() and not lake.customer_metrics.exists()
    assert lake.daily_revenue.read().first().processed_at
    for run_layer in (silver.run_silver, gold.run_gold):
        with pytest.raises(ValueError, match="unknown task"):
            run_layer(lake, "everything")


def test_user_upsert_retains_users_missing_from_later_extract(spark, lake):
    lake.copy_of("users").overwrite(
        stored_users(spark, {"segment": "new"}, {"segment": "new"})
    )
    silver.merge_users(lake)
    lake.copy_of("users").overwrite(
        stored_users(spark, {"user_id": 2}, {"user_id": 3, "segment": " Loyal"})
    )
    assert silver.merge_users(lake) == 2
    assert_rows(
        lake.users.read().select("user_id", "segment"),
        [(1, "new"), (2, None), (3, "loyal")],
    )


def test_incremental_silver_matches_full_rebuild_and_rewrites_only_affected_partitions(
    spark, lake
):
    def load_increment(*orders) -> int:
        lake.bronze_orders.append(with_ingestion_columns(landed_orders(spark, *orders)))
        rows_written = silver.run_silver(lake, "orders", incremental=True)["orders"]
        assert_rows(
            lake.orders.read(), collect_rows(clean_orders(lake.landed_orders()))
        )
        return rows_written

    initial = [
        {"order_id": name, "created_at": at(days=day)}
        for day, name in enumerate(["quiet", "moves", "stays"])
    ]
    assert load_increment(*initial) == 3
    unaffected_files = lake.orders.read([at().date()]).inputFiles()

    newer_update = {"order_id": "moves", "created_at": None, "updated_at": at(days=9)}
    stale_update = {
        "order_id": "stays",
        "created_at": at(days=7),
        "updated_at": at(days=-9),
    }
    assert load_increment(newer_update, stale_update) == 2
    assert lake.orders.read([at().date()]).inputFiles() == unaffected_files
    assert silver.run_silver(lake, "orders", incremental=True) == {"orders": 0}
    assert load_increment({"order_id": None}) == 0

    assert compact(lake.bronze_orders) == 6
    assert load_increment({"order_id": "after compaction"}) == 2


def test_incremental_sessions_match_full_rebuild_and_rewrite_only_affected_partitions(
    spark, lake
):
    def load_increment(*events) -> set[int]:
        """Load events incrementally and return the days of the month whose session files changed."""
        files_before = (
            set(lake.sessions.read().inputFiles()) if lake.sessions.exists() else set()
        )
        lake.bronze_events.append(with_ingestion_columns(landed_events(spark, *events)))
        for task in ("clickstream", "sessions"):
            silver.run_silver(lake, task, incremental=True)
        assert_rows(
            lake.sessions.read(),
            collect_rows(build_sessions(clean_events(lake.landed_events()))),
        )
        return {
            int(file.split("/")[-2][-2:])
            for file in files_before ^ set(lake.sessions.read().inputFiles())
        }

    def make_event(
        event_id: str, session_id: str | None, day: int, **overrides
    ) -> dict:
        return {
            "event_id": event_id,
            "session_id": session_id,
            "timestamp": at(days=day - 10),
            **overrides,
        }

    initial = [
        make_event("a", "endless", 10, page_type="home"),
        make_event("b", "quiet", 11),
        make_event("c", "left", 12),
    ]
    assert load_increment(
        *initial, make_event("d", None, 13), make_event("e", "endless", 13)
    ) == {10, 11, 12, 13}
    assert load_increment(
        make_event("f", "endless", 11, page_type="cart"), make_event("g", "endless", 20)
    ) == {10}
    assert load_increment(make_event("c", None, 14, arrived_at=at(days=9))) == {12, 13}
    assert silver.run_silver(lake, "sessions", incremental=True) == {"sessions": 0}


def test_backfill_rewrites_only_the_requested_date_range(lake):
    orders = [
        {"order_id": "withdrawn"},
        {"order_id": "stale", "created_at": at(days=-1)},
        {"created_at": None},
    ]
    events = [{"session_id": "starts earlier"}]
    overwrite_bronze(lake, events, orders)
    rebuild_silver_and_gold(lake)
    out_of_range_files = sorted(lake.orders.read([date(2025, 6, 9), None]).inputFiles())

    orders += [
        {**order, "status": "cancelled", "updated_at": at(days=5)}
        for order in orders[:2]
    ]
    orders += [{"created_at": at(days=1), "total_amt": 7.0}, {"created_at": at(days=2)}]
    events += [{"session_id": "starts earlier", "timestamp": at(days=-1)}]
    events += [{"session_id": "ends later", "timestamp": at(days=1)}]
    events += [
        {"session_id": "ends later", "timestamp": at(days=2), "event_type": "purchase"}
    ]
    overwrite_bronze(lake, events, orders)
    for _ in range(2):
        backfill(lake, date(2025, 6, 10), date(2025, 6, 11))
        assert_rows(
            gold.build_daily_overview(lake).select(
                "day", "gross_revenue", "total_sessions", "converted_sessions"
            ),
            [
                (None, 10.0, None, None),
                (date(2025, 6, 9), 10.0, None, None),
                (date(2025, 6, 11), 7.0, 1, 1),
            ],
        )
    assert (
        sorted(lake.orders.read([date(2025, 6, 9), None]).inputFiles())
        == out_of_range_files
    )
    assert lake.customer_metrics.read().first().lifetime_value == 27.0
    with pytest.raises(ValueError, match="after its end"):
        backfill(lake, date(2025, 6, 11), date(2025, 6, 10))


def test_backfill_logs_failed_task_and_skips_gold(lake, monkeypatch, caplog):
    overwrite_bronze(lake, [{}], [{}])
    monkeypatch.setattr("tallyhouse.plans.backfill.merge_users", broken)
    with pytest.raises(OSError):
        backfill(lake, date(2025, 6, 10), date(2025, 6, 10))
    assert (
        "task users failed: disk full" in caplog.text
        and not lake.daily_revenue.exists()
    )


def test_warehouse_rerun_refreshes_recent_dates_and_extends_product_history(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))

    def build_warehouse(day: int, events: list, orders: list, product: dict):
        sources = MartSources(
            landed_events(spark, *events),
            stored_orders(spark, *orders),
            stored_users(spark, {}),
            stored_products(spark, product),
        )
        summary = warehouse.build(
            sources, create_literal_df(spark, [], COUNTRY_LOOKUP_SCHEMA), at(days=day)
        )
        return {
            row.model: (row.row_count, row.failed_tests) for row in summary.collect()
        }

    events = [{"session_id": "long", "timestamp": at(days=-4)}, {}]
    orders = [{"created_at": at(days=-days_ago)} for days_ago in (0, 3, 4)]
    assert build_warehouse(1, events, orders, {"updated_at": at()})[
        "product_history"
    ] == (1, 0)
    rerun_orders = [*orders, *orders, {"user_id": 99}]
    summary = build_warehouse(
        2, [*events, {"session_id": "long"}], rerun_orders, {"updated_at": at(days=1)}
    )

    assert (summary["product_history"], summary["stage_orders"], len(summary)) == (
        (2, 0),
        (7, 1),
        11,
    )
    outside_lookback, *refreshed = (
        warehouse.table("revenue_mart").read().orderBy("order_date").collect()
    )
    assert [row.order_count for row in (outside_lookback, *refreshed)] == [1, 2, 3]
    assert all(row.updated_at > outside_lookback.updated_at for row in refreshed)
    funnel = warehouse.table("funnel_mart").read()
    assert_rows(
        funnel.select("total_sessions", "avg_events_per_session"), [(1, 1), (1, 1)]
    )


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    """Provide a function that runs a CLI command against a temporary lake and returns its stdout."""

    def run_command(command: str) -> str:
        cli.main(
            [
                *command.format(data=awkward_dir, tmp=tmp_path).split(),
                "--lake",
                str(tmp_path / "lake"),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_cli_runs_daily_pipeline_from_ingestion_to_reports(run, tmp_path):
    (tmp_path / "feed.csv").write_text("id\n1\n2")
    for topic in ("clickstream", "orders"):
        run(f"ingest-topic {topic} --topics {{data}}")
    assert json.loads(run("ingest-files {tmp}/feed.csv feeds")) == 2
    assert json.loads(run("extract users products:category --database {data}")) == {
        "users": 36,
        "products": 60,
    }
    assert json.loads(run("silver")).keys() == silver.TASKS.keys()
    assert json.loads(run("gold")).keys() == gold.TASKS.keys()
    assert json.loads(run("validate silver --report-only")).keys() == {
        "silver_clickstream",
        "silver_orders",
    }
    assert (
        json.loads(run("export --serving {tmp}/serving --now 2025-07-01"))[
            "gold_daily_revenue"
        ]
        > 0
    )
    assert json.loads(run("cluster bronze/db_users user_id created_at")) == 36
    assert json.loads(run("compact bronze/orders")) == 0
    for report in cli.REPORTS:
        assert len(run(f"report {report} --now 2025-06-25 --size 9").splitlines()) > 5
    with pytest.raises(QualityError):
        run("validate bronze")


def test_cli_runs_end_to_end_jobs_on_archive(spark, run, tmp_path):
    path_args = (
        "--archive {data} --topics {data} --database {data} --serving {tmp}/serving"
    )
    nightly_summary = json.loads(
        run(f"night {path_args} --tables users orders:status --now 2025-07-01")
    )
    assert list(nightly_summary) == [
        "extract",
        "silver",
        "gold",
        "validation",
        "serving",
    ]
    assert list(nightly_summary["extract"]) == ["users", "orders"]
    assert (
        json.loads(run("backfill 2025-06-10 2025-06-20 --archive {data}"))["orders"] > 0
    )
    assert json.loads(run("quarantine --archive {data}"))["clickstream"] > 0
    assert "date_dimension" in run(
        "warehouse --database {data} --countries {data}/country_codes.parquet"
    )
    run("live traffic --topics {data}")
    assert Lake(spark, str(tmp_path / "lake")).table("live/traffic").read().count() > 0
