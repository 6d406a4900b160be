"""Properties of the physical plans that the jobs need in order to scale."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import queries as analytics
from tallyhouse.frames import create_literal_df
from tallyhouse.models import lines, marts
from tallyhouse.models import queries as models
from tallyhouse.models.cleaning import EVENT_RULES
from tallyhouse.models.views import Views
from tallyhouse.plans import erasure, silver
from tallyhouse.plans.backfill import get_overlapping_session_events
from tallyhouse.plans.lake import Lake
from tallyhouse.quality import queries as quality
from tallyhouse.quality.audits import find_rejected_messages
from tallyhouse.session import configure_session
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.table import Table
from tests.compare import assert_rows, collect_rows
from tests.rows import at, with_ingestion_columns, overwrite_bronze, landed_events


def final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_shuffle_rows(df) -> int:
    """Execute the DataFrame and return the largest number of rows written by any single shuffle."""

    def max_records_written(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return max_records_written(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return max(
            [
                node_records,
                *(
                    max_records_written(children.apply(i))
                    for i in range(children.size())
                ),
            ]
        )

    df.collect()
    return max_records_written(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def settings(spark):
    changed_keys = []

    def set_conf(overrides: dict):
        changed_keys.extend(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def shuffled(monkeypatch):
    """Map each table path to the number of rows its last write shuffled to compute and repartition the output."""
    counts, original_write = {}, Table._write

    def count_and_write(table, df, layout, mode, arranged):
        counts[table.path] = max_shuffle_rows(df) + (0 if arranged else df.count())
        return original_write(table, df, layout, mode, arranged)

    monkeypatch.setattr(Table, "_write", count_and_write)
    return counts


@pytest.fixture
def lake(spark, tmp_path):
    """A lake with 300 synthetic events (50 users, three days) plus two duplicates: one on another day, one invalid."""
    seeded_lake = Lake(spark, str(tmp_path / "lake"))
    events = [
        {"user_id": n % 50, "session_id": f"s{n % 50}", "timestamp": at(days=n % 3)}
        for n in range(300)
    ]
    duplicates = [
        {"event_id": "e003", "user_id": 3, "timestamp": at(days=1)},
        {"event_id": "e001", "timestamp": None},
    ]
    overwrite_bronze(seeded_lake, events + duplicates, [{}])
    return seeded_lake


def test_write_events_shuffles_once_and_erasure_shuffles_few_rows(
    spark, lake, settings, shuffled
):
    assert silver.write_events(lake) == 300
    assert_rows(
        lake.events.read(), collect_rows(EVENT_RULES.kept(lake.landed_events()))
    )
    assert shuffled[lake.events.path] < 330

    erasure.erase_users(lake, create_literal_df(spark, [(1,)], "user_id bigint"))
    assert (lake.bronze_events.read().count(), lake.events.read().count()) == (295, 294)
    assert shuffled[lake.bronze_events.path] < 30 and shuffled[lake.events.path] < 30


def test_erasure_keeps_false_positives_from_saturated_bloom_filter(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.matching.FILTER_WORDS", 1)
    monkeypatch.setattr("tallyhouse.operators.matching.BITS_PER_KEY", 1)
    silver.write_events(lake)
    retained_df = lake.landed_events().filter("user_id >= 20")
    expected_bronze = collect_rows(retained_df)
    expected_silver = collect_rows(EVENT_RULES.kept(retained_df))
    erasure.erase_users(lake, spark.range(20).toDF("user_id"))
    assert_rows(lake.bronze_events.read(), expected_bronze)
    assert_rows(lake.events.read(), expected_silver)


def test_catch_up_shuffles_rewritten_events_once(spark, lake, settings, shuffled):
    assert silver.catch_up_events(lake) == 300
    assert shuffled[lake.events.path] < 330

    moved = {"event_id": "e000", "timestamp": at(days=1), "arrived_at": at(days=5)}
    stale = {"event_id": "e002", "arrived_at": at(days=-5)}
    lake.bronze_events.append(
        with_ingestion_columns(landed_events(spark, moved, stale, {"event_id": "new"}))
    )
    assert silver.catch_up_events(lake) == 301
    assert_rows(
        lake.events.read(), collect_rows(EVENT_RULES.kept(lake.landed_events()))
    )
    assert shuffled[lake.events.path] < 330


def test_deduplication_drops_duplicates_before_shuffle_and_parses_timestamps_once(
    spark, tiny_dir
):
    plan = final_plan(Views(spark, tiny_dir).events)
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("RLIKE") == 1


def test_incremental_cutoff_is_pushed_down_to_scan(spark, tiny_dir, settings):
    plan = final_plan(
        marts.revenue_mart(Views(spark, tiny_dir).order_facts, since=date(2025, 6, 20))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at,2025-06-20", plan
    )


@pytest.mark.parametrize(
    "query", [models.event_gaps, analytics.ordered_funnel, quality.suite_silver_orders]
)
def test_multi_step_queries_scan_their_table_once(spark, tiny_dir, settings, query):
    plan = final_plan(query(spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_event_gap_windows_partition_by_session_and_range(spark, tiny_dir, settings):
    plan = final_plan(models.event_gaps(spark, tiny_dir))
    windows = re.findall(
        r"windowspecdefinition\((session_id.*?)specifiedwindowframe", plan
    )
    assert windows and all("_range" in window for window in windows)


def test_backfill_refresh_and_reject_queries_shuffle_small_fraction_of_history(
    spark, small_dir, settings
):
    views = Views(spark, small_dir)
    bronze_df = views.bronze_events
    for df in (
        get_overlapping_session_events(
            bronze_df, F.col("date_partition") == date(2025, 6, 10)
        ),
        marts.session_facts_since(views.staged_events, date(2025, 6, 29)),
        find_rejected_messages(bronze_df, EVENT_RULES),
    ):
        assert 0 < max_shuffle_rows(df) < 0.12 * bronze_df.count()


def test_configure_session_sets_timestamp_type_that_supports_data_skipping(spark):
    assert (
        configure_session(spark.newSession()).conf.get(
            "spark.sql.parquet.outputTimestampType"
        )
        == "TIMESTAMP_MICROS"
    )


def test_product_join_splits_skewed_partitions_when_catalog_is_not_broadcast(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    product_id = F.when(F.col("id") % 3 == 0, F.col("id") % 1000).otherwise(0)
    line_id = F.md5(F.col("id").cast("string"))
    lines_df = spark.range(0, 60_000, numPartitions=8).select(
        line_id.alias("line"), product_id.alias("product_id")
    )
    products_df = spark.range(1000).selectExpr("id + 0 AS product_id", "'x' AS brand")
    assert "skew=true" in final_plan(lines.with_product(lines_df, products_df, "brand"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(master):
    def make_session(conf: dict):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        make_session({"spark.checkpoint.dir": "hdfs:///work/"}), "rows"
    ).startswith("hdfs:///work/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session({}), "rows")
