"""Tests for data quality rules, the validation gate and audits."""

import random
from datetime import date

import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.models.cleaning import EVENT_RULES, ORDER_RULES
from tallyhouse.plans import validation
from tallyhouse.plans.lake import Lake
from tallyhouse.quality import audits, mart_tests
from tallyhouse.quality.rules import between, check, exists, in_set, not_null, unique
from tallyhouse.quality.suites import QualityError
from tests.compare import assert_rows
from tests.rows import at, overwrite_bronze, landed_events

RULES = [
    exists("n"),
    not_null("n"),
    unique("n"),
    between("n", 1, 5),
    between("n", high=0),
    in_set("tag", ["a"]),
    unique("tag"),
]


def test_each_rule_reports_evaluated_and_failed_counts(spark):
    df = create_literal_df(
        spark,
        [(1, "a"), (1, "A"), (5, ""), (6, None), (None, None), (None, "a ")],
        "n int, tag string",
    )
    assert_rows(
        check(df, RULES),
        [
            ("exists", "n", 1, 0, True),
            ("not_null", "n", 6, 2, False),
            ("unique", "n", 4, 2, False),
            ("between", "n", 4, 1, False),
            ("between", "n", 4, 4, False),
            ("in_set", "tag", 4, 3, False),
            ("unique", "tag", 4, 0, True),
        ],
    )


def test_empty_table_passes_all_rules(spark):
    assert_rows(
        check(create_literal_df(spark, [], "n int, tag string"), RULES).select(
            "success"
        ),
        [(True,)] * len(RULES),
    )


def test_missing_column_is_reported_without_raising(spark):
    result = check(
        spark.range(2), [exists("n"), not_null("n"), unique("n"), between("n", 1)]
    )
    assert_rows(
        result.select("rule", "failed"),
        [("exists", 1), ("not_null", 2), ("unique", 0), ("between", 0)],
    )
    assert_rows(check(spark.range(2), [exists("id")]), [("exists", "id", 1, 0, True)])


def test_validate_passes_valid_data_and_reports_every_failed_suite(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    overwrite_bronze(lake, [{}], [{}])
    assert validation.validate(lake, "bronze") == {
        "bronze_clickstream": True,
        "bronze_orders": True,
    }
    overwrite_bronze(lake, [{"device": "watch"}], [{"total_amt": -1.0}])
    with pytest.raises(QualityError, match="bronze_clickstream, bronze_orders"):
        validation.validate(lake, "bronze")
    assert not any(validation.validate(lake, "bronze", gate=False).values())
    with pytest.raises(ValueError, match="unknown layer 'platinum'"):
        validation.validate(lake, "platinum")


def test_negative_revenue_check_lists_failing_days(spark):
    mart = create_literal_df(
        spark,
        [("2025-06-01", -1), ("2025-06-02", 0)],
        "order_date date, gross_revenue decimal(18,2)",
    )
    assert_rows(mart_tests.find_negative_revenue_days(mart), [(date(2025, 6, 1), -1)])
    assert_rows(mart_tests.check_negative_revenue(mart), [(2, 1, -1, False)])


def test_quarantine_preserves_all_columns_and_accounts_for_every_message(
    spark, awkward_dir
):
    lake = Lake.over(spark, awkward_dir)
    quarantine_counts = validation.quarantine(lake)
    sources = [
        ("clickstream", lake.landed_events(), EVENT_RULES),
        ("orders", lake.landed_orders(), ORDER_RULES),
    ]
    for name, bronze_df, rules in sources:
        assert (
            quarantine_counts[name] + rules.kept(bronze_df).count()
            == bronze_df.select(*audits.MESSAGE_ID).distinct().count()
        )
        assert lake.table(f"quarantine/{name}").read().dtypes == [
            *bronze_df.dtypes,
            ("reason", "string"),
        ]


def test_offset_gaps_are_counted_across_bitmask_boundaries(spark):
    rng = random.Random(5)
    sampled_offsets = rng.sample(range(2**40, 2**40 + 400), 300)
    partitions = [
        [63, 64],
        [63, 65],
        [62, 64],
        [63, 128],
        [7],
        range(-70, 200),
        sampled_offsets,
    ]
    messages = [
        {"msg_partition": n, "msg_offset": offset}
        for n, offsets in enumerate(partitions)
        for offset in offsets
    ]
    audit = audits.audit_ingestion(
        landed_events(spark, *messages, messages[0]), "timestamp"
    )
    assert_rows(
        audit.select(
            "msg_partition", "messages", "replayed_rows", "missing_offsets", "gap_count"
        ),
        [
            (
                n,
                len(offsets),
                int(n == 0),
                max(offsets) - min(offsets) + 1 - len(offsets),
                sum(o - 1 not in offsets for o in offsets) - 1,
            )
            for n, offsets in enumerate(partitions)
        ],
    )


def test_delay_exactly_at_threshold_is_neither_late_nor_early(spark):
    arrivals = [
        at(hours=1),
        at(hours=1, microseconds=1),
        at(days=3),
        at(days=4),
        at(minutes=-1),
        at(seconds=-61),
    ]
    events = landed_events(
        spark, *[{"arrived_at": ts} for ts in arrivals], {"timestamp": "not set"}
    )
    audit = audits.audit_ingestion(events, "timestamp")
    assert_rows(audit.select("late_hour", "late_three_days", "early"), [(3, 1, 1)])
