"""Tests for the store's data models on handwritten rows, including each difference between the lake and the marts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.models import (
    cleaning,
    dimensions,
    gold,
    lines,
    marts,
    sessions,
    staging,
)
from tests.compare import assert_rows
from tests.rows import (
    at,
    landed_events,
    landed_orders,
    stored_orders,
    stored_products,
    stored_users,
)

DAY = at().date()


def build_lake_sessions(events):
    return sessions.build_sessions(cleaning.clean_events(events))


def build_mart_sessions(events):
    return marts.session_facts(staging.stage_events(events))


def order_facts(orders):
    return marts.order_facts(staging.stage_orders(orders))


def test_event_deduplication_keeps_last_valid_record(spark):
    events = landed_events(
        spark,
        {"event_id": "a", "url": "first"},
        {"event_id": "a", "url": "second", "device": " Desktop "},
        {"event_id": "a", "url": "damaged", "timestamp": "not set"},
        {"event_id": "a", "url": "damaged", "event_type": None},
        {"event_id": None},
    )
    assert_rows(
        cleaning.clean_events(events).select("event_id", "url", "device"),
        [("a", "second", "desktop")],
    )


def test_order_deduplication_keeps_latest_valid_version(spark):
    orders = landed_orders(
        spark,
        {"order_id": "a", "status": " Shipped", "updated_at": at(hours=2)},
        {"order_id": "a", "status": "pending", "updated_at": at(hours=1)},
        {"order_id": "a", "status": "returned", "updated_at": "not set"},
        {
            "order_id": "a",
            "status": "delivered",
            "updated_at": at(hours=3),
            "user_id": None,
        },
        *[
            {"total_amt": total}
            for total in (0.0, -5.0, None, float("nan"), float("inf"))
        ],
        {"order_id": "undated", "created_at": None},
    )
    cleaned_orders = cleaning.clean_orders(orders).select(
        "order_id", "status", "date_partition"
    )
    assert_rows(cleaned_orders, [("a", "shipped", DAY), ("undated", "delivered", None)])


def test_lake_keeps_malformed_emails_and_marts_drop_them(spark):
    emails = ["A@b.test", " a@b.test", "nobody", "a@b.test\n", None]
    users = stored_users(spark, *[{"email": email} for email in emails])
    assert_rows(
        cleaning.clean_users(users).select("user_id", "email"),
        [(1, "a@b.test"), (2, "a@b.test"), (3, "nobody"), (4, "a@b.test\n")],
    )
    assert_rows(
        staging.stage_users(users).select("user_id", "email"), [(1, "a@b.test")]
    )


def test_lake_and_marts_apply_different_event_filters(spark):
    events = landed_events(
        spark,
        {"event_id": "twice"},
        {"event_id": "twice"},
        {"event_id": "no session", "session_id": None},
        {"event_id": "no type", "event_type": None},
        {"event_id": "bad time", "timestamp": "soon"},
    )
    assert_rows(
        cleaning.clean_events(events).select("event_id"), [("twice",), ("no session",)]
    )
    assert_rows(
        staging.stage_events(events).select("event_id"),
        [("twice",), ("twice",), ("no type",), ("bad time",)],
    )


def test_only_lake_sessions_split_by_operating_system(spark):
    events = landed_events(spark, {"os": "one"}, {"os": "other"})
    assert (
        build_lake_sessions(events).count(),
        build_mart_sessions(events).count(),
    ) == (2, 1)


def test_only_mart_sessions_keep_subsecond_precision_and_normalise_event_types(spark):
    purchase = {"timestamp": at(seconds=1.1), "event_type": "Purchase"}
    events = landed_events(spark, {"timestamp": at(seconds=0.9)}, purchase)
    assert_rows(
        build_lake_sessions(events).select("session_duration_min", "converted"),
        [(1 / 60, False)],
    )
    assert_rows(
        build_mart_sessions(events).select("session_duration_min", "converted"),
        [(0.2 / 60, True)],
    )


def test_session_spanning_midnight_is_partitioned_by_start_date_and_lists_pages(spark):
    after_midnight = {"timestamp": at(hours=13), "page_type": "home"}
    events = landed_events(
        spark, after_midnight, {"page_type": "cart"}, {"page_type": "Home"}, {}
    )
    summary = build_lake_sessions(events).select(
        "date_partition", "event_count", "unique_pages", "pages_visited"
    )
    assert_rows(summary, [(DAY, 4, 3, ["Home", "cart", "home"])])


def test_conversion_needs_no_cart_event_and_rates_are_fractions_in_gold_and_percentages_in_mart(
    spark,
):
    event_types = {"a": "purchase", "b": "add_to_cart", "c": "add_to_cart"}
    events = landed_events(
        spark,
        *[
            {"session_id": key, "event_type": value}
            for key, value in event_types.items()
        ],
    )
    assert_rows(
        gold.conversion_funnel(build_lake_sessions(events)).select(
            "cart_rate", "conversion_rate"
        ),
        [(2 / 3, 1 / 3)],
    )
    percentages = marts.funnel_mart(build_mart_sessions(events)).select(
        "cart_rate_pct", "conversion_rate_pct"
    )
    assert_rows(percentages, [(Decimal("66.67"), Decimal("33.33"))])


def test_conversion_rate_is_null_when_all_session_ids_are_null(spark):
    events = landed_events(spark, {"session_id": None, "event_type": "purchase"})
    funnel = gold.conversion_funnel(build_lake_sessions(events))
    assert_rows(
        funnel.select("total_sessions", "converted_sessions", "conversion_rate"),
        [(0, 1, None)],
    )


def test_gold_counts_completed_orders_and_mart_counts_all(spark):
    orders = [
        {"status": "delivered", "total_amt": 100},
        {"status": "CONFIRMED", "total_amt": 200},
        {"status": "cancelled", "total_amt": 50, "user_id": 2},
    ]
    metric_cols = [
        "order_count",
        "gross_revenue",
        "avg_order_value",
        "unique_customers",
    ]
    revenue = gold.daily_revenue(cleaning.clean_orders(landed_orders(spark, *orders)))
    assert_rows(revenue.select(*metric_cols), [(2, 300.0, 150.0, 1)])
    mart = marts.revenue_mart(order_facts(stored_orders(spark, *orders)))
    assert_rows(
        mart.select(*metric_cols, "cancelled_revenue"),
        [(3, 350, Decimal("116.67"), 2, 50)],
    )


def test_customer_tiers_use_whole_cents_and_non_buyers_have_null_average(spark):
    totals_by_user = {
        1: [1000.0],
        2: [500.0],
        3: [0.1] * 10 + [99.0],
        4: [99.99],
        9: [5.0],
    }
    order_rows = [
        {"user_id": user, "total_amt": total}
        for user, totals in totals_by_user.items()
        for total in totals
    ]
    orders = landed_orders(spark, *order_rows)
    metrics = gold.customer_metrics(
        stored_users(spark, *[{}] * 5), cleaning.clean_orders(orders)
    )
    assert_rows(
        metrics.select(
            "user_id", "customer_tier", "lifetime_value", F.isnull("avg_order_value")
        ),
        [
            (1, "platinum", 1000.0, False),
            (2, "gold", 500.0, False),
            (3, "silver", 100.0, False),
            (4, "bronze", 99.99, False),
            (5, "bronze", 0.0, True),
        ],
    )


def test_recency_status_changes_after_30_and_90_days(spark):
    orders = [
        {"user_id": user, "created_at": at(days=-days)}
        for user, days in enumerate([30, 31, 90, 91], start=1)
    ]
    users = staging.stage_users(stored_users(spark, *[{}] * 5))
    empty_sessions = build_mart_sessions(landed_events(spark))
    activity = marts.user_activity(
        users, order_facts(stored_orders(spark, *orders)), empty_sessions
    )
    assert_rows(
        dimensions.customer_dimension(activity, DAY).select(
            "user_id", "rfm_status", "avg_order_value"
        ),
        [
            (1, "active", 10),
            (2, "at_risk", 10),
            (3, "at_risk", 10),
            (4, "churned", 10),
            (5, "never_purchased", 0),
        ],
    )


def test_stock_statuses_and_rating_bands(spark):
    cases = [(0, 4.5), (9, 3.5), (10, 2.5), (None, None), (-1, 2.4)]
    valid_rows = [{"stock_qty": stock, "rating": rating} for stock, rating in cases]
    products = dimensions.product_dimension(
        staging.stage_products(stored_products(spark, *valid_rows, {"price": 0}))
    )
    statuses, bands = zip(
        *products.orderBy("product_id").select("stock_status", "rating_band").collect()
    )
    assert statuses == (
        "out_of_stock",
        "low_stock",
        "in_stock",
        "in_stock",
        "low_stock",
    )
    assert bands == ("excellent", "good", "average", "poor", "poor")


def test_order_facts_allow_null_status_and_negative_fulfillment_days(spark):
    orders = stored_orders(spark, {"status": None, "delivered_at": at(hours=-6)}, {})
    assert_rows(
        order_facts(orders).select("is_completed", "fulfillment_days"),
        [(False, -0.25), (True, None)],
    )


def test_date_dimension_has_iso_weeks_and_leap_days(spark):
    days = {row.date_day: row for row in dimensions.date_dimension(spark).collect()}
    new_year = days[date(2023, 1, 1)]
    february = days[date(2024, 2, 3)]
    assert len(days) == 1096
    assert (new_year.week_of_year, new_year.day_of_week, new_year.day_name) == (
        52,
        0,
        "Sunday   ",
    )
    assert (february.month_end, february.year_quarter) == (date(2024, 2, 29), "2024-Q1")
    assert new_year.is_weekend and not february.is_first_of_month


def test_gap_equal_to_timeout_does_not_split_session(spark):
    timestamps = [at(), at(minutes=30), at(minutes=60, microseconds=1)]
    events = cleaning.clean_events(
        landed_events(spark, *[{"timestamp": ts} for ts in timestamps])
    )
    assert_rows(
        sessions.sessionize_events(events).select("session_no", "event_count"),
        [(1, 2), (2, 1)],
    )
    assert_rows(
        sessions.compute_event_gaps(events).select("time_since_prev_min"),
        [(None,), (30.0,), (30.0,)],
    )


def test_order_line_joins_product_version_effective_at_order_time(spark):
    history = create_literal_df(
        spark,
        [(7, 1, 5, None, at()), (7, 2, 6, at(), at(days=1))],
        "product_id bigint, version_no int, price decimal(10,2), valid_from timestamp, valid_to timestamp",
    )
    timestamps = [at(microseconds=-1), at(), at(days=1), None]
    items = [{"product_id": 7, "unit_price": 5.5}]
    orders = landed_orders(
        spark, *[{"created_at": ts, "items": items} for ts in timestamps]
    )
    priced_lines = lines.with_list_price(
        lines.explode_order_lines(cleaning.clean_orders(orders)), history
    )
    assert_rows(
        priced_lines.select("order_id", "version_no", "price_gap"),
        [
            ("o0", 1, Decimal("0.50")),
            ("o1", 2, Decimal("-0.50")),
            ("o2", None, None),
            ("o3", None, None),
        ],
    )
