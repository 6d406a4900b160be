"""Tests for reports, analytics, audits and quality suites against hand-computed results."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import customers, journeys, products
from tallyhouse.analytics.orders import orders_by_country
from tallyhouse.frames import create_literal_df
from tallyhouse.models import gold
from tallyhouse.models.cleaning import clean_events, clean_orders
from tallyhouse.models.lines import explode_order_lines, with_product
from tallyhouse.models.marts import order_facts, revenue_mart
from tallyhouse.models.staging import stage_orders, stage_products
from tallyhouse.plans.lake import Lake
from tallyhouse.plans.live import LiveTables
from tallyhouse.quality import audits, mart_tests, suites
from tallyhouse.schemas import COUNTRY_LOOKUP_SCHEMA
from tests.compare import assert_rows
from tests.rows import (
    ENVELOPE_SCHEMA,
    at,
    append_source_file,
    landed_events,
    landed_orders,
    stored_orders,
    stored_products,
    stored_users,
)

TODAY = date(2025, 6, 10)
JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)


@pytest.fixture
def orders(spark):
    return lambda *rows: clean_orders(landed_orders(spark, *rows))


@pytest.fixture
def events(spark):
    return lambda *rows: clean_events(landed_events(spark, *rows))


@pytest.fixture
def buyers(spark, orders):
    """Return a factory that builds gold customer metrics from one list of order amounts per user (IDs start at 1)."""

    def build(*amounts_by_user: list[float]):
        order_rows = [
            {"user_id": user_id, "total_amt": amount}
            for user_id, amounts in enumerate(amounts_by_user, 1)
            for amount in amounts
        ]
        return gold.customer_metrics(
            stored_users(spark, *[{}] * len(amounts_by_user)), orders(*order_rows)
        )

    return build


@pytest.fixture
def funnel(spark):
    daily_rows = [
        (date(2025, 6, 2), 1, 1, 1, 1, 60),
        (date(2025, 6, 3), 32, 1, 0, 40, 120),
        (TODAY, 0, 1, 1, 1, 0),
    ]
    schema = """date_partition date, total_sessions bigint, sessions_with_cart bigint, converted_sessions bigint,
        session_rows bigint, session_seconds bigint"""
    rates = dict.fromkeys(["cart_rate", "conversion_rate"], F.lit(0.5))
    return create_literal_df(
        spark, [*daily_rows, (None, 5, 5, 5, 5, 5)], schema
    ).withColumns(rates)


def item(product_id: int | None, line_total: float = 1.0, **overrides) -> dict:
    return {
        "product_id": product_id,
        "quantity": 1,
        "unit_price": line_total,
        "line_total": line_total,
        **overrides,
    }


def test_order_lines_are_numbered_and_keep_unknown_and_repeated_products(spark, orders):
    lines_df = explode_order_lines(
        orders(
            {"items": [item(1), item(7, 2.5), item(1)], "created_at": None},
            {"items": []},
            {},
        )
    )
    assert_rows(
        with_product(
            lines_df, stored_products(spark, {"brand": "Acme"}), "brand"
        ).select(
            "order_id", "line_no", "order_date", "product_id", "line_total", "brand"
        ),
        [
            ("o0", 1, None, 1, 1.0, "Acme"),
            ("o0", 2, None, 7, 2.5, None),
            ("o0", 3, None, 1, 1.0, "Acme"),
        ],
    )


def test_top_products_compares_revenue_in_cents_and_ranks_null_category_separately(
    spark, orders
):
    products_df = stage_products(
        stored_products(
            spark, {"category": "Home", "stock_qty": 0}, {"category": "home"}, {}
        )
    )
    orders_df = orders(
        {"items": [item(1, 0.3), item(2, 0.1), item(2, 0.2), item(3), item(99, 50.0)]}
    )
    assert_rows(
        products.top_products_by_category(orders_df, products_df, limit=1).drop(
            "product_name"
        ),
        [
            ("home", 1, 1, 1, Decimal("0.3"), "out_of_stock"),
            (None, 1, 3, 1, 1, "in_stock"),
        ],
    )


def test_cohorts_skip_months_without_orders(orders):
    orders_df = orders(
        {},
        {},
        {"user_id": 2},
        {"created_at": at(days=60)},
        {"user_id": 3, "created_at": None},
    )
    assert_rows(
        customers.cohort_retention(orders_df),
        [(JUNE, 0, 2, 2, 1.0, 30.0), (JUNE, 2, 2, 1, 0.5, 10.0)],
    )


def test_search_converts_only_if_followed_by_purchase(events):
    def make_search(
        session_id: str | None, query: str, results_count: str = "3"
    ) -> dict:
        return {
            "session_id": session_id,
            "event_type": "Search",
            "properties": {"query": query, "results_count": results_count},
        }

    events_df = events(
        *[
            make_search("a", " Red\tpan"),
            make_search("a", "red  pan", "0"),
            make_search("b", "red pan"),
            make_search(None, "RED PAN"),
        ],
        make_search("b", " "),
        {"session_id": "a", "event_type": "purchase"},
        {"session_id": "b", "event_type": "purchase", "timestamp": at(seconds=-1)},
    )
    assert_rows(journeys.search_terms(events_df), [("red pan", 4, 2, 1, 1)])


def test_product_conversion_counts_sessions_regardless_of_step_order(events):
    base_url = "https://store.example/product/"
    product_fields = {"properties": {"product_id": "007"}}
    events_df = events(
        *[
            {"url": f"{base_url}7?ref=1"},
            {"url": f"{base_url}7#top"},
            {"url": f"{base_url}8/"},
            {"url": base_url + "9" * 30},
        ],
        *[
            {"event_type": " Purchase", **product_fields},
            {"event_type": "add_to_cart", **product_fields},
        ],
        *[
            {"event_type": "add_to_cart", "session_id": session_id, **product_fields}
            for session_id in ("t", None)
        ],
        {"event_type": "purchase", "properties": {"product_id": "5"}},
    )
    assert_rows(
        products.product_conversion(events_df),
        [(7, 1, 2, 1, 1, 2.0, 1.0), (5, 0, 0, 1, 0, None, None)],
    )


def test_return_is_counted_without_delivery_and_despite_later_statuses(spark):
    products_df = stage_products(
        stored_products(spark, {"category": "Home"}, {"category": "home"})
    )
    messages_df = landed_orders(
        spark,
        {"order_id": "a", "status": "Returned", "items": [item(1), item(2), item(9)]},
        {"order_id": "a", "status": "cancelled", "updated_at": at(days=1)},
        {"items": [item(1)]},
        {"items": [], "created_at": None},
        {"items": [item(1)], "status": "shipped"},
    )
    expected = [
        ("home", JUNE, 2, 1, 0.5),
        (None, JUNE, 1, 1, 1.0),
        (None, None, 1, 0, 0.0),
    ]
    assert_rows(products.return_rates(messages_df, products_df), expected)


def test_orders_by_country_uses_latest_message_per_order(spark):
    order_rows = [("a", "BB", 1), ("a", " aa", 2), ("b", "ZZ", 4), ("c", "", 8)]
    payloads = [
        json.dumps({"order_id": o, "total_amt": n, "shipping_address": {"country": c}})
        for o, c, n in order_rows
    ]
    messages_df = create_literal_df(
        spark,
        [(0, n, at(), payload) for n, payload in enumerate(payloads)],
        f"{ENVELOPE_SCHEMA}, msg_value string",
    )
    countries_df = create_literal_df(
        spark,
        [("AA", "Aland", "North"), ("BB", "Beland", "South")],
        COUNTRY_LOOKUP_SCHEMA,
    )
    assert_rows(
        orders_by_country(messages_df, countries_df),
        [
            ("AA", "Aland", "North", 1, 2.0),
            ("BB", "Beland", "South", 0, 0.0),
            (None, None, None, 2, 12.0),
        ],
    )


def test_reconciliation_reports_first_issue_per_order(spark, orders):
    lake_df = orders(
        {}, {}, {"total_amt": 10.005}, {"status": None}, {"order_id": "lake"}
    )
    db_df = stage_orders(
        stored_orders(
            spark, {}, {"user_id": 2, "status": "pending"}, {}, {}, {"order_id": "db"}
        )
    )
    assert_rows(
        audits.reconcile_orders(lake_df, db_df).select("order_id", "issue"),
        [
            *[
                ("o1", "user_differs"),
                ("o2", "total_differs"),
                ("o3", "status_differs"),
            ],
            *[("lake", "lake_only"), ("db", "db_only")],
        ],
    )


def test_amount_checks_fail_independently_and_ignore_nulls(orders):
    valid_order = dict(
        items=[item(1, 0.1), item(2, 0.2)],
        item_count=2,
        subtotal=0.3,
        shipping_cost=9,
        tax_amt=0.7,
    )
    overrides = [
        {},
        {"item_count": 3},
        {"items": [item(1, 0.1, quantity=2), item(2, 0.2)]},
        {"subtotal": 0.31, "tax_amt": 0.69},
        {"total_amt": 10.01},
        {"subtotal": None, "item_count": None},
    ]
    flagged_df = audits.audit_order_amounts(
        orders(*[valid_order | override for override in overrides])
    )
    assert_rows(
        flagged_df,
        [(f"o{i}", *[flag == i for flag in (1, 2, 3, 4)]) for i in (1, 2, 3, 4)],
    )


@pytest.mark.parametrize(
    "suite, schema, rows, failed",
    [
        (
            suites.SILVER_CLICKSTREAM,
            "event_id string, event_ts timestamp, session_id string",
            [("a", at(), "s"), ("a", at(), "s"), (None, None, None)],
            {
                "not_null": ["event_id", "event_ts", "session_id"],
                "unique": ["event_id"],
            },
        ),
        (
            suites.SILVER_ORDERS,
            "order_id string, user_id int, created_at timestamp, status string, total_amt double, item_count int",
            [
                ("a", 1, at(), "x", 0.01, 1),
                ("a", 1, at(), "x", 0.009, 100),
                (None, None, None, None, None, 101),
            ],
            {
                "not_null": ["order_id", "user_id", "created_at", "status"],
                "unique": ["order_id"],
                "between": ["total_amt", "item_count"],
            },
        ),
        (
            suites.GOLD_DAILY_REVENUE,
            "order_date date, gross_revenue double, order_count int, avg_order_value double, unique_customers int",
            [
                (TODAY, 0, 0, 0, 0),
                (TODAY, None, None, None, None),
                (None, -0.01, -1, -0.01, -1),
            ],
            {
                "not_null": ["order_date"],
                "unique": ["order_date"],
                "between": [
                    "gross_revenue",
                    "order_count",
                    "avg_order_value",
                    "unique_customers",
                ],
            },
        ),
    ],
)
def test_every_suite_rule_detects_a_violation(spark, suite, schema, rows, failed):
    expected = [
        (rule, column, 2 if rule == "unique" else 1, False)
        for rule, columns in failed.items()
        for column in columns
    ]
    assert_rows(
        suite.check(create_literal_df(spark, rows, schema)).drop("evaluated"), expected
    )


def test_every_mart_column_test_detects_a_violation(spark):
    columns = "order_id user_id total_amt event_id email product_id price order_date gross_revenue session_date".split()
    df = create_literal_df(
        spark, [(1, "pending"), (1, "lost"), (None, None)], "value int, status string"
    )
    df = df.withColumns(dict.fromkeys(columns, F.col("value")))
    results_df = mart_tests.run_column_tests(dict.fromkeys(mart_tests.COLUMN_TESTS, df))
    assert_rows(
        results_df.groupBy("rule", "evaluated", "failed", "success").count(),
        [
            ("not_null", 3, 1, False, 19),
            ("unique", 2, 2, False, 12),
            ("in_set", 2, 1, False, 1),
        ],
    )


def test_traffic_windows_are_start_inclusive_and_end_exclusive(spark, tmp_path):
    bronze_df = landed_events(
        spark,
        {"event_id": "sent twice"},
        {"event_id": "sent twice", "event_type": " Page_View"},
        {"timestamp": at(microseconds=-1)},
        {"arrived_at": at(days=3, microseconds=1)},
    )
    append_source_file(tmp_path, "bronze_clickstream", bronze_df.toArrow())
    expected_counts = {-60: 1, -45: 2, -30: 2, -15: 2, 0: 1}
    assert_rows(
        LiveTables(Lake.over(spark, str(tmp_path))).traffic().read().drop("batch"),
        [
            (at(minutes=start), at(minutes=start + 60), "page_view", count)
            for start, count in expected_counts.items()
        ],
    )
