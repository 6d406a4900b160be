"""Test reports and analytics on small inputs with manually calculated expected results."""

from datetime import date
from decimal import Decimal

from tallyhouse.analytics import customers, journeys, orders, products
from tallyhouse.frames import create_literal_df
from tallyhouse.models import cleaning, gold, staging
from tests.compare import assert_rows
from tests.rows import at, landed_events, landed_orders, stored_orders, stored_products


def clean_events(spark, *events):
    return cleaning.clean_events(landed_events(spark, *events))


def make_clean_orders(spark, *order_rows):
    return cleaning.clean_orders(landed_orders(spark, *order_rows))


def make_basket(*product_ids) -> dict:
    return {
        "items": [
            {"product_id": product_id, "quantity": 2, "line_total": 5.0}
            for product_id in product_ids
        ]
    }


def test_category_subtotals_count_distinct_orders_and_group_unknown_products(spark):
    kitchen_products = [
        {"category": "Kitchen", "subcategory": name} for name in ("pans", "pots")
    ]
    catalogue = staging.stage_products(stored_products(spark, *kitchen_products))
    assert_rows(
        products.category_revenue(
            make_clean_orders(spark, make_basket(1, 2), make_basket(1, 99)), catalogue
        ),
        [
            ("subcategory", "kitchen", "pans", 2, 4, 10.0, 2, 1),
            ("subcategory", "kitchen", "pots", 1, 2, 5.0, 1, 1),
            ("subcategory", None, None, 1, 2, 5.0, 1, 1),
            ("category", "kitchen", None, 3, 6, 15.0, 2, 1),
            ("category", None, None, 1, 2, 5.0, 1, 1),
            ("total", None, None, 4, 8, 20.0, 2, 1),
        ],
    )
    assert_rows(
        products.category_revenue(make_clean_orders(spark), catalogue),
        [("total", None, None, 0, 0, 0.0, 0, 0)],
    )


def test_product_pair_lift_is_observed_over_expected_cooccurrence(spark):
    cleaned_orders = make_clean_orders(
        spark,
        make_basket(1, 2),
        make_basket(2, 1, 1),
        make_basket(1, 2, 3),
        make_basket(1),
        make_basket(3),
        make_basket(),
    )
    assert_rows(products.find_product_pairs(cleaned_orders), [(1, 2, 3, 4, 3, 1.25)])


def test_attribution_uses_inclusive_seven_day_lookback_window(spark):
    referrers = [
        "https://first.test",
        "https://Second.test:80/x",
        "https://store.example/home",
    ]
    events = clean_events(spark, *[{"referrer": referrer} for referrer in referrers])
    order_times = [
        at(microseconds=-1),
        at(),
        at(days=7),
        at(days=7, microseconds=1),
        None,
    ]
    attributed = orders.attribute_orders(
        make_clean_orders(spark, *[{"created_at": time} for time in order_times]),
        events,
    )
    hosts = [row.source_host for row in attributed.orderBy("order_id").collect()]
    assert hosts == [None, "second.test", "second.test", None, None]


def test_delivery_percentiles_are_not_interpolated(spark):
    delivered = stored_orders(
        spark, *[{"delivered_at": at(days=days)} for days in (-1, *range(1, 11))], {}
    )
    metrics = orders.fulfillment_by_carrier(staging.stage_orders(delivered))
    assert_rows(metrics, [(None, date(2025, 6, 1), 10, 5.5, 5.0, 9.0, 10.0)])


def test_tied_values_get_equal_rfm_scores(spark):
    buyers = [
        (1, 50, 1, 10),
        (2, 40, 1, 20),
        (3, 30, 1, 20),
        (4, 20, 1, 30),
        (5, 10, 9, 40),
    ]
    profiles = create_literal_df(
        spark,
        buyers,
        "user_id int, recency_days int, frequency bigint, monetary decimal(18,2)",
    )
    assert_rows(
        customers.rfm_scores(profiles).select(
            "user_id", "r_score", "f_score", "m_score"
        ),
        [(1, 1, 1, 1), (2, 2, 1, 2), (3, 3, 1, 2), (4, 4, 1, 4), (5, 5, 5, 5)],
    )


def test_active_users_expire_at_rolling_window_boundaries(spark):
    guest_events = [
        {"user_id": None, "timestamp": at(days=day)} for day in (6, 7, 29, 30)
    ]
    counts = (
        customers.rolling_active_users(clean_events(spark, {}, {}, *guest_events))
        .orderBy("day")
        .drop("day")
    )
    assert_rows(
        counts, [(1, 1, 1), (0, 1, 1), (0, 0, 1), (0, 0, 1), (0, 0, 0)], ordered=True
    )


def test_stitches_identities_across_shared_anonymous_and_user_ids(spark):
    id_pairs = [
        ("a", 3),
        ("a", 2),
        ("b", 2),
        ("b", 1),
        ("c", 3),
        ("c", None),
        ("d", 9),
        ("e", None),
        (None, 9),
    ]
    events = clean_events(
        spark,
        *[
            {"anonymous_id": anonymous_id, "user_id": user_id}
            for anonymous_id, user_id in id_pairs
        ]
    )
    identities = [
        ("a", 1, 3, 3),
        ("b", 1, 3, 3),
        ("c", 1, 3, 3),
        ("d", 9, 1, 1),
        ("e", None, 0, 1),
    ]
    assert_rows(customers.stitch_identities(events), identities)


def test_abandoned_carts_only_include_items_added_after_last_purchase(spark):
    def make_cart_event(minute: int, quantity: str) -> dict:
        properties = {"quantity": quantity, "price": "0.10"}
        return {
            "event_type": "add_to_cart",
            "timestamp": at(minutes=minute),
            "properties": properties,
        }

    events = clean_events(
        spark,
        {"event_type": "purchase"},
        make_cart_event(0, "9"),
        make_cart_event(1, "3"),
        make_cart_event(2, "two"),
    )
    assert_rows(
        journeys.abandoned_carts(events), [("s", 1, 2, at(minutes=2), Decimal("0.30"))]
    )


def test_page_conversion_probability_increases_with_max_steps(spark):
    # Of the page's four transitions, two are self-loops, one is a purchase and one is an exit.
    buyer_events = [
        {"url": "/a"},
        {"url": "/a?x"},
        {"url": "/thanks", "event_type": "purchase"},
        {"url": "/later"},
    ]
    events = clean_events(
        spark, *buyer_events, *[{"session_id": "leaves", "url": "/a"}] * 2
    )
    for max_steps, probability in [(1, 1 / 4), (3, 1 / 4 + 1 / 8 + 1 / 16)]:
        assert_rows(
            journeys.page_conversion_probability(events, max_steps),
            [("/a", 4, probability)],
        )
