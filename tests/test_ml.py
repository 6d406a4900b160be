"""Tests for the ML models: out-of-time accuracy, data leakage and rescoring with a saved model."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.ml import churn, conversion, demand, queries, recommender, segments
from tallyhouse.ml.training import load_report
from tallyhouse.models.cleaning import clean_events, clean_orders
from tallyhouse.models.views import Views
from tallyhouse.plain_sql import render_sql
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb, collect_rows
from tests.rows import at, landed_events, landed_orders

JUNE = date(2025, 6, 1)


def assert_prediction_quality(
    scored, label_col: str, report: dict, least_area: float, most_bias: float
):
    labels, probabilities = map(
        np.array, zip(*scored.select(label_col, "probability").collect())
    )
    pairwise_diffs = probabilities[labels][:, None] - probabilities[~labels]
    auc = (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2
    assert auc >= least_area and abs(probabilities.mean() - labels.mean()) <= most_bias
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_conversion_is_predicted_from_first_session_events(spark, medium_dir, tmp_path):
    scored = queries.session_conversion_model(
        spark, medium_dir, model_dir=str(tmp_path)
    )
    assert_matches_sql(
        scored.drop("probability"), render_sql("session_outcomes"), medium_dir
    )
    assert_prediction_quality(
        scored,
        "converted",
        load_report(spark, str(tmp_path)),
        least_area=0.78,
        most_bias=0.05,
    )


def test_events_after_feature_window_affect_label_but_not_features(spark):
    sessions = {
        "short": ["click"] * 2,
        "quick": ["click", "click", " Purchase"],
        "leaves": ["click"] * 3,
        "buys": ["click"] * 3 + ["add_to_cart"] * 5 + ["purchase"],
    }
    rows = [
        {"session_id": name, "event_type": event_type}
        for name, types in sessions.items()
        for event_type in types
    ]
    events = landed_events(spark, *rows)
    features = conversion.build_session_features(clean_events(events))
    assert_rows(
        features.select("session_id", "converted"), [("leaves", False), ("buys", True)]
    )
    assert features.select(*conversion.FEATURES).distinct().count() == 1


def test_churn_is_predicted_from_order_history(spark, medium_dir, tmp_path):
    scored = queries.churn_model(spark, medium_dir, model_dir=str(tmp_path))
    assert_matches_sql(
        scored.drop("probability"), render_sql("buyer_lapses"), medium_dir
    )
    assert_prediction_quality(
        scored,
        "lapsed",
        load_report(spark, str(tmp_path)),
        least_area=0.70,
        most_bias=0.10,
    )
    rescored = churn.score(
        churn.buyer_snapshots(Views(spark, medium_dir).completed_orders, [JUNE]),
        str(tmp_path),
    )
    assert_rows(rescored, collect_rows(scored))


def test_demand_forecast_beats_naive_four_week_baseline(spark, medium_dir, tmp_path):
    forecast = queries.product_demand_forecast(
        spark, medium_dir, model_dir=str(tmp_path)
    )
    assert_matches_sql(
        forecast.drop("forecast_units"), render_sql("product_units"), medium_dir
    )
    _, baseline, actual, predicted = np.array(forecast.collect()).T
    assert abs(predicted - actual).sum() < 0.9 * abs(baseline - actual).sum()
    assert predicted.min() >= 0 and 0.75 < predicted.sum() / actual.sum() < 1.33
    assert (
        load_report(spark, str(tmp_path))["absolute_error_of_repeating"]
        == abs(baseline - actual).sum()
    )


def test_clusters_are_compact_and_buyers_are_assigned_to_nearest_centroid(
    spark, medium_dir, tmp_path
):
    clustered = queries.customer_clusters(spark, medium_dir, model_dir=str(tmp_path))
    _, recency, frequency, monetary, cluster = np.array(
        clustered.collect(), dtype=float
    ).T
    points = np.column_stack([recency, np.log(frequency), np.log(monetary)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cluster) == set(range(5))
    distances = np.column_stack(
        [
            ((points - points[cluster == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=1) == cluster).mean() >= 0.97
    assert np.choose(cluster.astype(int), distances.T).sum() <= 0.3 * (points**2).sum()


def test_recommender_returns_ten_unpurchased_products_and_beats_best_sellers(
    spark, medium_dir, tmp_path
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, product, is_past in (
        connect_duckdb(medium_dir).sql(render_sql("purchases")).fetchall()
    ):
        (history if is_past else holdout)[user].add(product)
    recommendations = queries.product_recommendations(
        spark, medium_dir, model_dir=str(tmp_path)
    )
    for row in recommendations.orderBy("rec_rank").collect():
        recs_by_user[row.user_id].append(row)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recs_by_user.keys() == history.keys()
    hits = best_seller_hits = 0
    for user, rows in recs_by_user.items():
        _, ranks, products, scores = zip(*rows)
        eligible = [product for product in best_sellers if product not in history[user]]
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) & set(eligible)) == 10
        hits += not holdout[user].isdisjoint(products)
        best_seller_hits += not holdout[user].isdisjoint(eligible[:10])
    report = load_report(spark, str(tmp_path))
    assert hits > 1.2 * best_seller_hits and (
        report["hits"],
        report["best_seller_hits"],
    ) == (hits, best_seller_hits)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(6)
    popularity = [1 / (n + 1) for n in range(80)]
    products_by_user = {
        user: set(rng.choices(range(80), popularity, k=rng.randint(1, 30)))
        for user in range(40)
    }
    products_by_user |= {"almost all": set(range(76)), "all": set(range(80))}
    pairs = [
        (user, product)
        for user, products in products_by_user.items()
        for product in products
    ]
    purchases = create_literal_df(spark, pairs, "user_id string, product_id int")
    model = recommender.fit_latent_factors(purchases, tastes=3)
    item_factors = np.array(
        [row.shares for row in model.orderBy("product_id").collect()]
    )

    expected = []
    for user, products in products_by_user.items():
        affinity = item_factors[sorted(products)] ** 2
        user_factors = np.float32(
            (affinity / affinity.sum(axis=1, keepdims=True)).mean(axis=0)
            + recommender.SMOOTHING
        )
        scores = (item_factors * user_factors).max(axis=1)
        top_products = sorted(
            set(range(80)) - products, key=lambda product: (-scores[product], product)
        )[:10]
        expected += [
            (str(user), rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]
    assert_rows(recommender.recommend(purchases, model).drop("score"), expected)


@pytest.mark.parametrize(
    "model, outcome", [(churn, "lapsed"), (demand, "actual_units"), (recommender, "")]
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, outcome
):
    orders = Views(spark, awkward_dir).completed_orders
    cutoff = date(2025, 6, 15)

    def train_and_predict(input_orders, run_name: str):
        predictions = model.train(input_orders, cutoff, str(tmp_path / run_name)).drop(
            outcome
        )
        return predictions.withColumn(
            predictions.columns[-1], F.round(predictions.columns[-1], 6)
        )

    full_data_predictions = collect_rows(train_and_predict(orders, "all"))
    assert full_data_predictions
    assert_rows(
        train_and_predict(orders.filter(F.col("created_at") < cutoff), "past"),
        full_data_predictions,
    )


def test_models_handle_single_order_and_no_history(spark, tmp_path):
    orders = clean_orders(
        landed_orders(spark, {"items": [{"product_id": 1, "quantity": 2}]})
    )
    cutoff = at(days=1).date()
    assert churn.train(
        orders, cutoff, str(tmp_path / "churn")
    ).first().probability == pytest.approx(0.5)
    assert (
        demand.train(orders, cutoff, str(tmp_path / "demand")).first().forecast_units
        > 0
    )
    same_rfm_rows = [(1, 3, 1, 10), (2, 3, 1, 10)]
    profiles = create_literal_df(
        spark,
        same_rfm_rows,
        "user_id int, recency_days int, frequency int, monetary int",
    )
    assert (
        segments.train(profiles, str(tmp_path / "segments"))
        .select("cluster")
        .distinct()
        .count()
        == 1
    )


def test_candidates_per_buyer_are_bounded_when_popularity_is_uniform(spark):
    purchases = spark.range(2000).selectExpr("id AS user_id", "id AS product_id")
    candidates = recommender.candidates(
        purchases, recommender.fit_latent_factors(purchases, tastes=3), count=10
    )
    assert candidates.count() == 2000 * 3 * (1 + 10)


def test_stock_cover_forecast_beats_naive_baseline(spark, medium_dir):
    columns = ["recent_units", "forecast_units", "next_week_units"]
    baseline, forecast, actual = np.array(
        queries.stock_cover(spark, medium_dir).select(columns).collect()
    ).T
    errors = [
        np.abs(units * actual.sum() / units.sum() - actual).sum()
        for units in (forecast, baseline)
    ]
    assert 0.5 < forecast.sum() / baseline.sum() < 2 and errors[0] < errors[1]


def test_days_of_cover_handles_missing_stock_and_missing_demand(spark):
    products = create_literal_df(
        spark, [(1, 10), (2, None), (3, -4), (4, 5)], "product_id bigint, stock_qty int"
    )
    schema = "product_id bigint, recent_units bigint, forecast_units double"
    forecast = create_literal_df(spark, [(1, 9, 14.0), (2, 1, 1.0)], schema)
    items = [{"product_id": 1, "quantity": 2}, {"product_id": 1, "quantity": -1}]
    orders = clean_orders(
        landed_orders(
            spark,
            *[{"items": items, "created_at": at(days=day)} for day in (-1, 0, 6, 7)]
        )
    )
    assert_rows(
        demand.stock_cover(products, forecast, orders, at().date()),
        [
            (1, 10, 9, 4, 14.0, 20.0),
            (2, None, 1, 0, 1.0, None),
            (3, -4, 0, 0, 0.0, 0.0),
            (4, 5, 0, 0, 0.0, None),
        ],
    )
