"""Churn model: predict which buyers will place no completed order in the next 30 days."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ml.training import (
    classifier_quality,
    fit_classifier,
    save_report,
    with_probability,
)
from tallyhouse.sources.scratch import materialize

HORIZON_DAYS = 30
FEATURES = ["prior_orders", "recent_orders", "idle_days", "tenure_days"]


def buyer_snapshots(completed_orders: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build point-in-time features and the ``lapsed`` label for each buyer at the start of each ``as_of`` date.

    Features use only earlier orders. All dates are computed in a single pass with one aggregation.
    """
    snapshot_orders = completed_orders.select(
        "user_id", "date_partition", F.explode(F.lit(list(days))).alias("as_of")
    )
    order_age_days = F.datediff("as_of", "date_partition")
    snapshots = snapshot_orders.groupBy("user_id", "as_of").agg(
        F.count_if(order_age_days > 0).alias("prior_orders"),
        F.count_if(order_age_days.between(1, 2 * HORIZON_DAYS)).alias("recent_orders"),
        F.min(F.when(order_age_days > 0, order_age_days)).alias("idle_days"),
        F.max(order_age_days).alias("tenure_days"),
        (F.count_if(order_age_days.between(1 - HORIZON_DAYS, 0)) == 0).alias("lapsed"),
    )
    return snapshots.filter(F.col("prior_orders") > 0)


def score(snapshots: DataFrame, model_dir: str) -> DataFrame:
    """Score snapshots with the model in ``model_dir``, returning ``(user_id, prior_orders, lapsed, probability)``."""
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    return with_probability(model, _vectorize(snapshots)).select(
        "user_id", "prior_orders", "lapsed", "probability"
    )


def train(
    completed_orders: DataFrame, cutoff: date, model_dir: str, periods: int = 2
) -> DataFrame:
    """Train on the latest periods ending by the cutoff, save the model, then score and evaluate at the cutoff."""
    days = [cutoff - timedelta(days=HORIZON_DAYS * lag) for lag in range(periods + 1)]
    snapshots = materialize(buyer_snapshots(completed_orders, days))
    is_train = F.col("as_of") < cutoff
    model = fit_classifier(
        snapshots.filter(is_train).select("lapsed", *FEATURES),
        "lapsed",
        _vectorize,
        penalty=0.01,
    )
    model.save(f"{model_dir}/model")
    holdout_predictions = score(snapshots.filter(~is_train), model_dir)
    save_report(
        completed_orders.sparkSession,
        model_dir,
        classifier_quality(holdout_predictions, "lapsed"),
    )
    return holdout_predictions


def _vectorize(snapshots: DataFrame) -> DataFrame:
    # Log-transform the features so that accounts with very high order counts don't dominate the fit.
    log_features = F.array(*[F.log1p(F.zeroifnull(name)) for name in FEATURES])
    return snapshots.withColumn("features", array_to_vector(log_features))
