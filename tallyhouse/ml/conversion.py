"""Conversion model: predict a purchase from a session's first three events, while there is still time to act."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import label, url_host
from tallyhouse.ml.training import (
    classifier_quality,
    fit_classifier,
    save_report,
    with_probability,
)
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.sources.scratch import materialize

INITIAL_EVENT_COUNT = 3
FEATURES = [
    *[f"step_{i}" for i in range(INITIAL_EVENT_COUNT)],
    "has_cart",
    "device",
    "source",
    "signed_in",
]


def build_session_features(events: DataFrame) -> DataFrame:
    """Return the start time, features and conversion label for sessions that begin with three non-purchase events.

    Keeping only the earliest purchase and non-purchase events provides both the features and the label
    from at most six rows per session, regardless of session length.
    """
    session_events = events.filter(F.col("session_id").isNotNull()).select(
        "session_id",
        "event_ts",
        "event_id",
        label("event_type").alias("kind"),
        (label("event_type") == "purchase").alias("buys"),
        label("page_type").alias("page"),
        "device",
        url_host("referrer").alias("source"),
        F.col("user_id").isNotNull().alias("signed_in"),
    )
    earliest_events = top_n_per_key(
        session_events,
        ["session_id", "buys"],
        [F.asc("event_ts"), F.asc("event_id")],
        INITIAL_EVENT_COUNT,
    )
    sessions = earliest_events.groupBy("session_id").agg(
        F.slice(
            F.sort_array(F.collect_list(F.struct(*session_events.columns[1:]))),
            1,
            INITIAL_EVENT_COUNT,
        ).alias("opening"),
        F.bool_or("buys").alias("converted"),
    )
    initial_events = [F.get("opening", i) for i in range(INITIAL_EVENT_COUNT)]
    return sessions.filter(
        (F.size("opening") == INITIAL_EVENT_COUNT)
        & ~F.array_contains("opening.buys", True)
    ).select(
        "session_id",
        initial_events[0]["event_ts"].alias("started_at"),
        "converted",
        *[
            F.concat_ws(" on ", event["kind"], event["page"]).alias(f"step_{i}")
            for i, event in enumerate(initial_events)
        ],
        F.array_contains("opening.kind", "add_to_cart").alias("has_cart"),
        initial_events[0]["device"].alias("device"),
        initial_events[0]["source"].alias("source"),
        F.array_contains("opening.signed_in", True).alias("signed_in"),
    )


def score(openings: DataFrame, model_dir: str) -> DataFrame:
    """Score sessions with the model in ``model_dir``, returning ``(session_id, converted, probability)``."""
    model = LogisticRegressionModel.load(f"{model_dir}/model")
    return with_probability(model, _vectorize(openings)).select(
        "session_id", "converted", "probability"
    )


def train(events: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on sessions that start before the cutoff, save the model, then score and evaluate on the rest."""
    session_features = materialize(build_session_features(events))
    is_train = F.col("started_at") < cutoff
    training_data = session_features.filter(is_train).select("converted", *FEATURES)
    model = fit_classifier(training_data, "converted", _vectorize, penalty=0.01)
    model.save(f"{model_dir}/model")
    holdout_predictions = score(session_features.filter(~is_train), model_dir)
    save_report(
        events.sparkSession,
        model_dir,
        classifier_quality(holdout_predictions, "converted"),
    )
    return holdout_predictions


def _vectorize(openings: DataFrame) -> DataFrame:
    # Feature hashing needs no vocabulary, so model size is fixed regardless of referrer cardinality.
    return FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=2**13
    ).transform(openings)
