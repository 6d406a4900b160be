"""Shared helpers for fitting and evaluating classifiers and saving metrics alongside a model."""

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df, union_by_name
from tallyhouse.sources.folders import Folder

log = logging.getLogger(__name__)

REPORT_FILE = "quality.json"


def fit_classifier(
    examples: DataFrame,
    label_col: str,
    vectorize: Callable[[DataFrame], DataFrame],
    penalty: float,
) -> LogisticRegressionModel:
    """Fit a logistic regression for a boolean label on the ``features`` column produced by ``vectorize``.

    Duplicate examples are first aggregated into one weighted row, so each iteration scans only distinct rows
    instead of the whole table. One null-feature example per class, weighted 0.5, keeps the fit defined when the
    input is empty or contains a single class.
    """
    weighted_examples = examples.groupBy(*examples.columns).agg(
        F.count("*").cast("double").alias("weight")
    )
    prior = create_literal_df(
        examples.sparkSession,
        [(False, 0.5), (True, 0.5)],
        f"{label_col} boolean, weight double",
    )
    train_df = vectorize(union_by_name([weighted_examples, prior])).select(
        "features", F.col(label_col).cast("double").alias("label"), "weight"
    )
    return LogisticRegression(
        weightCol="weight", regParam=penalty, family="binomial", tol=1e-4
    ).fit(train_df)


def with_probability(
    model: LogisticRegressionModel, features_df: DataFrame
) -> DataFrame:
    """Score the rows, setting ``probability`` to the predicted probability of the positive class."""
    return model.transform(features_df).withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )


def classifier_quality(predictions: DataFrame, label_col: str) -> dict:
    """Compute ROC AUC and calibration metrics for ``probability``. AUC is None unless both classes are present."""
    labelled = predictions.select(
        F.col(label_col).cast("double").alias("label"), "probability"
    )
    row_count, positive_rate, mean_probability = labelled.agg(
        F.count("*"), F.avg("label"), F.avg("probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labelled) if positive_rate and positive_rate < 1 else None
    return {
        "rows": row_count,
        "actual_share": positive_rate,
        "mean_probability": mean_probability,
        "area_under_roc": auc,
    }


def save_report(spark: SparkSession, model_dir: str, metrics: Mapping) -> None:
    """Log a model's evaluation metrics and write them to ``model_dir``."""
    log.info("quality of the model in %s: %s", model_dir, metrics)
    Folder(spark, model_dir).write_text(REPORT_FILE, json.dumps(metrics, indent=2))


def load_report(spark: SparkSession, model_dir: str) -> dict:
    """Load the evaluation metrics saved with a model."""
    return json.loads(Folder(spark, model_dir).read_text(REPORT_FILE))
