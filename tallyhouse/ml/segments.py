"""Customer segmentation by clustering on recency, frequency and monetary value (RFM), an alternative to fixed tiers."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ml.training import save_report
from tallyhouse.sources.scratch import materialize_with_metric


def score(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Assign each RFM profile to its nearest ``cluster`` using the model saved in ``model_dir``."""
    model = PipelineModel.load(f"{model_dir}/model")
    return model.transform(_with_feature_vector(profiles)).select(
        *profiles.columns, "cluster"
    )


def train(
    profiles: DataFrame, model_dir: str, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Fit k-means on RFM profiles, save the scaler and centroids, and assign each customer a cluster.

    With fewer than two distinct profiles, training is skipped: all get cluster 0 and no model is saved.
    """
    rfm = F.struct("recency_days", "frequency", "monetary")
    profiles, has_distinct_profiles = materialize_with_metric(
        profiles, F.min(rfm) != F.max(rfm)
    )
    if not has_distinct_profiles:
        return profiles.withColumn("cluster", F.lit(0))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        ),
    ]
    model = Pipeline(stages=stages).fit(_with_feature_vector(profiles))
    model.save(f"{model_dir}/model")
    summary = model.stages[-1].summary
    metrics = {"iterations": summary.numIter, "squared_distances": summary.trainingCost}
    save_report(profiles.sparkSession, model_dir, metrics)
    return score(profiles, model_dir)


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    features = F.array(
        F.col("recency_days").cast("double"), F.log("frequency"), F.log("monetary")
    )
    return profiles.withColumn("point", array_to_vector(features))
