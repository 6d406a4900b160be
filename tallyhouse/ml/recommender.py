"""Recommend products that a user has not purchased yet.

The model is a small set of latent factors (``tastes``), each a distribution over the whole catalogue. Factors are
seeded from the best sellers and fitted by alternating two averages: user weights from the products purchased,
and product weights from the users who purchased them. Each step is one join and one aggregation, so training
is linear in the number of purchases and needs no per-user self-join. Initialisation is deterministic, so the
same history produces the same model.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.ml.training import save_report
from tallyhouse.models.lines import explode_order_lines
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.timeline import with_row_number
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# Baseline weight of popularity in each factor, and of each factor for each user. Keeps all scores positive.
SMOOTHING = 1e-3

# Number of salt buckets used to spread the users joining on each top rank across tasks.
CANDIDATE_REPLICAS = 256


def fit_latent_factors(
    purchases: DataFrame, tastes: int = 12, num_iterations: int = 2
) -> DataFrame:
    """Fit the model on distinct ``(user_id, product_id)`` pairs and return each product's per-factor ``shares``."""
    best_sellers = (
        purchases.groupBy("product_id")
        .count()
        .orderBy(F.desc("count"), "product_id")
        .limit(tastes)
    )
    seeds = [row.product_id for row in best_sellers.collect()] or [None]
    is_seed = F.array(*[F.col("product_id") == seed for seed in seeds])
    affinities = purchases.withColumn("affinity", is_seed.cast("array<double>"))
    for _ in range(num_iterations):
        # A user's influence grows only as the square root of their purchase count, so shared accounts don't dilute factors.
        vote_weights = F.transform("leaning", lambda weight: weight / F.sqrt("bought"))
        user_factors = _aggregate_user_affinities(affinities, len(seeds)).withColumn(
            "leaning", _square_and_normalize(F.col("leaning"))
        )
        model = _normalize_votes(
            purchases.join(
                materialize(user_factors.select("user_id", vote_weights.alias("say"))),
                "user_id",
            ),
            len(seeds),
        )
        affinities = _with_affinity(purchases, model)
    return model


def fit_popularity_baseline(purchases: DataFrame) -> DataFrame:
    """Fit a single-factor baseline in which a product's share is proportional to its number of buyers."""
    return _normalize_votes(purchases.withColumn("say", F.array(F.lit(1.0))), 1)


def recommend(purchases: DataFrame, model: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products for each user.

    A product's score is the maximum, across factors, of its share times the user's factor weight. The result is
    exact without scoring the whole catalogue: for a user with n purchased products, any factor's top n + ``count``
    include ``count`` unpurchased ones, so only those are scored, regardless of ties.
    """
    unpurchased = (
        candidates(purchases, model, count)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_n_per_key(
        unpurchased,
        ["user_id"],
        [F.desc("score"), F.asc("product_id")],
        count,
        rank="rec_rank",
    )
    return top_products.select("user_id", "rec_rank", "product_id", "score")


def candidates(purchases: DataFrame, model: DataFrame, count: int) -> DataFrame:
    """Generate ``(user_id, product_id, score)`` candidates from each factor's top n + ``count`` products.

    Here n is the number of products the user has purchased. Every user joins on the top ranks, so the join is
    salted to avoid skew: each rank is replicated and each user joins one replica.
    """
    factor_count_row = model.select(F.size("shares")).first()
    shares = model.select("product_id", F.posexplode("shares").alias("taste", "share"))
    ranked = with_row_number(
        shares.withColumn("rarity", -F.col("share")),
        "taste",
        ["rarity", "product_id"],
        "place",
    )
    products_by_factor = F.sort_array(
        F.collect_list(F.struct("taste", "product_id", "share"))
    ).alias("offers")

    # At most 1/k of users have k times the mean purchase count, so deeper ranks need fewer salt buckets.
    num_salts = F.ceil(
        CANDIDATE_REPLICAS / F.greatest(F.col("place") - count, F.lit(1))
    )
    salted_products = (
        ranked.groupBy("place")
        .agg(products_by_factor)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    salted_users = (
        _aggregate_user_affinities(
            _with_affinity(purchases, model),
            factor_count_row[0] if factor_count_row else 1,
        )
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("bought") + count)))
        .withColumn("copy", F.pmod(F.xxhash64("user_id"), num_salts))
    )
    joined = salted_users.join(salted_products, ["place", "copy"]).select(
        "user_id", "leaning", F.inline("offers")
    )
    return joined.select(
        "user_id",
        "product_id",
        (F.get("leaning", "taste") * F.col("share")).alias("score"),
    )


def score(purchases: DataFrame, model_dir: str) -> DataFrame:
    """Run ``recommend`` with the model saved in ``model_dir``."""
    return recommend(
        purchases, purchases.sparkSession.read.parquet(f"{model_dir}/model")
    )


def train(completed_orders: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on purchases before the cutoff, save the model, evaluate it on the rest and return recommendations.

    A user is evaluated if they later buy a known product for the first time, and is a hit if one was recommended.
    """
    spark = completed_orders.sparkSession
    lines = explode_order_lines(completed_orders).dropna(
        subset=["product_id", "order_date"]
    )
    is_training = (F.min("order_date") < cutoff).alias("is_past")
    first_purchases = materialize(
        lines.groupBy("user_id", "product_id").agg(is_training)
    )
    train_df = first_purchases.filter("is_past").drop("is_past")
    holdout_df = first_purchases.filter("NOT is_past")

    def count_hits(recommendations: DataFrame) -> int:
        return _distinct_users(
            holdout_df.join(recommendations, ["user_id", "product_id"])
        ).count()

    def fit_and_score() -> DataFrame:
        fit_latent_factors(train_df).write.parquet(f"{model_dir}/model")
        return materialize(score(train_df, model_dir))

    def evaluate_baseline() -> tuple[int, int]:
        baseline = fit_popularity_baseline(train_df)
        eval_users = _distinct_users(holdout_df.join(baseline, "product_id")).join(
            _distinct_users(train_df), "user_id"
        )
        return eval_users.count(), count_hits(recommend(train_df, baseline))

    results = run_concurrently(
        spark, {"learn": fit_and_score, "baseline": evaluate_baseline}
    )
    recommendations, (num_eval_users, baseline_hits) = (
        results["learn"],
        results["baseline"],
    )
    model_hits = count_hits(recommendations)
    metrics = {
        "judged_users": num_eval_users,
        "hits": model_hits,
        "best_seller_hits": baseline_hits,
    }
    if num_eval_users:
        metrics |= {
            "hit_rate": model_hits / num_eval_users,
            "best_seller_hit_rate": baseline_hits / num_eval_users,
        }
    save_report(spark, model_dir, metrics)
    return recommendations


def _distinct_users(rows: DataFrame) -> DataFrame:
    return rows.select("user_id").distinct()


def _with_affinity(purchases: DataFrame, model: DataFrame) -> DataFrame:
    return purchases.join(
        model.select(
            "product_id", _square_and_normalize(F.col("shares")).alias("affinity")
        ),
        "product_id",
    )


def _aggregate_user_affinities(affinities: DataFrame, tastes: int) -> DataFrame:
    """Compute each user's product count and mean affinity to each factor."""
    mean_affinities = F.array(
        *[
            _round_for_stable_ties(F.avg(F.col("affinity")[factor]) + SMOOTHING)
            for factor in range(tastes)
        ]
    )
    return affinities.groupBy("user_id").agg(
        F.count("*").alias("bought"), mean_affinities.alias("leaning")
    )


def _normalize_votes(votes: DataFrame, tastes: int) -> DataFrame:
    """Sum the weighted votes per product and normalise them so that each factor's shares sum to 1."""
    weights = F.array(
        *[
            F.sum(F.col("say")[factor]) + SMOOTHING * F.count("*")
            for factor in range(tastes)
        ]
    )
    product_weights = materialize(
        votes.groupBy("product_id").agg(weights.alias("weights"))
    )
    totals = product_weights.agg(
        *[F.sum(F.col("weights")[factor]) for factor in range(tastes)]
    ).first()
    shares = [
        _round_for_stable_ties(F.col("weights")[factor] / (total or 1.0))
        for factor, total in enumerate(totals)
    ]
    return product_weights.select("product_id", F.array(*shares).alias("shares"))


def _square_and_normalize(weights: Column) -> Column:
    """Square positive weights and normalise them to sum to 1, which amplifies the largest."""
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, weight: acc + weight * weight,
        lambda total: F.transform(weights, lambda weight: weight * weight / total),
    )


def _round_for_stable_ties(value: Column) -> Column:
    """Round to float precision, since the last digits depend on summation order and would break ties randomly."""
    return value.cast("float").cast("double")
