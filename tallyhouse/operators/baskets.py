"""Market basket analysis: exact co-occurrence counts for frequent item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.sources.scratch import materialize, materialize_with_metric

SMALL_BASKET_THRESHOLD = 32


def find_frequent_pairs(
    baskets: DataFrame, min_support: int, size_threshold: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Return the item pairs that occur in at least ``min_support`` rows of ``(basket_id, items)``.

    The output has ``item_a < item_b``, the number of baskets containing the pair and each item (``pair_baskets``,
    ``baskets_a``, ``baskets_b``) and the number of non-empty baskets (``all_baskets``). Null and duplicate items
    are ignored.

    Small baskets generate all their pairs, at most ``size_threshold / 2`` per item. That would be quadratic for
    bulk orders, so each item is deferred in the ``min_support - 1`` largest of its large baskets, and two deferred
    items are never paired. A frequent pair occurs in too many baskets to be deferred in all of them, so it is
    generated at least once. Its count is then completed by intersecting the two items' short lists of deferred
    baskets. No basket is truncated, and the very largest baskets generate no pairs at all.
    """
    baskets_df = baskets.select(
        "basket_id",
        F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items"),
    )
    baskets_df = baskets_df.withColumn("size", F.size("items")).filter(
        F.col("size") > 0
    )
    baskets_df, basket_count = materialize_with_metric(baskets_df, F.count("*"))

    large_baskets_df = baskets_df.filter(F.col("size") > size_threshold)
    exploded_df = large_baskets_df.select(
        "basket_id", "size", F.posexplode("items").alias("position", "item")
    )
    deferred_df = top_n_per_key(
        exploded_df, ["item"], [F.desc("size"), F.asc("basket_id")], min_support - 1
    )
    frequent_items_df = materialize(
        baskets_df.select(F.explode("items").alias("item"))
        .unionByName(deferred_df.select("item", "basket_id"), allowMissingColumns=True)
        .groupBy("item")
        .agg(
            F.count_if(F.col("basket_id").isNull()).alias("baskets"),
            F.collect_list("basket_id").alias("rests_in"),
        )
        .filter(F.col("baskets") >= min_support)
    )

    pairs_df = _generate_small_basket_pairs(
        baskets_df.filter(F.col("size") <= size_threshold)
    )
    pairs_df = pairs_df.unionByName(
        _generate_large_basket_pairs(
            exploded_df.join(frequent_items_df, "item"), size_threshold
        )
    )
    deferred_count = F.size(F.array_intersect("rests_in_a", "rests_in_b"))
    return (
        pairs_df.groupBy("item_a", "item_b")
        .agg(F.count("*").alias("listed"))
        .join(frequent_items_df.toDF("item_a", "baskets_a", "rests_in_a"), "item_a")
        .join(frequent_items_df.toDF("item_b", "baskets_b", "rests_in_b"), "item_b")
        .select(
            "item_a",
            "item_b",
            (F.col("listed") + deferred_count).alias("pair_baskets"),
            "baskets_a",
            "baskets_b",
        )
        .filter(F.col("pair_baskets") >= min_support)
        .withColumn("all_baskets", F.lit(basket_count).cast("bigint"))
    )


def _generate_small_basket_pairs(baskets_df: DataFrame) -> DataFrame:
    exploded_df = baskets_df.select(
        "items", "size", F.posexplode("items").alias("position", "item_a")
    )
    return exploded_df.select(
        "item_a",
        F.explode(F.slice("items", F.col("position") + 2, F.col("size"))).alias(
            "item_b"
        ),
    )


def _generate_large_basket_pairs(items_df: DataFrame, block_size: int) -> DataFrame:
    """Pair each non-deferred item with the rest of its basket, joining by block to spread a basket across tasks."""
    items_df = items_df.withColumn(
        "rests", F.array_contains("rests_in", F.col("basket_id"))
    )
    block_ids = F.explode(
        F.sequence(F.lit(0), F.floor((F.col("size") - 1) / block_size))
    )
    left_df = items_df.filter("NOT rests").select(
        "basket_id", F.col("item").alias("seeker"), block_ids.alias("block")
    )
    right_df = items_df.select(
        "basket_id",
        "item",
        "rests",
        F.floor(F.col("position") / block_size).alias("block"),
    )
    return (
        left_df.join(right_df, ["basket_id", "block"])
        .filter(F.col("rests") | (F.col("seeker") < F.col("item")))
        .select(
            F.least("seeker", "item").alias("item_a"),
            F.greatest("seeker", "item").alias("item_b"),
        )
    )
