"""Mix sources to target weights by capped water-filling, using only built-in DataFrame operations."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import replicate_rows, checkpoint_reliably
from tallyhouse.llm.words import word_count
from tallyhouse.operators.dedup import keep_first

# Each source is sampled in random order, with its cumulative word count computed in 2 ** SLICE_BITS separate slices.
SLICE_BITS = 12

WeightingStrategy = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up weights by source name. Unlisted and null sources get ``default_weight``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *[
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            ]
        )
        return sources.withColumn(
            "weight",
            F.coalesce(
                F.try_element_at(weight_map, "source"), F.lit(float(default_weight))
            ),
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns weights round-robin to sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_order = F.col("source").asc_nulls_last()
        partitioned = checkpoint_reliably(
            sources.repartitionByRange(sort_order).withColumn(
                "range", F.spark_partition_id()
            )
        )
        partition_sizes = dict(partitioned.groupBy("range").count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
        rank = F.lit(list(offsets))[F.col("range")] + F.row_number().over(
            Window.partitionBy("range").orderBy(sort_order)
        )
        return partitioned.withColumn(
            "weight", F.lit(list(map(float, weights)))[(rank - 1) % len(weights)]
        ).drop("range")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: WeightingStrategy,
    epochs: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Return each row's sampling plan: ``doc_id, source, size, source_size, target, copies, taken``. Sizes are in words.

    A budget of ``epochs`` times the total word count is allocated to sources by weight, capped at ``max_epochs``
    per source; see ``source_targets``. Each document is repeated once per full epoch in its source's target. The
    remainder is filled by sampling documents in a seeded order, so a source deviates from its target by at most
    half of its longest document. Texts are never truncated, and the result is independent of partitioning.

    A null text has size 0, null sources form one source, and a null ``doc_id`` gets no special handling. Duplicate
    rows are counted and sampled individually. Other columns are ignored, and empty input returns no rows.
    """
    plan = _build_sampling_plan(
        docs.select(*_document_size_columns(), F.lit(0).alias("variant")),
        weighting,
        epochs,
        max_epochs,
        seed,
    )
    plan = replicate_rows(plan, "rows", most=plan.agg(F.max("rows")).first()[0])
    copies = F.col("whole") + (F.col("copy") < F.col("drawn")).cast("long")
    sample_cols = {"copies": copies, "taken": copies * F.col("size")}
    return plan.withColumns(sample_cols).select(
        "doc_id", "source", "size", "source_size", "target", *sample_cols
    )


def mix(
    docs: DataFrame,
    weighting: WeightingStrategy,
    epochs: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed dataset by replicating each row according to ``plan_mix``, preserving all columns."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).alias("variant")
    join_keys = ["id_hash", "variant"]
    rows = docs.select(*_document_size_columns(), row_hash, F.struct("*").alias("row"))
    plan = _build_sampling_plan(rows, weighting, epochs, max_epochs, seed)
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    copy_counts = plan.select(
        id_hash,
        "variant",
        (F.col("whole") * F.col("rows") + F.col("drawn")).alias("times"),
    )
    # The join reuses this shuffle, which it would not do with a struct join key.
    deduplicated = keep_first(
        rows.select(id_hash, "variant", "row"), join_keys, join_keys
    )
    return replicate_rows(
        deduplicated.join(copy_counts, join_keys),
        "times",
        most=copy_counts.agg(F.max("times")).first()[0],
    ).select("row.*")


def source_targets(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to ``sources``, which has one row per source with ``source_size`` and ``weight``.

    The water-filling level, in words per unit of weight, is raised until the budget is allocated. Sources that would
    exceed ``max_epochs`` are capped and their excess is redistributed by weight, until no more reach the cap.
    If all sources are capped, the remaining budget is unused. Each iteration runs one small aggregation.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * float(epochs) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _document_size_columns() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count("text").alias("size"),
    ]


def _build_sampling_plan(
    doc_sizes: DataFrame,
    weighting: WeightingStrategy,
    epochs: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return one row per group of ``rows`` duplicates. Each gets ``whole`` copies, and ``drawn`` of them get one more."""
    doc_counts = checkpoint_reliably(
        doc_sizes.groupBy("doc_id", "source", "size", "variant").agg(
            F.count("*").alias("rows")
        )
    )
    total_words = F.col("size") * F.col("rows")
    sources = doc_counts.groupBy("source").agg(F.sum(total_words).alias("source_size"))
    targets = source_targets(
        checkpoint_reliably(weighting(sources)), epochs, max_epochs
    )

    # Wrap the source in an array to make it a null-safe join key.
    source_key = F.array("source").alias("group")
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "size")
    keyed_docs = doc_counts.select(
        "*",
        source_key,
        sample_key.alias("lot"),
        F.shiftright(sample_key, 64 - SLICE_BITS).alias("slice"),
    )
    source_window = Window.partitionBy("group").orderBy("slice")
    slice_offsets = (
        keyed_docs.groupBy("group", "slice")
        .agg(F.sum(total_words).alias("words"))
        .select(
            "group",
            "slice",
            (F.sum("words").over(source_window) - F.col("words")).alias("before_slice"),
        )
        .join(targets.select(source_key, "source_size", "target"), "group")
    )

    slice_window = Window.partitionBy("group", "slice").orderBy(
        "lot", "doc_id", "size", "variant"
    )
    preceding_words = (
        F.col("before_slice") + F.sum(total_words).over(slice_window) - total_words
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_words = (
        F.col("target") - full_epochs * F.col("source_size") - preceding_words
    )
    extra_copies = F.least(
        F.greatest(
            F.round(F.try_divide(remaining_words, "size")).cast("long"), F.lit(0)
        ),
        "rows",
    )
    return checkpoint_reliably(
        keyed_docs.join(slice_offsets, ["group", "slice"]).withColumns(
            {"whole": full_epochs, "drawn": extra_copies}
        )
    )
