"""Connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.sources.scratch import materialize


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until the graph is a star forest. Neither step adds edges, and a chain of n nodes takes
    about log n iterations, compared with n for label propagation. Each iteration is written to shared storage.
    """
    oriented_df = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    graph_df = materialize(oriented_df.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(graph_df):
        graph_df = materialize(_small_star(_large_star(graph_df)))
    return graph_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints_df = edges.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "is_high"
        )
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("more"))
        .filter("more")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    symmetric_df = edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    with_min_df = with_group_aggregates(
        symmetric_df,
        "node",
        "neighbour",
        smallest=(F.min, F.least("node", "neighbour")),
    )
    return with_min_df.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"),
        F.col("smallest").alias("low"),
        F.col("node").alias("via"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    with_min_df = with_group_aggregates(edges, "high", "via", smallest=(F.min, "low"))
    is_min_neighbor = F.col("low") == F.col("smallest")
    relinked_df = with_min_df.select(
        F.when(is_min_neighbor, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("smallest").alias("low"),
    )
    return relinked_df.distinct()
