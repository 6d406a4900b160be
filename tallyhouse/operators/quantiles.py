"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    also: Mapping[str, Column] | None = None,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute ``value_count``, the named quantiles and any extra aggregates in ``also`` for each group.

    Uses the nearest-rank method: quantile q of n sorted values is the value at 1-based rank ceil(q * n).
    Rows with a null value are excluded.

    Spark's exact percentile holds all of a group's values in one task. Here, a first pass finds lower and upper
    bounds for each quantile using a sketch with bounded rank error. A second pass counts the values below the
    lower bound and sorts only the distinct values within the bounds, about ``4 / accuracy`` of the group
    regardless of the distribution.
    """
    also = dict(also or {})
    keyed_df = df.filter(F.col(value_col).isNotNull()).withColumn(
        "_group", F.struct(*group_cols)
    )
    numeric_value = F.col(value_col).cast("double")

    margin = 2 / accuracy
    probabilities = [
        min(1.0, max(0.0, float(q) + sign * margin))
        for q in quantiles.values()
        for sign in (-1, 1)
    ]
    summary_df = keyed_df.groupBy("_group").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(numeric_value, probabilities, accuracy).alias("_edges"),
        *[aggregate.alias(name) for name, aggregate in also.items()],
    )
    quantile_bounds = [
        F.struct(
            F.lit(name).alias("_name"),
            _position(q, F.col("value_count")).alias("_position"),
            F.col("_edges")[2 * index].alias("_low"),
            F.col("_edges")[2 * index + 1].alias("_high"),
        )
        for index, (name, q) in enumerate(quantiles.items())
    ]
    summary_cols = ["_group", "value_count", *also]
    bounds_df = materialize(
        summary_df.select(*summary_cols, F.inline(F.array(*quantile_bounds)))
    )

    # Values below the lower bound are grouped into a single null candidate, which sorts first.
    candidates_df = (
        keyed_df.select("_group", value_col)
        .join(bounds_df, "_group")
        .filter(numeric_value <= F.col("_high"))
        .groupBy(
            *summary_cols,
            "_name",
            "_position",
            F.when(numeric_value >= F.col("_low"), F.col(value_col)).alias(
                "_candidate"
            ),
        )
        .agg(F.count("*").alias("_rows"))
    )
    rank = F.sum("_rows").over(
        Window.partitionBy("_group", "_name").orderBy("_candidate")
    )
    return (
        candidates_df.withColumn("_rank", rank)
        .filter(F.col("_rank") >= F.col("_position"))
        .groupBy(*summary_cols)
        .agg(
            *[
                F.min(F.when(F.col("_name") == name, F.col("_candidate"))).alias(name)
                for name in quantiles
            ]
        )
        .select("_group.*", "value_count", *quantiles, *also)
    )


def _position(quantile: Fraction, count: Column) -> Column:
    numerator, denominator = quantile.as_integer_ratio()
    nearest_rank = F.call_function(
        "div", count * numerator + (denominator - 1), F.lit(denominator)
    )
    return F.greatest(nearest_rank, F.lit(1))
