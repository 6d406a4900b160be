"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. Nulls sort before all other values."""
    return top_n_per_key(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1
    ).drop("_rank")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Nulls sort before all other values."""
    return top_n_per_key(
        df, keys, [F.asc_nulls_first(name) for name in order_by], 1
    ).drop("_rank")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank: str = "_rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in the column named by ``rank``.

    Spark applies the limit before and after the shuffle (``WindowGroupLimit``), so even a skewed key
    shuffles at most ``n`` rows from each input partition.
    """
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank) <= n)
