"""Add group-level aggregates to each row without shuffling a whole group to one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

NUM_SHARDS = 4096


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_col: ColumnOrName,
    **aggregates: tuple[Callable[..., Column], ColumnOrName]
) -> DataFrame:
    """Add per-key aggregates to each row, like a window partitioned by ``key``. Null keys get null aggregates.

    Each aggregate is ``(function, value)``, where the function can merge partial results, as ``min``, ``max``
    and ``sum`` can. Rows are partially aggregated before the shuffle. The join back is salted by ``salt_col``,
    which should vary within a key, and the aggregates are replicated to each shard. ``df`` is read twice.
    """
    salted_df = df.withColumn("_shard", F.pmod(F.xxhash64(salt_col), F.lit(NUM_SHARDS)))
    agg_exprs = [
        agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()
    ]
    agg_df = salted_df.groupBy(key).agg(
        *agg_exprs, F.collect_set("_shard").alias("_shard")
    )
    return salted_df.join(
        agg_df.withColumn("_shard", F.explode("_shard")), [key, "_shard"], "left"
    ).drop("_shard")
