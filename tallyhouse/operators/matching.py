"""Filter large tables by key, using Bloom filters to avoid shuffling unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size. The false positive rate is
# about 3% at 16 million keys. Beyond that, more rows are shuffled but the result is unchanged.
FILTER_WORDS = 1 << 21
BITS_PER_KEY = 4


def matching(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys occur in ``lookup_df``, using a Bloom filter and then an exact null-safe semi join."""
    join_key = F.struct(*keys)
    lookup_key = F.col("_wanted")
    lookup_df = materialize(lookup_df.select(join_key.alias("_wanted")).distinct())
    bloom_df = _build_bloom_filter(lookup_df.select(F.xxhash64(lookup_key)))
    return df.join(bloom_df, _might_contain(keys), "left_semi").join(
        lookup_df, join_key == lookup_key, "left_semi"
    )


def null_safe_anti_join(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys do not occur in ``exclude_df``, treating nulls as equal."""
    join_key = F.struct(*keys)
    return df.join(
        exclude_df.select(join_key.alias("_unwanted")),
        join_key == F.col("_unwanted"),
        "left_anti",
    )


def split_candidate_matches(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a ``(lookup_df, keys)`` pair and rows that definitely match none.

    ``df`` is not shuffled. Each output scans it, and only the first needs an exact join.
    """
    return _split_by_bloom_filter(
        df, [(lookup_df.select(_hash(keys)), keys) for lookup_df, keys in lookups]
    )


def split_candidate_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows with definitely unique keys, treating nulls as equal.

    Only key hashes are shuffled. ``df`` is scanned for the hashes and for each output, so it should be materialized.
    """
    counts_df = df.groupBy(_hash(keys).alias("_hash")).count()
    return _split_by_bloom_filter(
        df, [(materialize(counts_df.filter(F.col("count") > 1).select("_hash")), keys)]
    )


def _split_by_bloom_filter(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]]
) -> tuple[DataFrame, DataFrame]:
    flagged_df = df.withColumn("_hit", F.lit(False))
    is_candidate = F.col("_hit")
    for hashes_df, keys in lookups:
        probed_df = flagged_df.join(
            _build_bloom_filter(hashes_df), _might_contain(keys), "left"
        )
        flagged_df = probed_df.withColumn(
            "_hit", is_candidate | F.col("_word").isNotNull()
        ).drop("_word", "_bits")
    return flagged_df.filter(is_candidate).drop("_hit"), flagged_df.filter(
        ~is_candidate
    ).drop("_hit")


def _build_bloom_filter(hashes_df: DataFrame) -> DataFrame:
    key_hash = F.col("_hash")
    by_word = hashes_df.toDF("_hash").groupBy(_word(key_hash).alias("_word"))
    return F.broadcast(by_word.agg(F.bit_or(_bits(key_hash)).alias("_bits")))


def _might_contain(keys: Sequence[str]) -> Column:
    key_hash = _hash(keys)
    return (_word(key_hash) == F.col("_word")) & (
        _bits(key_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
    )


def _hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.struct(*keys))


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(FILTER_WORDS))


def _bits(key_hash: Column) -> Column:
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return mask
