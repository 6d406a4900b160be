"""Shared Spark utilities for the operators: batched text UDFs, checkpointing, document keys and sampling."""

import ctypes
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Ragged, run_offsets
from tallyhouse.session import temporarily
from tallyhouse.sources.scratch import materialize

MEGABYTE = 1 << 20
# Per-row overhead counted towards the block size, which bounds the row count in blocks of very short texts.
ROW_BYTES = 128

STEP_SETTINGS = {
    # Nothing reads a step's shuffle files once its result is written, so they need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A retried task may receive rows in a different order and form different blocks; if so, rerun downstream stages.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

KEY_COLUMNS = ("key_id", "key_text")


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory so that it survives executor loss."""
    with temporarily(rows.sparkSession, STEP_SETTINGS):
        return materialize(rows)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def with_document_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text``, the ``KEY_COLUMNS`` and any extra columns.

    The key columns are never null and distinguish texts that share an id.
    """
    doc_id = F.col("doc_id").cast("long")
    text = sanitize_text()
    key_cols = [
        F.coalesce(doc_id, F.xxhash64(text)).alias("key_id"),
        F.hash(text).alias("key_text"),
    ]
    return docs.select(
        doc_id.alias("doc_id"), text.alias("text"), *key_cols, *extra_cols
    )


def block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``block_bytes`` of text each. Texts are never split."""
    byte_offsets = Ragged.of_bytes(texts).starts + ROW_BYTES * np.arange(len(texts))
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(byte_offsets // block_bytes))
    )


def map_text_blocks(
    compute: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    block_bytes: int = 2 * MEGABYTE,
) -> Column:
    """Apply ``compute`` to blocks of texts, producing one value per text. Nulls are passed as empty strings."""

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in block_slices(texts, block_bytes):
                yield compute(texts[block_slice])
        release_memory()

    return process_batches(sanitize_text(text))


def map_row_blocks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Apply ``compute``, which returns a dict of output columns, to blocks of rows with a ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in block_slices(batch["text"], block_bytes):
                yield pa.record_batch(compute(batch[block_slice]))
        release_memory()

    return rows.mapInArrow(process_batches, schema)


def per_shard(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``compute`` to each ``shard`` as a single batch. The caller must bound the shard size."""

    def process_shard(shard: pa.Table) -> pa.Table:
        return pa.table(compute(shard.combine_chunks().to_batches()[0]))

    return rows.groupBy("shard").applyInArrow(process_shard, schema)


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks, and allocators would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def shard_count(total: int | None, per_shard_limit: int) -> int:
    """Return the number of shards needed for ``total`` units to average at most ``per_shard_limit`` per shard."""
    return max(1, -(-(total or 0) // per_shard_limit))


def replicate_rows(
    rows: DataFrame, count_col: str, most: int | None, chunk_size: int = 1 << 16
) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``copy`` index.

    ``most`` is the maximum of ``count_col``. If it exceeds ``chunk_size``, chunks of copies are repartitioned
    so that one task does not have to generate them all.
    """
    count = F.col(count_col)
    chunks = rows.filter(count > 0).withColumn(
        "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk_size)))
    )
    if (most or 0) > chunk_size:
        chunks = chunks.repartition(shuffle_partitions(rows))
    copy_indices = F.sequence(
        F.col("first"), F.least(count, F.col("first") + chunk_size) - 1
    )
    return chunks.withColumn("copy", F.explode(copy_indices)).drop("first")


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def bounded_sample(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` rows by a seeded hash of their values, so the result is independent of partitioning."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1 << 52)) / (
        1 << 52
    )
    # Pre-filter so that each task does not send its own ``limit`` rows.
    return (
        rows.filter(sample_key < 2 * limit / max(1, rows.count()))
        .orderBy(sample_key)
        .limit(limit)
    )
