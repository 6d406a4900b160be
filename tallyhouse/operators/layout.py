"""File compaction and Z-order clustering for faster scans. Row contents are unchanged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.session import TIMESTAMP_PUSHDOWN_CONF, temporarily
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Clustering assigns each value to one of 2 ** RANK_BITS equal-frequency ranges, estimated from SAMPLE_ROWS rows.
RANK_BITS = 10
SAMPLE_ROWS = 20_000


def summarize_files(table: Table) -> DataFrame:
    """Return ``(partition, files, bytes, rows)`` for each partition, excluding empty files."""
    if not table.partitions():
        return create_literal_df(
            table.spark,
            [],
            "partition array<string>, files bigint, bytes bigint, rows bigint",
        )
    return _count_files_per_partition(table.read(), _partition(table))


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions that have more files than their size requires, and return the number of rows rewritten.

    Each output file is written by its own task, so a large partition is rewritten in parallel and one below the
    target size becomes exactly one file. Partitions that are already compact are skipped.
    """
    plan, num_tasks = [], 0
    for partition, file_count, size_bytes, _ in summarize_files(table).collect():
        target_file_count = math.ceil(size_bytes / target_file_bytes)
        if file_count > target_file_count:
            plan.append((partition, num_tasks, target_file_count))
            num_tasks += target_file_count
    if not plan:
        return 0

    df = table.read(tuple(partition) for partition, _, _ in plan)
    tagged_df = df.select(
        "*", _partition(table).alias("_partition"), _row_hash().alias("_hash")
    )
    plan_df = create_literal_df(
        table.spark, plan, "_planned array<string>, _first_task int, _files int"
    )
    task_id = (F.col("_first_task") + F.pmod("_hash", "_files")).cast("int")
    repartitioned_df = tagged_df.join(
        plan_df, F.col("_partition") == F.col("_planned")
    ).repartitionById(num_tasks, task_id)
    return table.replace_partitions(repartitioned_df.select(*df.columns), arranged=True)


def cluster(
    table: Table,
    columns: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
    source: DataFrame | None = None,
) -> int:
    """Rewrite the table in Z-order, so that a filter on any one of ``columns`` can skip most files.

    The Z-order curve uses ranks rather than raw values, so it supports any orderable type and distribution.
    A partitioned table is clustered within each partition. If given, ``source`` must be read from Parquet
    files and replaces the table's contents. Returns the number of rows written.
    """
    if not columns:
        raise ValueError("name at least one column to cluster by")
    if source is None and not table.partitions():
        return 0
    df = table.read() if source is None else source
    size_bytes, row_count = _count_files_per_partition(df, F.lit("all")).select(
        "bytes", "rows"
    ).first() or (0, 0)
    z_order_df = _with_z_order(df.withColumn("_hash", _row_hash()), columns, row_count)

    # Use the row hash as the final tiebreaker so that any number of identical rows can be split across files.
    partition_cols = (
        table.layout().folder_columns().values()
        if table.layout().placing_columns
        else ()
    )
    sort_cols = [*partition_cols, "_position", *columns, "_hash"]
    repartitioned_df = z_order_df.repartitionByRange(
        max(min_files, math.ceil(size_bytes / target_file_bytes)), *sort_cols
    )
    with temporarily(table.spark, TIMESTAMP_PUSHDOWN_CONF):
        return table.overwrite(
            repartitioned_df.sortWithinPartitions(*sort_cols).select(*df.columns),
            arranged=True,
        )


def _with_z_order(df: DataFrame, columns: Sequence[str], row_count: int) -> DataFrame:
    """Add the Z-value as ``_position`` by interleaving the bits of the columns' ranks."""
    num_bits = min(RANK_BITS, 62 // len(columns))
    sample_df = df.select(*columns).sample(
        SAMPLE_ROWS / max(row_count, SAMPLE_ROWS), seed=0
    )
    bounds_df = materialize(_compute_range_bounds(sample_df, 2**num_bits))

    ranked_df = df.withColumn("_position", F.lit(0).cast("bigint"))
    for name in columns:
        ranked_df = ranked_df.withColumns(
            {
                f"_bounds_{name}": bounds_df.select(name).scalar(),
                f"_rank_{name}": F.lit(0),
            }
        )
    # Binary search over the bounds yields each rank's bits most significant first, which is the interleaving order.
    for bit in reversed(range(num_bits)):
        for name in columns:
            rank = F.col(f"_rank_{name}")
            z_value = F.col("_position")
            is_set = F.when(
                F.col(name) >= F.get(f"_bounds_{name}", rank + 2**bit), 1
            ).otherwise(0)
            ranked_df = ranked_df.withColumns(
                {
                    f"_rank_{name}": rank + is_set * 2**bit,
                    "_position": z_value * 2 + is_set,
                }
            )
    return ranked_df.select(*df.columns, "_position")


def _compute_range_bounds(sample_df: DataFrame, num_ranges: int) -> DataFrame:
    """Return a single row with each column's lower bounds for approximately equal-frequency ranges."""
    sorted_df = sample_df.agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in sample_df.columns]
    )

    def get_lower_bounds(values: Column) -> Column:
        indices = F.sequence(F.lit(0), F.lit(num_ranges - 1))
        return F.transform(
            indices,
            lambda i: F.get(
                values, F.floor(i * F.size(values) / num_ranges).cast("int")
            ),
        )

    return sorted_df.select(
        *[get_lower_bounds(F.col(name)).alias(name) for name in sample_df.columns]
    )


def _count_files_per_partition(df: DataFrame, partition: Column) -> DataFrame:
    by_file = df.groupBy(
        partition.alias("partition"), "_metadata.file_path", "_metadata.file_size"
    )
    agg_exprs = [
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    ]
    return by_file.count().groupBy("partition").agg(*agg_exprs)


def _partition(table: Table) -> Column:
    return F.array(
        *[value.cast("string") for value in table.layout().folder_columns().values()]
    )


def _row_hash() -> Column:
    """Return a uniform row hash that distinguishes duplicate rows and, unlike ``rand``, is stable across retries."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")
