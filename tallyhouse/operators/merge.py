"""Keyed upserts and incremental refresh of stored tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.matching import (
    matching,
    null_safe_anti_join,
    split_candidate_duplicates,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

# Number of days before a table's latest date that an incremental run recomputes to pick up late-arriving data.
LOOKBACK_DAYS = 3

# Start date for an incremental run when a table has no dates yet.
EARLIEST_DATE = date(2023, 1, 1)

# Column names to copy from the source, or a map from column name to an expression over ``source`` and ``target``.
Assignments = Sequence[str] | Mapping[str, Column]


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in a source batch would make the merge nondeterministic."""


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Assignments | None = None,
    insert: Assignments | None = None,
    update_if: Column | None = None,
    on: Column | None = None,
) -> DataFrame:
    """Return the result of a SQL ``MERGE`` of ``source`` into ``target``. Source keys must be unique.

    Matched rows get the ``update`` columns, including nulls, if ``update_if`` is true. Unmatched source rows are
    inserted with the ``insert`` columns and null elsewhere. Both default to all source columns; key columns are
    always inserted and never updated. Other target rows are unchanged, and null keys never match. Expressions
    use the aliases ``source`` and ``target``. ``on`` replaces key equality with a custom join condition;
    it should include an equality, or Spark has to compare every pair of rows.

    A full outer join would always shuffle the whole target. A left join plus an anti join lets Spark broadcast a
    small enough source, in which case only the target's keys are shuffled.
    """
    updates = {
        name: value
        for name, value in _resolve_assignments(update, source).items()
        if name not in keys
    }
    inserts = {
        **_resolve_assignments(insert, source),
        **_resolve_assignments(keys, source),
    }
    unknown_cols = sorted({*updates, *inserts} - set(target.columns))
    if unknown_cols:
        raise ValueError(f"the target has no column {', '.join(unknown_cols)}")

    target_df = target.alias("target")
    source_df = source.withColumn("_matched", F.lit(True)).alias("source")
    join_condition = (
        [F.col(f"target.{key}") == F.col(f"source.{key}") for key in keys]
        if on is None
        else on
    )
    should_update = (
        F.col("_matched") if update_if is None else F.col("_matched") & update_if
    )

    update_exprs, insert_exprs = [], []
    for field in target.schema.toNullable():
        value = F.col(f"target.{field.name}")
        if field.name in updates:
            value = F.when(
                should_update, updates[field.name].cast(field.dataType)
            ).otherwise(value)
        update_exprs.append(value.alias(field.name))
        insert_exprs.append(
            inserts.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        )
    updated_df = target_df.join(source_df, join_condition, "left").select(*update_exprs)
    return updated_df.union(
        source_df.join(target_df, join_condition, "left_anti").select(*insert_exprs)
    )


def upsert(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    update: Assignments | None = None,
    insert: Assignments | None = None,
    update_if: Column | None = None,
    on: Column | None = None,
) -> int:
    """``merge`` a source into a stored table, creating it if absent, and return the source's row count.

    Raises ``DuplicateKeyError`` before writing if the source has duplicate keys or several source rows match one
    target row. When matching on keys that determine the partition, only the source's partitions are rewritten.
    """
    source = source.persist()
    merge_into = partial(
        merge,
        source=source,
        keys=keys,
        update=update,
        insert=insert,
        update_if=update_if,
        on=on,
    )
    try:
        source_count = _check_unique_and_count(source, keys)
        partition_cols = table.layout().placing_columns
        if not table.exists():
            table.overwrite(
                merge(
                    _first_layout(source, keys, update, insert),
                    source,
                    keys,
                    (),
                    insert,
                )
            )
        elif on is not None:
            _check_no_multiple_matches(table.read(), source, on)
            table.overwrite(merge_into(table.read()))
        elif partition_cols and partition_cols <= set(keys):
            table.replace_partitions(
                merge_into(table.read(table.partitions_of(source)))
            )
        else:
            table.overwrite(merge_into(table.read()))
        return source_count
    finally:
        source.unpersist()


def merge_latest(
    table: Table, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> int:
    """Upsert into a partitioned table, keeping the latest row per key by ``order_by``.

    A key may move between partitions. Its previous partition is found by scanning only the stored keys, and only
    affected partitions are rewritten. Only possible duplicates are shuffled by key. Returns the number of rows
    rewritten.
    """
    source = materialize(source)
    affected_partitions = table.partitions_of(
        union_by_name([matching(table.read(), source, keys), source])
    )
    candidates_df, unique_df = split_candidate_duplicates(
        union_by_name([table.read(affected_partitions), source]), keys
    )
    return table.replace_partitions(
        union_by_name([unique_df, keep_last(candidates_df, keys, order_by)]),
        affected_partitions,
    )


def replace_rows(table: Table, deletes_df: DataFrame, inserts_df: DataFrame) -> int:
    """Delete and insert rows, rewriting only the affected partitions, and return the number of rows rewritten."""
    affected_partitions = table.partitions_of(union_by_name([deletes_df, inserts_df]))
    retained_df = null_safe_anti_join(
        table.read(affected_partitions), deletes_df, deletes_df.columns
    )
    return table.replace_partitions(
        union_by_name([retained_df, inserts_df]), affected_partitions
    )


def lookback_cutoff(
    latest_date: ColumnOrName, lookback_days: int = LOOKBACK_DAYS
) -> Column:
    """Return the start date for incremental reprocessing, or ``EARLIEST_DATE`` if ``latest_date`` is null."""
    return F.coalesce(F.date_sub(latest_date, lookback_days), F.lit(EARLIEST_DATE))


def summarize_lookback(
    df: DataFrame, timestamp_col: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return a single row with the table's ``latest_date``, ``cutoff_date`` and ``rows_from_cutoff``.

    The table is scanned once for daily counts. These are collected in one task, bounded by the number of dates.
    """
    daily_df = df.groupBy(F.to_date(timestamp_col).alias("day")).agg(
        F.count("*").alias("rows")
    )
    summary_df = daily_df.agg(
        F.max("day").alias("latest_date"),
        F.collect_list(F.struct("day", "rows")).alias("days"),
    )
    cutoff = lookback_cutoff("latest_date", lookback_days)
    recent_counts = F.filter("days", lambda x: x["day"] >= cutoff)
    row_count = F.aggregate(
        recent_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x["rows"]
    )
    return summary_df.select(
        "latest_date", cutoff.alias("cutoff_date"), row_count.alias("rows_from_cutoff")
    )


def refresh_recent(
    table: Table,
    date_col: str,
    build: Callable[[str | None], DataFrame],
    lookback_days: int = LOOKBACK_DAYS,
) -> int:
    """Incrementally refresh a table with one row per date, and return the number of rows recomputed.

    ``build(cutoff)`` returns rows dated on or after the cutoff, or all rows for None. The cutoff is the latest
    stored date minus the lookback, as an ISO string. A table with no dates gets a full refresh. An incremental
    refresh leaves older rows unchanged and never deletes rows.
    """
    cutoff_expr = F.date_sub(F.max(date_col), lookback_days).cast("string")
    cutoff = table.read().agg(cutoff_expr).first()[0] if table.exists() else None
    return (
        upsert(table, build(cutoff), [date_col])
        if cutoff
        else table.overwrite(build(None))
    )


def _resolve_assignments(
    assignments: Assignments | None, source: DataFrame
) -> Mapping[str, Column]:
    if isinstance(assignments, Mapping):
        return assignments
    return {
        name: F.col(f"source.{name}")
        for name in (source.columns if assignments is None else assignments)
    }


def _first_layout(
    source: DataFrame,
    keys: Sequence[str],
    update: Assignments | None,
    insert: Assignments | None,
) -> DataFrame:
    """Return an empty DataFrame whose schema has every column that the merge inserts or updates."""
    columns = {}
    for assignments in (insert, keys, update):
        for name, value in _resolve_assignments(assignments, source).items():
            columns.setdefault(name, value)
    aliased_df = source.select(
        F.struct("*").alias("source"), F.struct("*").alias("target")
    )
    return aliased_df.select(
        *[value.alias(name) for name, value in columns.items()]
    ).limit(0)


def _check_no_multiple_matches(
    target: DataFrame, source: DataFrame, on: Column
) -> None:
    pairs_df, matched_df = (
        target.alias("target").join(source.alias("source"), on, how)
        for how in ("inner", "left_semi")
    )
    if pairs_df.count() > matched_df.count():
        raise DuplicateKeyError(
            "more than one row of the batch matches the same stored row"
        )


def _check_unique_and_count(source: DataFrame, keys: Sequence[str]) -> int:
    has_key = F.lit(True)
    for key in keys:
        has_key &= F.col(key).isNotNull()
    counts_df = source.groupBy(*keys).agg(F.count("*").alias("_rows"))
    row_count, duplicate_key = counts_df.agg(
        F.sum("_rows"), F.min(F.when(has_key & (F.col("_rows") > 1), F.struct(*keys)))
    ).first()
    if duplicate_key:
        raise DuplicateKeyError(
            f"the batch holds {duplicate_key.asDict()} more than once"
        )
    return row_count or 0
