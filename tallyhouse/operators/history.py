"""Type 2 slowly changing dimension (SCD2) history built from repeated full extracts."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.sources.table import Table


def init_scd2_history(
    extract_df: DataFrame, key: str, updated_at_col: str = "updated_at"
) -> DataFrame:
    """Build the initial history from the first extract, with one open version per row.

    Each version has the extract's columns, a unique ``version_id``, a 1-based ``version_no``, a validity interval
    from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while open), and ``is_latest``.
    """
    initial_version = _with_version_fields(
        F.struct(*extract_df.columns), key, F.lit(1), F.col(updated_at_col)
    )
    return extract_df.select(initial_version.alias("version")).select("version.*")


def apply_scd2_changes(
    latest_df: DataFrame,
    extract_df: DataFrame,
    key: str,
    run_at: datetime,
    updated_at_col: str = "updated_at",
) -> DataFrame:
    """Apply a full extract with unique keys, returning each key's latest version and its successor, if any.

    A strictly later ``updated_at_col`` value closes the open version and opens the next; other changes are ignored.
    A missing key is closed at ``run_at`` and gets a new version if it reappears. A validity boundary never
    precedes the key's previous one, so versions cannot overlap even if timestamps go backwards.
    """
    old_df = latest_df.select(key, F.struct(*latest_df.columns).alias("old"))
    new_df = extract_df.select(
        key,
        F.struct(
            *[name for name in latest_df.columns if name in extract_df.columns]
        ).alias("new"),
    )
    paired_df = (
        union_by_name([old_df, new_df])
        .groupBy(key)
        .agg(*[F.first(side, True).alias(side) for side in ("old", "new")])
    )
    old, new = F.col("old"), F.col("new")

    is_open = old.isNotNull() & old["valid_to"].isNull()
    has_changed = new[updated_at_col] > old[updated_at_col]
    should_open = F.coalesce(new.isNotNull() & (~is_open | has_changed), F.lit(False))
    should_close = is_open & (new.isNull() | has_changed)
    effective_at = F.when(
        new.isNull(), F.lit(run_at.replace(tzinfo=run_at.tzinfo or UTC))
    ).otherwise(new[updated_at_col])
    boundary = F.greatest(effective_at, old["valid_from"], old["valid_to"])

    valid_to = F.when(should_close, boundary).otherwise(old["valid_to"])
    old_version = old.withField("valid_to", valid_to).withField(
        "is_latest", ~should_open
    )
    new_version = F.when(
        should_open,
        _with_version_fields(
            new, key, F.coalesce(old["version_no"], F.lit(0)) + 1, boundary
        ),
    )
    return (
        paired_df.select(F.explode(F.array(old_version, new_version)).alias("version"))
        .dropna()
        .select("version.*")
    )


def record_snapshot(
    table: Table,
    extract_df: DataFrame,
    key: str,
    run_at: datetime,
    updated_at_col: str = "updated_at",
) -> int:
    """Apply an extract to a history table, creating it if needed, and return the number of versions written.

    Versions superseded by a run go to a new numbered ``superseded_in`` partition, which later runs never
    read or rewrite. Only the latest versions, in the null partition, are rewritten. A timezone-naive
    ``run_at`` is treated as UTC.
    """
    table = Table(
        table.spark, table.path, "superseded_in", format=table.layout().format
    )
    if table.exists():
        versions_df = apply_scd2_changes(
            table.read([None]).drop("superseded_in"),
            extract_df,
            key,
            run_at,
            updated_at_col,
        )
    else:
        versions_df = init_scd2_history(extract_df, key, updated_at_col)
    superseded_in = F.when(~F.col("is_latest"), len(table.partitions()))
    return table.replace_partitions(
        versions_df.withColumn("superseded_in", superseded_in), arranged=True
    )


def iter_extracts(
    extracts_df: DataFrame, timestamp_col: str = "extracted_at"
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield ``(timestamp, DataFrame)`` for each full extract in ``extracts_df``, oldest first."""
    timestamps = (
        extracts_df.select(F.col(timestamp_col).cast("timestamp_ntz"))
        .distinct()
        .collect()
    )
    for extracted_at in sorted(ts.replace(tzinfo=UTC) for (ts,) in timestamps):
        yield extracted_at, extracts_df.filter(
            F.col(timestamp_col) == extracted_at
        ).drop(timestamp_col)


def _with_version_fields(
    row: Column, key: str, version_no: Column, valid_from: Column
) -> Column:
    return (
        row.withField(
            "version_id",
            F.concat_ws("#", row[key].cast("string"), version_no.cast("string")),
        )
        .withField("version_no", version_no)
        .withField("valid_from", valid_from)
        .withField("valid_to", F.lit(None).cast("timestamp"))
        .withField("is_latest", F.lit(True))
    )
