"""Tests for stored tables: failed writes, upserts, incremental refresh, SCD Type 2 history and file layout."""

from datetime import date
from statistics import mean

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.operators import layout
from tallyhouse.operators.history import record_snapshot
from tallyhouse.operators.merge import (
    DuplicateKeyError,
    summarize_lookback,
    merge_latest,
    refresh_recent,
    upsert,
)
from tallyhouse.operators.queries import cluster_table
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import Batch, append_once
from tests.compare import assert_rows, collect_rows
from tests.rows import at

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 6, day) for day in (2, 3, 4))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def daily(spark, tmp_path):
    return Table(spark, str(tmp_path / "daily table"), "day")


@pytest.fixture
def dated(spark):
    return lambda *rows: create_literal_df(spark, rows, "day date, n int")


@pytest.fixture
def keyed(spark):
    return lambda *rows: create_literal_df(spark, rows, "id int, name string, n int")


def inject_failure(df):
    return df.withColumn(
        "n",
        F.when(F.col("n") == 13, F.raise_error("unlucky").cast("int")).otherwise(
            F.col("n")
        ),
    )


def test_overwrite_and_append_return_row_counts(daily, dated):
    assert not daily.exists()
    assert daily.overwrite(dated((MONDAY, 0))) == 1
    assert daily.overwrite(dated((MONDAY, 1), (None, 2))) == 2
    assert daily.append(dated((MONDAY, 1))) == 1
    assert_rows(daily.read(), [(MONDAY, 1), (MONDAY, 1), (None, 2)])
    assert_rows(daily.read([None, TUESDAY]), [(None, 2)])


def test_missing_table_raises_and_empty_table_preserves_schema(daily, dated):
    with pytest.raises(FileNotFoundError):
        daily.read()
    daily.overwrite(dated())
    assert (daily.read().dtypes, daily.read().count()) == (dated().dtypes, 0)


def test_replace_partitions_does_not_rewrite_other_partitions(daily, dated):
    daily.overwrite(dated((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4)))
    untouched_files = sorted(daily.read([MONDAY, None]).inputFiles())
    daily.replace_partitions(dated((TUESDAY, 20)), [WEDNESDAY])
    assert_rows(daily.read(), [(MONDAY, 1), (TUESDAY, 20), (None, 4)])
    assert sorted(daily.read([MONDAY, None]).inputFiles()) == untouched_files


def test_partition_filter_accepts_values_with_unambiguous_string_form(spark, tmp_path):
    df = create_literal_df(
        spark, [(True, "a/b=c%", 0), (False, "", 1)], "flag boolean, tag string, n int"
    )
    for column, value, expected_n in [
        ("flag", "false", 1),
        ("tag", "a/b=c%", 0),
        ("tag", "", 1),
        ("n", 0, 0),
    ]:
        table = Table(spark, str(tmp_path / column), column)
        table.overwrite(df)
        assert_rows(table.read([value]).select("n"), [(expected_n,)])
    with pytest.raises(TypeError, match="datetime"):
        table.read([at()])


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_failed_write_leaves_table_intact(spark, tmp_path, dated, partition_by):
    table = Table(spark, str(tmp_path), partition_by)
    table.overwrite(dated((MONDAY, 1), (WEDNESDAY, 3)))
    for write in (table.overwrite, table.append):
        with pytest.raises(PySparkException, match="unlucky"):
            write(inject_failure(dated((MONDAY, 2), (TUESDAY, 13)).repartition(2)))
        assert_rows(table.read(), [(MONDAY, 1), (WEDNESDAY, 3)])


@pytest.mark.parametrize(
    "format, partition_by",
    [("parquet", None), ("parquet", ["day"]), ("orc", ["day", "parity"])],
)
def test_direct_spark_read_returns_only_current_rows(
    spark, tmp_path, dated, format, partition_by
):
    def make_df(*rows):
        return dated(*rows).withColumn("parity", F.col("n") % 2)

    table = Table(spark, str(tmp_path), partition_by, format=format)
    table.overwrite(make_df((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    table.overwrite(table.read().filter("n > 1").union(make_df((TUESDAY, 5))))
    table.append(make_df((WEDNESDAY, 4)))
    expected_rows = [(TUESDAY, 2), (TUESDAY, 5), (None, 3), (WEDNESDAY, 4)]
    assert_rows(spark.read.load(table.path, format).select("day", "n"), expected_rows)
    assert_rows(Table(spark, table.path).read().drop("parity"), expected_rows)


def test_append_ignores_uncommitted_files_from_killed_job(daily, dated):
    daily.append(dated((MONDAY, 1)))
    dated((MONDAY, 13)).write.parquet(
        f"{daily.path}/_temporary/0/task_0_0000_m_000000", partitionBy="day"
    )
    daily.append(dated((MONDAY, 2)))
    assert_rows(daily.read(), [(MONDAY, 1), (MONDAY, 2)])


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_task_retries_do_not_duplicate_rows_or_inflate_row_count(
    spark, tmp_path, partition_by
):
    @F.udf("bigint")
    def fail_on_first_attempt(row_id):
        if row_id % 5000 == 4000 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return row_id

    df = spark.range(0, 10_000, numPartitions=2).select(
        F.lit(MONDAY).alias("day"), fail_on_first_attempt("id").alias("n")
    )
    table = Table(spark, str(tmp_path), partition_by)
    assert table.overwrite(df) == 10_000
    assert_rows(
        table.read().agg(F.count("*"), F.count_distinct("n")), [(10_000, 10_000)]
    )


def test_replayed_batch_appends_only_missing_rows(daily, dated):
    append_once(daily, dated((MONDAY, 0)), ["n"], Batch(0, is_replay=False))
    daily.append(dated((MONDAY, 1)))
    for _ in range(2):
        append_once(
            daily, dated((MONDAY, 1), (TUESDAY, 2)), ["n"], Batch(1, is_replay=True)
        )
    assert_rows(daily.read(), [(MONDAY, 0), (MONDAY, 1), (TUESDAY, 2)])


def test_append_allows_new_columns_but_rejects_type_changes(table, dated):
    table.append(dated((MONDAY, 1)))
    table.append(dated((TUESDAY, 2)).withColumnRenamed("n", "m"))
    assert_rows(table.read(), [(MONDAY, 1, None), (TUESDAY, None, 2)])
    with pytest.raises(ValueError, match="n is stored as int"):
        table.append(dated((MONDAY, 1)).withColumn("n", F.lit("one")))


def test_upsert_overwrites_with_nulls_keeps_absent_keys_and_is_idempotent(table, keyed):
    upsert(table, keyed((1, "a", 1), (2, "b", 2)), ["id"])
    for _ in range(2):
        assert upsert(table, keyed((2, None, 20), (3, "c", 3)), ["id"]) == 2
        assert_rows(table.read(), [(1, "a", 1), (2, None, 20), (3, "c", 3)])


def test_upsert_supports_column_subsets_expressions_and_update_condition(table, keyed):
    upsert(table, keyed((1, "a", 1), (2, "b", 50)), ["id"])
    target_n = F.col("target.n")
    source_n = F.col("source.n")
    source_df = keyed((1, "x", 10), (2, "y", 10), (3, "z", 10))
    upsert(
        table,
        source_df,
        ["id"],
        update={"n": target_n + source_n},
        insert=["n"],
        update_if=source_n > target_n,
    )
    assert_rows(table.read(), [(1, "a", 11), (2, "b", 50), (3, None, 10)])


def test_initial_upsert_includes_update_only_columns_in_schema(table, keyed):
    for _ in range(2):
        upsert(table, keyed((1, "a", 1)), ["id"], update=["n"], insert=["id"])
    assert_rows(table.read(), [(1, 1)])


def test_upsert_on_partition_column_rewrites_only_affected_partitions(daily, dated):
    upsert(daily, dated((MONDAY, 1), (TUESDAY, 2), (None, 0)), ["day"])
    untouched_files = daily.read([MONDAY]).inputFiles()
    upsert(daily, dated((TUESDAY, 20), (WEDNESDAY, 3), (None, 9)), ["day"])
    assert_rows(
        daily.read(), [(MONDAY, 1), (TUESDAY, 20), (WEDNESDAY, 3), (None, 0), (None, 9)]
    )
    assert daily.read([MONDAY]).inputFiles() == untouched_files


def test_single_key_upsert_rewrites_one_bucket(spark, tmp_path, keyed):
    table = Table(spark, str(tmp_path), bucket_by="id", buckets=4)
    upsert(table, keyed(*[(row_id, "old", 0) for row_id in range(40)]), ["id"])
    files_before = set(table.read().inputFiles())
    upsert(table, keyed((7, "new", 1)), ["id"])
    assert (
        len(files_before) == 4
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert_rows(table.read().groupBy("name").count(), [("old", 39), ("new", 1)])


def test_upsert_supports_custom_join_condition_but_rejects_multiple_matches(
    table, keyed
):
    upsert(table, keyed((1, "pan", 1), (2, "pot", 2)), ["id"])
    join_condition = F.lower("source.name") == F.col("target.name")
    upsert(
        table,
        keyed((8, "PAN", 10), (9, "lid", 3)),
        ["id"],
        update=["n"],
        on=join_condition,
    )
    with pytest.raises(DuplicateKeyError, match="same stored row"):
        upsert(table, keyed((8, "Pot", 0), (9, "POT", 0)), ["id"], on=join_condition)
    assert_rows(table.read(), [(1, "pan", 10), (2, "pot", 2), (9, "lid", 3)])


def test_upsert_never_matches_null_keys(table, keyed):
    for _ in range(2):
        upsert(table, keyed((None, "a", 1), (None, "a", 2)), ["id", "name"])
    assert table.read().count() == 4


def test_rejected_or_failed_upsert_leaves_table_intact(table, keyed):
    upsert(table, keyed((1, "a", 1)), ["id"])
    with pytest.raises(DuplicateKeyError, match="'id': 2"):
        upsert(table, keyed((1, "x", 9), (2, "b", 2), (2, "b", 2)), ["id"])
    with pytest.raises(PySparkException, match="unlucky"):
        upsert(
            table, keyed((1, "x", 9)), ["id"], update={"n": F.raise_error("unlucky")}
        )
    with pytest.raises(ValueError, match="no column extra"):
        upsert(table, keyed((1, "x", 9)).withColumn("extra", F.lit(1)), ["id"])
    assert_rows(table.read(), [(1, "a", 1)])


def test_lookback_cutoff_is_inclusive_and_uses_default_without_dates(dated):
    df = dated((MONDAY, 1), (TUESDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1), (None, 1))
    assert_rows(
        summarize_lookback(df, "day", lookback_days=1), [(WEDNESDAY, TUESDAY, 3)]
    )
    for undated_df in (dated(), dated((None, 1))):
        assert_rows(
            summarize_lookback(undated_df, "day"), [(None, date(2023, 1, 1), 0)]
        )


def test_refresh_recomputes_lookback_window_without_deleting_rows(table, dated):
    def make_source(*rows):
        return lambda since: (
            dated(*rows).filter(F.col("day") >= since) if since else dated(*rows)
        )

    refresh_recent(table, "day", make_source((None, 0)))
    refresh_recent(
        table, "day", make_source((None, 1), (MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1))
    )
    refresh_recent(
        table, "day", make_source((None, 2), (MONDAY, 2), (TUESDAY, 2)), lookback_days=1
    )
    assert_rows(table.read(), [(None, 1), (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 1)])


def test_refresh_and_merge_handle_dates_outside_python_range(daily, dated):
    # These dates result from applying a time zone offset to a minimum or maximum timestamp.
    df = dated((None, 1), (None, 2)).selectExpr(
        "date(if(n = 1, '0000-12-31', '+10000-01-01')) AS day", "n"
    )
    for _ in range(2):
        refresh_recent(daily, "day", lambda since: df)
    assert merge_latest(daily, df, ["n"], ["day"]) == daily.read().count() == 2


def test_history_tracks_updates_deletes_and_reinserts_without_overlap(spark, table):
    def run_snapshot(day: int, **products):
        rows = [
            (name, price, None if updated_day is None else at(days=updated_day))
            for name, (price, updated_day) in products.items()
        ]
        record_snapshot(
            table,
            create_literal_df(
                spark, rows, "id string, price int, updated_at timestamp"
            ),
            "id",
            at(days=day),
        )

    run_snapshot(
        10,
        changes=(1, 0),
        silent=(1, 0),
        backdated=(1, 5),
        returns=(1, 0),
        undated=(1, None),
        future=(1, 25),
    )
    run_snapshot(20, changes=(2, 15), silent=(2, 0), backdated=(2, 4), undated=(2, 15))
    for _ in range(2):
        run_snapshot(
            30,
            changes=(2, 15),
            silent=(2, 0),
            backdated=(2, 4),
            undated=(2, 15),
            returns=(3, 0),
            new=(1, 28),
        )

    assert_rows(
        table.read().select(
            "id", "version_no", "price", "valid_from", "valid_to", "is_latest"
        ),
        [
            ("changes", 1, 1, at(), at(days=15), False),
            ("changes", 2, 2, at(days=15), None, True),
            ("silent", 1, 1, at(), None, True),
            ("backdated", 1, 1, at(days=5), None, True),
            ("undated", 1, 1, None, None, True),
            ("future", 1, 1, at(days=25), at(days=25), True),
            ("returns", 1, 1, at(), at(days=20), False),
            ("returns", 2, 3, at(days=20), None, True),
            ("new", 1, 1, at(days=28), None, True),
        ],
    )
    assert table.read().select("version_id").distinct().count() == 9


def test_superseded_versions_are_not_rewritten(spark, table):
    def run_snapshot(day: int) -> int:
        snapshot_df = create_literal_df(
            spark,
            [("changes", at(days=day)), ("stays", at())],
            "id string, updated_at timestamp",
        )
        return record_snapshot(table, snapshot_df, "id", at(days=day))

    assert [run_snapshot(0), run_snapshot(1)] == [2, 3]
    superseded_files = table.read([1]).inputFiles()
    assert [run_snapshot(2), run_snapshot(3), run_snapshot(3)] == [3, 3, 2]
    assert (
        table.read([1]).inputFiles() == superseded_files and table.read().count() == 5
    )


def test_compaction_sizes_files_per_partition_and_skips_compacted_partitions(
    spark, daily
):
    day = F.when(F.col("id") < 20, F.lit(MONDAY)).when(
        F.col("id") >= 40, F.lit(TUESDAY)
    )
    df = spark.range(20_000).select(
        day.alias("day"), F.md5((F.col("id") % 15_000).cast("string")).alias("text")
    )
    daily.overwrite(df.repartition(8), arranged=True)
    daily.append(
        create_literal_df(spark, [(WEDNESDAY, "alone")], "day date, text string")
    )
    rows_before = collect_rows(daily.read())
    compact_files = daily.read([WEDNESDAY]).inputFiles()
    max_partition_bytes = layout.summarize_files(daily).agg(F.max("bytes")).first()[0]

    assert (
        layout.compact(
            Table(spark, daily.path), target_file_bytes=max_partition_bytes // 3 + 1
        )
        == 20_000
    )

    expected_file_counts = [
        (str(MONDAY), 1),
        (str(TUESDAY), 3),
        (str(WEDNESDAY), 1),
        (None, 1),
    ]
    assert_rows(
        layout.summarize_files(daily).selectExpr("partition[0]", "files"),
        expected_file_counts,
    )
    assert_rows(daily.read(), rows_before)
    assert daily.read([WEDNESDAY]).inputFiles() == compact_files


def mean_file_scan_fraction(df, column: str) -> float:
    """Return the mean fraction of files whose min/max range covers each distinct non-null value of the column."""
    file_ranges = df.groupBy("file_no").agg(F.min(column), F.max(column)).collect()
    values = [value for (value,) in df.select(column).dropna().distinct().collect()]
    file_counts = [
        sum(low is not None and low <= value <= high for _, low, high in file_ranges)
        for value in values
    ]
    return mean(file_counts) / len(file_ranges)


def test_clustering_preserves_events_and_enables_data_skipping_by_user_and_time(
    spark, small_dir
):
    clustered_df = cluster_table(spark, small_dir)
    original_df = (
        Dataset(spark, small_dir)
        .read("bronze_clickstream")
        .select(*clustered_df.columns[:-1])
    )
    assert_rows(clustered_df.drop("file_no"), collect_rows(original_df))
    assert clustered_df.select("file_no").distinct().count() >= 16
    assert mean_file_scan_fraction(clustered_df, "user_id") < 0.45
    assert mean_file_scan_fraction(clustered_df, "arrived_at") < 0.45


def test_clustering_handles_strings_and_splits_skewed_keys_across_files(spark, table):
    skewed_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    text = F.md5(skewed_id.cast("string"))
    size = F.pow(skewed_id, 4)
    table.overwrite(spark.range(3000).select(text.alias("text"), size.alias("size")))
    assert layout.cluster(table, ["text", "size"], min_files=24) == 3000
    clustered_df = table.read().withColumn("file_no", F.col("_metadata.file_name"))
    assert clustered_df.groupBy("file_no").count().agg(F.max("count")).first()[0] < 300
    assert (
        max(
            mean_file_scan_fraction(clustered_df, column) for column in ("text", "size")
        )
        < 0.45
    )


def test_partitioned_table_is_clustered_within_partitions(spark, daily):
    day = F.date_add(F.lit(MONDAY), (F.col("id") % 2).cast("int"))
    daily.overwrite(spark.range(2000).select(day.alias("day"), F.hash("id").alias("n")))
    layout.cluster(daily, ["n"], min_files=5)
    assert daily.partitions() == {(str(MONDAY),), (str(TUESDAY),)}
    stored_values = [
        row.n
        for row in daily.read([MONDAY])
        .orderBy("_metadata.file_name", "_metadata.row_index")
        .collect()
    ]
    assert len(stored_values) == 1000 and stored_values == sorted(stored_values)
