"""Per-key ordered operations for skewed keys that are too large to sort in one task.

A window partitioned by session sends a very long session, or a burst of bot traffic, to a single task. These
operators split each key's rows into ranges, process them in parallel, and then combine one summary row per range.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.times import micros_between, time_bucket

# Range boundaries are sampled rows: one in ROWS_PER_RANGE, and fewer than 2 ** BOUNDARY_BITS in total.
ROWS_PER_RANGE = 4096
BOUNDARY_BITS = 15
# A long chain of projections is slow to plan, so each step of the boundary search resolves several bits.
BITS_PER_STEP = 3


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    range_size: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add a column for each expression in ``values`` with its last non-null value in the key's preceding rows.

    This is equivalent to ``lag`` for a value that is never null, and to an as-of join when two inputs are unioned
    and the value is null in one. Rows with a null in the key or the first ``order_by`` column are dropped.
    """
    ranged = assign_ranges(df, key, order_by, range_size)
    range_window = Window.partitionBy(key, "_range").orderBy(*order_by)
    local = ranged.withColumns(
        {
            name: _previous_non_null(value, range_window)
            for name, value in values.items()
        }
    )

    last_values = {
        f"_{name}": F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
        for name, value in values.items()
    }
    summaries = (
        ranged.filter("_is_cut")
        .groupBy(key, "_range")
        .agg(*[expr.alias(name) for name, expr in last_values.items()])
    )
    carried = summaries.withColumns(
        {
            name: _previous_non_null(F.col(name), _cross_range_window(key))
            for name in last_values
        }
    )

    joined = local.join(carried, [key, "_range"], "left")
    return joined.select(
        *df.columns, *[F.coalesce(name, f"_{name}").alias(name) for name in values]
    )


def with_row_number(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    range_size: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Number each key's rows from 1, like ``row_number``. Drops the same rows as ``with_previous``."""
    ranged = assign_ranges(df, key, order_by, range_size)
    local = ranged.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order_by)),
    )
    sizes = (
        ranged.filter("_is_cut").groupBy(key, "_range").agg(F.count("*").alias("_size"))
    )
    offsets = sizes.withColumn(
        "_before", F.sum("_size").over(_cross_range_window(key)) - F.col("_size")
    )
    row_number = F.zeroifnull("_before") + F.col(output_col)
    return local.join(offsets, [key, "_range"], "left").select(
        *df.columns, row_number.alias(output_col)
    )


def assign_ranges(
    df: DataFrame, key: str, order_by: Sequence[str], range_size: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``_range``, an ordered range index per key, and ``_is_cut``, true if the key may have multiple ranges.

    Boundaries use all ``order_by`` columns, so even rows with the same timestamp can be split. Sampling is hash-based
    and deterministic across retries. The boundary limit caps the broadcast size; reaching it only makes ranges larger.
    """
    df, sort_key = df.dropna(subset=[key, order_by[0]]), F.struct(*order_by)
    # Hashing every hashable column lets Spark reuse the input's shuffles across branches of the plan.
    row_hash = F.xxhash64(*[name for name, dtype in df.dtypes if "map<" not in dtype])
    sampled = (
        df.filter(F.pmod(row_hash, F.lit(range_size)) == 0)
        .orderBy(row_hash)
        .limit(2**BOUNDARY_BITS - 1)
    )
    boundaries = sampled.groupBy(key).agg(
        F.sort_array(F.collect_set(sort_key)).alias("_cuts")
    )

    ranged = df.join(F.broadcast(boundaries), key, "left").withColumns(
        {"_position": sort_key, "_range": F.lit(0)}
    )
    for top_bit in range(BOUNDARY_BITS - 1, -1, -BITS_PER_STEP):
        ranged = ranged.withColumn(
            "_range",
            F.expr(f"_range + {_binary_search_sql(0, 1 << top_bit, BITS_PER_STEP)}"),
        )
    return ranged.select(
        *df.columns, "_range", F.col("_cuts").isNotNull().alias("_is_cut")
    )


def _binary_search_sql(offset: int, stride: int, depth: int) -> str:
    """Build SQL for ``depth`` levels of a binary search that counts the boundaries before a row, from ``_range`` on."""
    if not depth:
        return str(offset)
    upper, lower = (
        _binary_search_sql(start, stride // 2, depth - 1)
        for start in (offset + stride, offset)
    )
    return (
        f"if(get(_cuts, _range + {offset + stride - 1}) < _position, {upper}, {lower})"
    )


def build_activity_spans(
    df: DataFrame, key: str, time_col: str, gap: timedelta, counts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate rows into spans ``(key, span_start, span_end, *counts)`` with no inactivity longer than ``gap``.

    Rows in the same ``gap``-wide time bucket always belong to one span, so a plain groupBy is enough and allows
    partial aggregation before the shuffle. Use ``merge_spans`` afterwards to merge adjacent spans.
    """
    return (
        df.dropna(subset=[key, time_col])
        .groupBy(key, time_bucket(time_col, gap).alias("_slice"))
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            *[count.alias(name) for name, count in counts.items()],
        )
        .drop("_slice")
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart, summing their counts.

    The merged spans are numbered from 1 in ``span_no``.
    """
    window = Window.partitionBy(key).orderBy("span_start", "span_end")
    max_previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = micros_between(max_previous_end, "span_start") <= gap // timedelta(
        microseconds=1
    )
    return (
        spans.withColumn("_opens", F.when(within_gap, 0).otherwise(1))
        .withColumn("span_no", F.sum("_opens").over(window))
        .groupBy(key, "span_no")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
    )


def steps_reached(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    steps: Sequence[Column],
    range_size: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return each key's ``started_at`` and the number of funnel ``steps`` completed in strict order from the first.

    Ranges are processed independently, so each computes its result for every possible number of previously
    completed steps. These small lookup tables are then folded in time order to get the final count.
    """
    preceding_window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_steps = len(steps)

    def flag_name(start: int, step: int) -> str:
        """Return the name of the column flagging rows that complete ``step``, given ``start`` steps before the range."""
        return f"_met_{start}_{step}"

    conditions = df.select(
        key,
        *order_by,
        *[
            condition.alias(flag_name(step, step))
            for step, condition in enumerate(steps)
        ],
    )
    flagged = assign_ranges(conditions, key, order_by, range_size)
    for depth in range(1, num_steps):
        flagged = flagged.withColumns(
            {
                flag_name(step - depth, step): F.col(flag_name(step, step))
                & F.bool_or(flag_name(step - depth, step - 1)).over(preceding_window)
                for step in range(depth, num_steps)
            }
        )

    def max_step_from(start: int) -> Column:
        candidates = [
            F.when(F.col(flag_name(start, step)), step + 1)
            for step in reversed(range(start, num_steps))
        ]
        return F.max(F.coalesce(*candidates, F.lit(start)))

    ranges = flagged.groupBy(key, "_range").agg(
        F.min(order_by[0]).alias("started_at"),
        F.array(
            *[max_step_from(start) for start in range(num_steps)], F.lit(num_steps)
        ).alias("results"),
    )
    sorted_ranges = F.sort_array(F.collect_list(F.struct("_range", "results")))
    completed_steps = F.aggregate(
        sorted_ranges, F.lit(0), lambda acc, x: F.get(x["results"], acc)
    )
    return ranges.groupBy(key).agg(
        F.min("started_at").alias("started_at"), completed_steps.alias("steps_reached")
    )


def _cross_range_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("_range")


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
