"""Audits for ingestion data loss, messages rejected by cleaning and order discrepancies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_cents
from tallyhouse.functions.times import micros_between, read_time
from tallyhouse.models.cleaning import CleaningRules
from tallyhouse.operators.dedup import keep_first
from tallyhouse.operators.matching import matching, null_safe_anti_join
from tallyhouse.schemas import MESSAGE_ID

# A message is late (or early) if it arrives more than this long after (or before) its event time.
LATE_THRESHOLDS = {
    "late_hour": timedelta(hours=1),
    "late_three_days": timedelta(days=3),
}
EARLY_THRESHOLD = timedelta(minutes=1)


def find_rejected_messages(
    messages: DataFrame, cleaning_rules: CleaningRules
) -> DataFrame:
    """Return one full row per message rejected by cleaning, with its first failed rule or ``superseded`` as ``reason``.

    Rejected IDs are computed on a narrow projection, and full rows are fetched only for those IDs. Ranking every
    version of a key instead would cause skew, sending all duplicates of a frequently resent record to one task.
    """
    rejected_ids = null_safe_anti_join(
        messages.select(*MESSAGE_ID), cleaning_rules.kept(messages), MESSAGE_ID
    )
    rejected_df = keep_first(
        matching(messages, rejected_ids, MESSAGE_ID), MESSAGE_ID, ["arrived_at"]
    )
    typed_df = cleaning_rules.typed(
        rejected_df.withColumn("_as_landed", F.struct(*messages.columns))
    )
    return typed_df.select(
        "_as_landed.*",
        F.coalesce(cleaning_rules.first_fault(), F.lit("superseded")).alias("reason"),
    )


def audit_ingestion(messages: DataFrame, event_time_col: str) -> DataFrame:
    """Count distinct, replayed and missing offsets and late or early messages per topic partition.

    ``event_time_col`` is the timestamp string column from which a message's arrival delay is measured.

    A topic has few partitions, so sorting offsets within each would limit parallelism to a handful of tasks.
    Offsets are packed into 64-bit masks instead. This deduplicates replays, shrinks the shuffle 64-fold and
    reduces gap detection to bitwise operations.
    """
    microsecond = timedelta(microseconds=1)
    delay, offset_bit = F.col("delay"), F.col("bit")
    delay_conditions = {
        name: delay > threshold // microsecond
        for name, threshold in LATE_THRESHOLDS.items()
    }
    delay_conditions["early"] = delay < -(EARLY_THRESHOLD // microsecond)

    offsets = messages.select(
        *MESSAGE_ID,
        F.shiftright("msg_offset", 6).alias("block"),
        F.expr("shiftleft(1L, int(msg_offset & 63))").alias("bit"),
        micros_between(read_time(event_time_col), "arrived_at").alias("delay"),
    )
    blocks = offsets.groupBy("msg_partition", "block").agg(
        F.bit_or(offset_bit).alias("seen"),
        F.struct(
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.count("*").alias("rows"),
            *[
                F.bit_count(F.bit_or(F.when(condition, offset_bit).otherwise(0))).alias(
                    name
                )
                for name, condition in delay_conditions.items()
            ],
        ).alias("tally"),
    )

    first_offset = F.min("tally.first")
    last_offset = F.max("tally.last")
    distinct_count = F.sum(F.bit_count("seen"))
    return (
        _with_run_starts(blocks)
        .groupBy("msg_partition")
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            distinct_count.alias("messages"),
            (F.sum("tally.rows") - distinct_count).alias("replayed_rows"),
            (last_offset - first_offset + 1 - distinct_count).alias("missing_offsets"),
            (F.sum("run_starts") - 1).alias("gap_count"),
            *[F.sum(f"tally.{name}").alias(name) for name in delay_conditions],
        )
    )


def _with_run_starts(blocks: DataFrame) -> DataFrame:
    """Count the offsets in each block whose predecessor is missing, carrying each block's highest bit into the next."""
    block_cols = [F.col("block"), F.col("seen"), F.shiftleft("seen", 1), F.col("tally")]
    carry_cols = [
        F.col("block") + 1,
        F.lit(0).cast("bigint"),
        F.shiftrightunsigned("seen", 63),
        F.lit(None),
    ]
    return (
        blocks.select(
            "msg_partition",
            F.stack(F.lit(2), *block_cols, *carry_cols).alias(
                "block", "seen", "follows", "tally"
            ),
        )
        .groupBy("msg_partition", "block")
        .agg(
            F.bit_or("seen").alias("seen"),
            F.bit_or("follows").alias("follows"),
            F.max("tally").alias("tally"),
        )
        .withColumn(
            "run_starts",
            F.bit_count(F.col("seen").bitwiseAND(F.bitwise_not("follows"))),
        )
    )


def reconcile_orders(lake_orders: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Return orders that differ between the lake and the operational database, with the first ``issue`` for each."""

    def pack_compared_fields(orders: DataFrame, source: str) -> DataFrame:
        compared_fields = F.struct(
            "user_id", "status", to_cents("total_amt").alias("total")
        )
        return orders.select("order_id", compared_fields.alias(source))

    def differs(field: str) -> Column:
        return ~F.col(f"lake.{field}").eqNullSafe(F.col(f"db.{field}"))

    issue = (
        F.when(F.col("db").isNull(), "lake_only")
        .when(F.col("lake").isNull(), "db_only")
        .when(differs("user_id"), "user_differs")
        .when(differs("total"), "total_differs")
        .when(differs("status"), "status_differs")
    )
    value_cols = [
        F.col(f"{source}.{field}").alias(f"{source}_{field}")
        for field in ("user_id", "status", "total")
        for source in ("lake", "db")
    ]
    joined_df = pack_compared_fields(lake_orders, "lake").join(
        pack_compared_fields(staged_orders, "db"), "order_id", "full"
    )
    return joined_df.select("order_id", issue.alias("issue"), *value_cols).filter(
        F.col("issue").isNotNull()
    )


def audit_order_amounts(orders: DataFrame) -> DataFrame:
    """Return orders with an inconsistent item count, line total, subtotal or total.

    Amounts are compared in whole cents. Nulls are not flagged as mismatches.
    """
    line_totals = F.transform("items.line_total", to_cents)
    expected_subtotal = F.aggregate(
        line_totals, to_cents(F.lit(0)), lambda acc, x: to_cents(acc + x)
    )
    expected_total = (
        to_cents("subtotal") + to_cents("shipping_cost") + to_cents("tax_amt")
    )
    mismatches = {
        "count_mismatch": F.col("item_count") != F.array_size("items"),
        "line_mismatch": F.exists(
            "items",
            lambda item: to_cents(item["line_total"])
            != to_cents(item["unit_price"]) * item["quantity"],
        ),
        "subtotal_mismatch": to_cents("subtotal") != expected_subtotal,
        "total_mismatch": to_cents("total_amt") != expected_total,
    }
    flags = [
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in mismatches.items()
    ]
    return orders.select("order_id", *flags).filter(" OR ".join(mismatches))
