"""Column-level data quality rules, evaluated on every row.

Only ``not_null`` checks for nulls. The other value rules evaluate non-null values, so each violation is
reported once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name

Bound = int | float | Decimal | None


@dataclass(frozen=True)
class Rule:
    """A named column rule. For per-value rules, ``offends`` is a predicate that is true for invalid values."""

    name: str
    column: str
    offends: Callable[[Column], Column] | None = None


def exists(column: str) -> Rule:
    """Require the column to exist."""
    return Rule("exists", column)


def not_null(column: str) -> Rule:
    """Require all values to be non-null."""
    return Rule("not_null", column, F.isnull)


def unique(column: str) -> Rule:
    """Require unique values. All rows that share a duplicated value fail."""
    return Rule("unique", column)


def in_set(column: str, accepted_values: Sequence) -> Rule:
    """Require each value to exactly match one of ``accepted_values``."""
    return Rule("in_set", column, lambda value: ~value.isin(*accepted_values))


def between(column: str, low: Bound = None, high: Bound = None) -> Rule:
    """Require values to be within the inclusive bounds. Either bound may be omitted."""
    return Rule(
        "between", column, lambda value: (value < F.lit(low)) | (value > F.lit(high))
    )


def primary_key(column: str) -> list[Rule]:
    """Return the ``not_null`` and ``unique`` rules for a primary key column."""
    return [not_null(column), unique(column)]


def check(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule: ``(rule, column_name, evaluated, failed, success)``. An empty table passes.

    The table is scanned once, plus once for each ``unique`` rule after the first, because the other rules
    share the first one's aggregation. Value rules treat a missing column as all null.
    """
    existing_cols = set(df.columns)
    df = df.withColumns(
        {rule.column: F.lit(None) for rule in rules if rule.column not in existing_cols}
    )
    extra_unique_rules = [rule for rule in rules if rule.name == "unique"][1:]
    rule_groups = [
        [rule for rule in rules if rule not in extra_unique_rules],
        *[[rule] for rule in extra_unique_rules],
    ]
    return union_by_name(
        _evaluate_in_single_pass(df, group, existing_cols) for group in rule_groups
    ).withColumn("success", F.col("failed") == 0)


def _evaluate_in_single_pass(
    df: DataFrame, rules: Sequence[Rule], existing_cols: set[str]
) -> DataFrame:
    count_exprs = [F.count("*").alias("_rows")]
    result_structs = []
    for index, rule in enumerate(rules):
        value = F.col(rule.column)
        if rule.name == "exists":
            evaluated_count = F.lit(1)
            failed_count = F.lit(int(rule.column not in existing_cols))
        elif rule.name == "unique":
            occurrences = F.when(value.isNotNull(), F.col("_rows"))
            evaluated_count = F.sum(occurrences)
            failed_count = F.sum(F.when(occurrences > 1, occurrences))
        else:
            count_exprs.append(F.count(value).alias(f"_values_{index}"))
            count_exprs.append(
                F.count_if(rule.offends(value)).alias(f"_failed_{index}")
            )
            evaluated_count = F.sum(
                "_rows" if rule.name == "not_null" else f"_values_{index}"
            )
            failed_count = F.sum(f"_failed_{index}")
        result_structs.append(
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.column).alias("column_name"),
                F.zeroifnull(evaluated_count).cast("bigint").alias("evaluated"),
                F.zeroifnull(failed_count).cast("bigint").alias("failed"),
            )
        )
    value_counts = df.groupBy(
        *[rule.column for rule in rules if rule.name == "unique"]
    ).agg(*count_exprs)
    return value_counts.agg(F.array(*result_structs).alias("results")).select(
        F.inline("results")
    )
