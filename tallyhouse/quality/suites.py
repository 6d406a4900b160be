"""Data quality suites for the lake's tables, and the quality gate that stops a run when a suite fails."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.business import DEVICES, EVENT_TYPES, ORDER_STATUSES
from tallyhouse.quality.rules import (
    Rule,
    between,
    check,
    exists,
    in_set,
    not_null,
    primary_key,
)

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


class QualityError(ValueError):
    """Raised when one or more suites fail."""


@dataclass(frozen=True)
class Suite:
    """The data quality rules for one table in a lake layer."""

    name: str
    layer: str
    rules: Sequence[Rule]

    def check(self, df: DataFrame) -> DataFrame:
        """Evaluate the suite and return one row per rule."""
        return check(df, self.rules)

    def verdict(self, df: DataFrame) -> DataFrame:
        """Return one summary row for the suite. A row that violates two rules counts twice in ``failed_total``."""
        return self.check(df).agg(
            F.lit(self.name).alias("suite"),
            F.lit(self.layer).alias("layer"),
            F.count("*").cast("int").alias("rule_count"),
            F.count_if(~F.col("success")).cast("int").alias("failed_rules"),
            F.sum("failed").alias("failed_total"),
            F.bool_and("success").alias("success"),
        )


BRONZE_CLICKSTREAM = Suite(
    "bronze_clickstream",
    "bronze",
    [
        *map(exists, ["event_id", "event_type", "timestamp"]),
        *primary_key("event_id"),
        *map(not_null, ["event_type", "timestamp"]),
        in_set("event_type", EVENT_TYPES),
        in_set("device", DEVICES),
    ],
)

BRONZE_ORDERS = Suite(
    "bronze_orders",
    "bronze",
    [
        exists("order_id"),
        *primary_key("order_id"),
        not_null("user_id"),
        between("total_amt", low=0),
        in_set("status", ORDER_STATUSES),
    ],
)

SILVER_CLICKSTREAM = Suite(
    "silver_clickstream",
    "silver",
    [*primary_key("event_id"), *map(not_null, ["event_ts", "session_id"])],
)

SILVER_ORDERS = Suite(
    "silver_orders",
    "silver",
    [
        *primary_key("order_id"),
        *map(not_null, ["user_id", "created_at", "status"]),
        between("total_amt", low=0.01),
        between("item_count", low=1, high=100),
    ],
)

GOLD_DAILY_REVENUE = Suite(
    "gold_daily_revenue",
    "gold",
    [
        *primary_key("order_date"),
        *[
            between(name, low=0)
            for name in (
                "gross_revenue",
                "order_count",
                "avg_order_value",
                "unique_customers",
            )
        ],
    ],
)

SUITES = (
    BRONZE_CLICKSTREAM,
    BRONZE_ORDERS,
    SILVER_CLICKSTREAM,
    SILVER_ORDERS,
    GOLD_DAILY_REVENUE,
)


def get_suites(layer: str) -> list[Suite]:
    """Return the suites for a layer or ``all``. Raise on an unknown layer, which would otherwise pass unchecked."""
    if layer not in (*LAYERS, "all"):
        raise ValueError(
            f"unknown layer {layer!r}; choose from {', '.join(LAYERS)} or all"
        )
    return [suite for suite in SUITES if layer in (suite.layer, "all")]


def enforce_quality(
    suite_results: DataFrame, raise_on_failure: bool = True
) -> dict[str, bool]:
    """Collect and log all suite results and return whether each passed, optionally raising if any failed."""
    success_by_suite = {}
    for result in suite_results.collect():
        success_by_suite[result.suite] = result.success
        level = logging.INFO if result.success else logging.WARNING
        log.log(
            level,
            "%s: %d of %d rules failed",
            result.suite,
            result.failed_rules,
            result.rule_count,
        )
    failed_suites = sorted(
        name for name, success in success_by_suite.items() if not success
    )
    if raise_on_failure and failed_suites:
        raise QualityError(f"quality suites failed: {', '.join(failed_suites)}")
    return success_by_suite
