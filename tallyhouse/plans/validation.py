"""Data quality jobs for the lake's stored tables."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.frames import union_by_name
from tallyhouse.models.cleaning import EVENT_RULES, ORDER_RULES, CleaningRules
from tallyhouse.plans.lake import Lake
from tallyhouse.quality import suites
from tallyhouse.quality.audits import find_rejected_messages
from tallyhouse.session import run_concurrently


def run_layer_suites(lake: Lake, layer: str = "all") -> DataFrame:
    """Check the full tables of ``bronze``, ``silver``, ``gold`` or ``all`` and return one summary row per suite."""
    readers = {
        suites.BRONZE_CLICKSTREAM.name: lake.landed_events,
        suites.BRONZE_ORDERS.name: lake.landed_orders,
        suites.SILVER_CLICKSTREAM.name: lake.events.read,
        suites.SILVER_ORDERS.name: lake.orders.read,
        suites.GOLD_DAILY_REVENUE.name: lake.daily_revenue.read,
    }
    return union_by_name(
        suite.verdict(readers[suite.name]()) for suite in suites.get_suites(layer)
    )


def validate(lake: Lake, layer: str = "all", gate: bool = True) -> dict[str, bool]:
    """Run a layer's suites and return whether each passed. If ``gate`` is set, raise an error listing any failures."""
    return suites.enforce_quality(run_layer_suites(lake, layer), gate)


def quarantine(lake: Lake) -> dict[str, int]:
    """Overwrite both quarantine tables with the messages rejected by cleaning and return their row counts."""

    def write_rejected(
        table_name: str, messages: DataFrame, cleaning_rules: CleaningRules
    ) -> int:
        return lake.table(f"quarantine/{table_name}", "reason").overwrite(
            find_rejected_messages(messages, cleaning_rules)
        )

    tasks = {
        "clickstream": partial(
            write_rejected, "clickstream", lake.landed_events(), EVENT_RULES
        ),
        "orders": partial(write_rejected, "orders", lake.landed_orders(), ORDER_RULES),
    }
    return run_concurrently(lake.spark, tasks)
