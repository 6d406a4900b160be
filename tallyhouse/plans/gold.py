"""Gold stage: build the three business tables from the stored silver tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.models import gold
from tallyhouse.plans.lake import Lake
from tallyhouse.session import run_concurrently
from tallyhouse.sources.table import Table


def with_processing_time(df: DataFrame) -> DataFrame:
    """Add the ``processed_at`` audit timestamp that every gold table includes."""
    return df.withColumn("processed_at", F.current_timestamp())


def write_daily_revenue(lake: Lake) -> int:
    """Overwrite the gold daily revenue table."""
    return lake.daily_revenue.overwrite(
        with_processing_time(gold.daily_revenue(lake.orders.read()))
    )


def write_conversion_funnel(lake: Lake) -> int:
    """Overwrite the gold conversion funnel table."""
    return lake.conversion_funnel.overwrite(
        with_processing_time(gold.conversion_funnel(lake.sessions.read()))
    )


def write_customer_metrics(lake: Lake) -> int:
    """Overwrite the gold customer metrics table."""
    return lake.customer_metrics.overwrite(
        with_processing_time(
            gold.customer_metrics(lake.users.read(), lake.orders.read())
        )
    )


TASKS = {
    "daily_revenue": write_daily_revenue,
    "conversion_funnel": write_conversion_funnel,
    "customer_metrics": write_customer_metrics,
}


def run_gold(lake: Lake, task: str = "all") -> dict[str, int]:
    """Run the named task, or all tasks, and return the number of rows written by each."""
    if task not in (*TASKS, "all"):
        raise ValueError(
            f"unknown task {task!r}; choose from {', '.join(TASKS)} or all"
        )
    return run_concurrently(
        lake.spark,
        {
            name: partial(job, lake)
            for name, job in TASKS.items()
            if task in (name, "all")
        },
    )


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return the row count, record total and amount total for each gold table.

    Customer totals exclude orders from unknown users, so they can be lower than the revenue totals.
    """

    def compute_totals(
        name: str, table: Table, count_col: str, amount: Column
    ) -> DataFrame:
        return table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(count_col)).alias("record_total"),
            F.sum(amount).alias("amount_total"),
        )

    return union_by_name(
        [
            compute_totals(
                "daily_revenue",
                lake.daily_revenue,
                "order_count",
                F.col("gross_revenue"),
            ),
            compute_totals(
                "conversion_funnel",
                lake.conversion_funnel,
                "total_sessions",
                F.lit(None).cast("double"),
            ),
            compute_totals(
                "customer_metrics",
                lake.customer_metrics,
                "lifetime_orders",
                F.col("lifetime_value"),
            ),
        ]
    )


def build_daily_overview(lake: Lake) -> DataFrame:
    """Full outer join the daily revenue and conversion funnel tables on date."""
    revenue = lake.daily_revenue.read().select(
        "order_date", "order_count", "gross_revenue", "unique_customers"
    )
    funnel = lake.conversion_funnel.read().select(
        "date_partition", "total_sessions", "sessions_with_cart", "converted_sessions"
    )
    joined = revenue.join(
        funnel, F.col("order_date") == F.col("date_partition"), "full"
    )
    day = F.coalesce("order_date", "date_partition")
    return joined.select(day.alias("day"), *revenue.columns[1:], *funnel.columns[1:])
