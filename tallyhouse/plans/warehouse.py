"""The mart job: build and test the lookup table, product history, dimensions and daily marts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.models import dimensions, marts, staging
from tallyhouse.operators.history import record_snapshot
from tallyhouse.operators.merge import LOOKBACK_DAYS, refresh_recent
from tallyhouse.quality.mart_tests import run_all_tests
from tallyhouse.session import configure_session, run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MartSources:
    """The raw inputs of the marts: bronze events and three operational tables."""

    bronze_clickstream: DataFrame
    db_orders: DataFrame
    db_users: DataFrame
    db_products: DataFrame

    @classmethod
    def of(
        cls, bronze_events: DataFrame, database: Database | Dataset
    ) -> "MartSources":
        """Load the sources, materializing live database tables so each is read once and all models see the same rows."""
        tables = [database.read(name) for name in ("orders", "users", "products")]
        return cls(
            bronze_events,
            *(map(materialize, tables) if isinstance(database, Database) else tables),
        )

    def staged(self) -> dict[str, DataFrame]:
        """Return the staging models, which are views and are never persisted."""
        return {
            "stage_clickstream": staging.stage_events(self.bronze_clickstream),
            "stage_orders": staging.stage_orders(self.db_orders),
            "stage_users": staging.stage_users(self.db_users),
            "stage_products": staging.stage_products(self.db_products),
        }


class Warehouse:
    """The mart tables stored under one root directory. Each write method returns a row count."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        """Open the warehouse at ``root``, defaulting to a new path in the shared scratch directory."""
        self.spark = configure_session(spark)
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.lookback_days = lookback_days

    def table(self, model: str) -> Table:
        return Table(self.spark, f"{self.root}/{model}")

    def snapshot_products(self, staged_products: DataFrame, run_at: datetime) -> int:
        """Record a full product snapshot in the history table."""
        return record_snapshot(
            self.table("product_history"), staged_products, "product_id", run_at
        )

    def replace_products(self, staged_products: DataFrame) -> int:
        return self.table("product_dimension").overwrite(
            dimensions.product_dimension(staged_products)
        )

    def replace_customers(self, activity: DataFrame, as_of_date: date) -> int:
        return self.table("customer_dimension").overwrite(
            _with_updated_at(dimensions.customer_dimension(activity, as_of_date))
        )

    def refresh_revenue(self, order_facts: DataFrame) -> int:
        """Build the revenue mart, or refresh it incrementally from the start of the lookback window."""
        return refresh_recent(
            self.table("revenue_mart"),
            "order_date",
            lambda since: _with_updated_at(marts.revenue_mart(order_facts, since)),
            self.lookback_days,
        )

    def refresh_funnel(self, staged_events: DataFrame) -> int:
        """Build the funnel mart, or refresh it incrementally from the start of the lookback window."""
        return self._refresh_funnel(partial(marts.session_facts_since, staged_events))

    def _refresh_funnel(
        self, get_sessions_since: Callable[[str | None], DataFrame]
    ) -> int:
        return refresh_recent(
            self.table("funnel_mart"),
            "session_date",
            lambda since: _with_updated_at(
                marts.funnel_mart(get_sessions_since(since), since)
            ),
            self.lookback_days,
        )

    def build(
        self, sources: MartSources, countries: DataFrame, run_at: datetime
    ) -> DataFrame:
        """Build or refresh all models, test them, and return row, test and failed test counts per model.

        Failed tests are logged and stored in ``test_results``; they don't roll back the build.
        """
        staging_models = sources.staged()
        orders = marts.order_facts(staging_models["stage_orders"])
        # Aggregate the largest table into sessions once for two models. Neither needs the expensive distinct count.
        sessions = materialize(
            marts.session_facts(staging_models["stage_clickstream"]).drop(
                "unique_page_types"
            )
        )
        activity = marts.user_activity(staging_models["stage_users"], orders, sessions)
        tasks = {
            "country_codes": partial(self.table("country_codes").overwrite, countries),
            "product_history": partial(
                self.snapshot_products, staging_models["stage_products"], run_at
            ),
            "customer_dimension": partial(
                self.replace_customers, activity, run_at.date()
            ),
            "product_dimension": partial(
                self.replace_products, staging_models["stage_products"]
            ),
            "date_dimension": partial(
                self.table("date_dimension").overwrite,
                dimensions.date_dimension(self.spark),
            ),
            "revenue_mart": partial(self.refresh_revenue, orders),
            "funnel_mart": partial(self._refresh_funnel, lambda since: sessions),
        }
        run_concurrently(self.spark, tasks)

        models = staging_models | {name: self.table(name).read() for name in tasks}
        results_table = self.table("test_results")
        results_table.overwrite(run_all_tests(vars(sources) | models))
        for test in results_table.read().filter(~F.col("success")).collect():
            log.warning(
                "%s: %s on %s failed for %d rows",
                test.table_name,
                test.rule,
                test.column_name,
                test.failed,
            )
        return _summarize_build(models, results_table.read())


def _with_updated_at(df: DataFrame) -> DataFrame:
    return df.withColumn("updated_at", F.current_timestamp())


def _summarize_build(
    models: dict[str, DataFrame], test_results: DataFrame
) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    row_counts = union_by_name(
        df.agg(F.lit(name).alias("model"), row_count) for name, df in models.items()
    )
    test_counts = test_results.groupBy(F.col("table_name").alias("model")).agg(
        F.count("*").cast("int").alias("test_count"),
        F.count_if(~F.col("success")).cast("int").alias("failed_tests"),
    )
    return row_counts.join(test_counts, "model", "left").fillna(0)
