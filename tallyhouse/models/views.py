"""Lazy DataFrame views of every model over a raw dataset, with no intermediate tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.business import is_completed
from tallyhouse.models import cleaning, gold, marts, staging
from tallyhouse.models.sessions import build_sessions
from tallyhouse.sources.dataset import Dataset


class Views:
    """Views for ad hoc queries. Each is a single plan over the raw files, so Spark can prune unused columns."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.dataset = Dataset(spark, data_dir)

    def operational(self, table_name: str) -> DataFrame:
        """Read a table from the copy of the operational database."""
        return self.dataset.database.read(table_name)

    @cached_property
    def bronze_events(self) -> DataFrame:
        return self.dataset.read("bronze_clickstream")

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return self.dataset.read("bronze_orders")

    @cached_property
    def events(self) -> DataFrame:
        return cleaning.clean_events(self.bronze_events)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.bronze_orders)

    @cached_property
    def completed_orders(self) -> DataFrame:
        return self.orders.filter(is_completed())

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.operational("users"))

    @cached_property
    def sessions(self) -> DataFrame:
        return build_sessions(self.events)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return gold.daily_revenue(self.orders)

    @cached_property
    def conversion_funnel(self) -> DataFrame:
        return gold.conversion_funnel(self.sessions)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return gold.customer_metrics(self.users, self.orders)

    @cached_property
    def staged_events(self) -> DataFrame:
        return staging.stage_events(self.bronze_events)

    @cached_property
    def staged_orders(self) -> DataFrame:
        return staging.stage_orders(self.operational("orders"))

    @cached_property
    def staged_users(self) -> DataFrame:
        return staging.stage_users(self.operational("users"))

    @cached_property
    def staged_products(self) -> DataFrame:
        return staging.stage_products(self.operational("products"))

    @cached_property
    def session_facts(self) -> DataFrame:
        return marts.session_facts(self.staged_events)

    @cached_property
    def order_facts(self) -> DataFrame:
        return marts.order_facts(self.staged_orders)

    @cached_property
    def user_activity(self) -> DataFrame:
        return marts.user_activity(
            self.staged_users, self.order_facts, self.session_facts
        )
