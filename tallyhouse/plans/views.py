"""Views over a lake's stored tables, so each analysis avoids cleaning the raw inputs again."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.views import Views
from tallyhouse.plans.lake import Lake
from tallyhouse.sources.folders import Folder


class LakeViews(Views):
    """Views backed by a lake's bronze, silver and gold tables. All other views are derived from these."""

    def __init__(self, lake: Lake):
        self.lake = lake

    @property
    def bronze_events(self) -> DataFrame:
        return self.lake.landed_events()

    @property
    def bronze_orders(self) -> DataFrame:
        return self.lake.landed_orders()

    @property
    def events(self) -> DataFrame:
        return self.lake.events.read()

    @property
    def orders(self) -> DataFrame:
        return self.lake.orders.read()

    @property
    def users(self) -> DataFrame:
        return self.lake.users.read()

    @property
    def sessions(self) -> DataFrame:
        return self.lake.sessions.read()

    @property
    def daily_revenue(self) -> DataFrame:
        return self.lake.daily_revenue.read()

    @property
    def conversion_funnel(self) -> DataFrame:
        return self.lake.conversion_funnel.read()

    @property
    def customer_metrics(self) -> DataFrame:
        return self.lake.customer_metrics.read()

    def operational(self, table: str) -> DataFrame:
        return self.lake.extracted(table)


def open_views(spark: SparkSession, data_dir: str) -> Views:
    """Return lake views if ``data_dir`` contains a silver layer, otherwise views over the raw dataset."""
    return (
        LakeViews(Lake(spark, data_dir))
        if Folder(spark, f"{data_dir}/silver").exists()
        else Views(spark, data_dir)
    )
