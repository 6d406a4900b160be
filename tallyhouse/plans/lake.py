"""Table paths and partitioning for the data lake."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import union_by_name
from tallyhouse.session import configure_session
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.table import Table

# Default bucket count for tables upserted by key, so that a small update rewrites few files.
NUM_KEY_BUCKETS = 4


class Lake:
    """The bronze, silver and gold tables under one root directory.

    ``archive`` is a dataset of inputs ingested before this lake existed. It is treated as bronze and read in
    place. Large fact tables are partitioned by date; tables with one row per day are not, since that would
    create one file per row. Choose ``buckets`` so that a bucket of the users table, or of one day of a live
    table, is about one large file. A table keeps the bucket count it was first written with.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive: Dataset | None = None,
        buckets: int = NUM_KEY_BUCKETS,
    ):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.archive = archive
        self.buckets = buckets

        self.bronze_events = self.table("bronze/clickstream", "date_partition")
        self.bronze_orders = self.table("bronze/orders", "date_partition")
        self.bronze_user_changes = self.table("bronze/user_changes", "date_partition")

        self.events = self.table("silver/clickstream", "date_partition")
        self.orders = self.table("silver/orders", "date_partition")
        self.sessions = self.table("silver/sessions", "date_partition")
        self.session_days = self.table("silver/session_days", "date_partition")
        self.users = self.table("silver/users", bucket_by="user_id")

        self.daily_revenue = self.table("gold/daily_revenue")
        self.conversion_funnel = self.table("gold/conversion_funnel")
        self.customer_metrics = self.table("gold/customer_metrics")

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "Lake":
        """Create an empty lake in the shared scratch directory, with the dataset at ``data_dir`` as its archive."""
        return cls(spark, new_scratch_path(spark, "lake"), Dataset(spark, data_dir))

    def table(
        self, name: str, partition_by: str | None = None, bucket_by: str | None = None
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            partition_by,
            bucket_by,
            self.buckets if bucket_by else 1,
        )

    def copy_of(self, table_name: str, partition_by: str | None = None) -> Table:
        """Return the bronze table for a database extract, prefixed to avoid colliding with a topic of the same name."""
        return self.table(f"bronze/db_{table_name}", partition_by)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/checkpoints/{stream_name}"

    def landed_events(self) -> DataFrame:
        """Read all bronze event messages, including archived ones."""
        return self._landed(self.bronze_events, "bronze_clickstream")

    def landed_orders(self) -> DataFrame:
        """Read all bronze order messages, including archived ones."""
        return self._landed(self.bronze_orders, "bronze_orders")

    def extracted(self, table_name: str) -> DataFrame:
        """Read the latest full extract of an operational table, falling back to the archive if the lake has none."""
        if self.archive and not self.copy_of(table_name).exists():
            return self.archive.database.read(table_name)
        return self.copy_of(table_name).read()

    def _landed(self, bronze_table: Table, archived_name: str) -> DataFrame:
        if not self.archive:
            return bronze_table.read()
        archived = self.archive.read(archived_name)
        return (
            union_by_name([archived, bronze_table.read()])
            if bronze_table.exists()
            else archived
        )
