"""A directory containing a snapshot of the store's raw inputs, one Parquet table per input.

``bronze_clickstream`` and ``bronze_orders`` are ingested messages, ``*_topic`` are unconsumed messages,
and ``db_*`` are tables of the operational database. The README lists them all.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.frames import convert_ntz_to_utc
from tallyhouse.session import configure_session

# The snapshot was taken at the start of this day. The built-in queries use it as the default current date.
SNAPSHOT_DAY = date(2025, 7, 1)


class Dataset:
    """Batch and streaming reader for ``<folder>/<name>.parquet``, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str, file_name: str = "{}.parquet"):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self._file_name = file_name

    @property
    def database(self) -> "Dataset":
        """The operational table snapshots, by table name. Can replace a ``Database`` for reads."""
        return Dataset(self.spark, self.folder, "db_{}.parquet")

    @property
    def topics(self) -> "Dataset":
        """The unconsumed messages, by topic name. Can replace a ``Broker`` for reads."""
        return Dataset(self.spark, self.folder, "{}_topic.parquet")

    def path(self, name: str) -> str:
        return f"{self.folder}/{self._file_name.format(name)}"

    def read(self, name: str, where: Column | str | None = None) -> DataFrame:
        """Read a table, optionally filtered by a predicate."""
        df = convert_ntz_to_utc(self.spark.read.parquet(self.path(name)))
        return df if where is None else df.filter(where)

    def stream(self, name: str, batch_limit: int | None = None) -> DataFrame:
        """Stream a table's files, oldest first, with at most ``batch_limit`` files per micro-batch."""
        reader = self.spark.readStream.schema(
            self.spark.read.parquet(self.path(name)).schema
        )
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        # The file source requires a directory or a glob. Braces make the path a glob, which can match a single file.
        return convert_ntz_to_utc(
            reader.parquet(f"{self.folder}/{{{self._file_name.format(name)}}}")
        )
