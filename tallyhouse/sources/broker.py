"""Read Kafka topics as message streams. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default maximum number of messages per micro-batch, by topic. Unlisted topics have no limit.
MESSAGES_PER_BATCH = {"clickstream": 50_000}


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster. ``options`` are passed to the connector and override the defaults set here."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, topic: str, batch_limit: int | None = None) -> DataFrame:
        """Stream a topic from the earliest offset, with up to ``batch_limit`` messages per micro-batch (0 for no limit)."""
        return records_to_messages(
            self.spark.readStream.load(
                format="kafka", **self.reader_options(topic, batch_limit)
            )
        )

    def reader_options(
        self, topic: str, batch_limit: int | None = None
    ) -> dict[str, str]:
        """Return the Kafka connector options for reading a topic."""
        max_offsets = (
            MESSAGES_PER_BATCH.get(topic) if batch_limit is None else batch_limit
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            **({"maxOffsetsPerTrigger": str(max_offsets)} if max_offsets else {}),
            # Split high-volume Kafka partitions across multiple Spark tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


def records_to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema used by the ingestion jobs."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("arrived_at"),
    )
