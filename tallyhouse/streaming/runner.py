"""Run streaming queries and write their micro-batches to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import create_empty_df
from tallyhouse.operators.matching import null_safe_anti_join
from tallyhouse.session import temporarily
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_PROVIDER_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
# State grows with the number of ids. The heap store is faster, but only suits streams with small state.
STATE_STORES = {
    "rocksdb": {
        f"{_STATE_STORE_PREFIX}.providerClass": f"{_PROVIDER_PACKAGE}.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    },
    "heap": {
        f"{_STATE_STORE_PREFIX}.providerClass": f"{_PROVIDER_PACKAGE}.HDFSBackedStateStoreProvider"
    },
}
POLL_INTERVAL_SECONDS = 5


class Batch(NamedTuple):
    """A micro-batch's id, and whether an earlier run started it and may have partially written it."""

    number: int
    is_replay: bool


BatchWriter = Callable[[DataFrame, Batch], object]


class LateRowsError(RuntimeError):
    """Raised when the watermark drops late rows, leaving the target table incomplete."""


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state store settings for a streaming query.

    Without an ``interval``, the query processes all available data and stops. With one, such as ``"1 minute"``,
    it triggers at that interval until stopped. Either way, the next run resumes from the checkpoint.
    ``state_store`` and ``state_partitions`` (default: one per core) cannot change once the checkpoint exists.
    """

    checkpoint: str
    interval: str | None = None
    state_store: str = "rocksdb"
    state_partitions: int | None = None

    def consume(
        self, stream: DataFrame, write: BatchWriter, output_mode: str = "append"
    ) -> None:
        """Call ``write`` on each micro-batch. After a failure, the last batch is replayed with the same id."""
        spark = stream.sparkSession
        started_batch_ids = Folder(spark, f"{self.checkpoint}/offsets").find("*")

        def process_batch(df: DataFrame, batch_id: int) -> None:
            # The streaming session has adaptive execution disabled. The union rebinds the batch to the caller's.
            write(
                create_empty_df(spark, df.schema).union(df),
                Batch(batch_id, str(batch_id) in started_batch_ids),
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        settings = STATE_STORES[self.state_store] | {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or spark.sparkContext.defaultParallelism
            ),
            # No writer here waits for the watermark, so skip no-data batches that would only advance it.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        with temporarily(spark, settings):
            query = writer.start(checkpointLocation=self.checkpoint)
        try:
            terminated = False
            while not terminated:
                terminated = query.awaitTermination(POLL_INTERVAL_SECONDS)
                _check_no_dropped_rows(query)
        finally:
            query.stop()


def append_once(
    table: Table, batch_df: DataFrame, keys: Sequence[str], batch: Batch
) -> int:
    """Idempotently append a batch of rows identified by ``keys``. A replay skips rows already written."""
    if batch.is_replay and table.exists():
        batch_df = materialize(batch_df)
        batch_df = null_safe_anti_join(
            batch_df, table.read(table.partitions_of(batch_df)), keys
        )
    return table.append(batch_df)


def first_seen(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the first batch that contains it. Requires ``update`` output mode.

    Streaming ``dropDuplicates`` shuffles every duplicate to one task, whereas an aggregation combines them before
    the shuffle. New rows are detected by the batch timestamp, which is constant within a batch and preserved on
    replay. A watermark on one of the columns bounds the state.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def computed_once(write: BatchWriter) -> BatchWriter:
    """Wrap a writer to cache each batch for safe reuse and skip empty batches other than batch 0.

    The batch is fully materialized first, which stateful streams require in order to commit their state.
    """

    def write_cached(batch_df: DataFrame, batch: Batch) -> None:
        batch_df.persist()
        try:
            if batch_df.count() or batch.number == 0:
                write(batch_df, batch)
        finally:
            batch_df.unpersist()

    return write_cached


def _check_no_dropped_rows(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise LateRowsError(
                f"batch {progress.batchId} had rows that came too far out of arrival order and were dropped; "
                "rebuild the table from a new checkpoint"
            )
