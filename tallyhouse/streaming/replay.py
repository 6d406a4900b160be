"""Replay stored messages as micro-batches in arrival order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import ARRIVAL_ORDER
from tallyhouse.sources.folders import Folder
from tallyhouse.streaming.runner import Batch, StreamRun


def replay_in_arrival_order(
    file_stream: DataFrame, name: str, files_per_batch: int, run: StreamRun
) -> DataFrame:
    """Replay a file stream in arrival order, with roughly ``files_per_batch`` files of data per micro-batch.

    Spark orders files by modification time, regardless of their contents. Pending files are therefore first
    range-partitioned by arrival order and staged alongside the run's checkpoint, so they survive a restart.
    """
    if run.interval:
        raise ValueError(
            "files still to come can't be put in order; leave out the batch limit or the interval"
        )
    spark = file_stream.sparkSession
    root = f"{run.checkpoint}-replay/{name}"
    staging_dir = Folder(spark, f"{root}/ranges")

    def stage_batch(batch_df: DataFrame, batch: Batch) -> None:
        num_partitions = max(
            1, math.ceil(batch_df.select("_file").distinct().count() / files_per_batch)
        )
        partitioned_df = batch_df.drop("_file").repartitionByRange(
            num_partitions, *ARRIVAL_ORDER
        )
        partitioned_df.write.parquet(
            f"{root}/ranges/{batch.number:010d}", mode="overwrite"
        )
        for mtime_seconds, file in enumerate(staging_dir.find("*/part-*"), start=1):
            staging_dir.set_modified(file, 1000 * mtime_seconds)

    StreamRun(f"{root}/progress").consume(
        file_stream.withColumn("_file", F.col("_metadata.file_path")), stage_batch
    )
    return (
        spark.readStream.schema(file_stream.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{root}/ranges/*")
    )
