"""Scratch space on storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.session import is_local_mode
from tallyhouse.sources.folders import Folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the folder that ``spark.checkpoint.dir`` names."""
    return f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates the lineage and gives joins accurate size statistics. The result survives executor loss.
    The files are deleted on application exit.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    Folder(rows.sparkSession, path).create_temporary()
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize a DataFrame and return it with an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("value")))
    return materialized, observation.get["value"]


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    """Return a temporary directory on this machine, for sessions running in local mode."""
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
