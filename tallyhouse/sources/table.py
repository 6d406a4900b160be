"""Tables stored as Hive-style partitioned directories, written by Spark's own writers and readable by any tool.

Rows are replaced by dynamic partition overwrite. Spark stages the new files and commits them only after every
task has succeeded, so an interrupted job leaves existing rows intact, and new rows may be computed from old ones.
An unpartitioned table gets a single bucket directory so that it can be written the same way::

    orders/date_partition=2025-06-30/part-....parquet
    daily_revenue/key_bucket=0/part-....parquet
"""

import json
import logging
import random
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import create_empty_df
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

BUCKET_COLUMN = "key_bucket"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Metadata that can't be inferred from directory names: partition column types and the schema of an empty table.
LAYOUT_FILE = "_layout.json"

# The values in a partition's path, as strings. When selecting partitions, a prefix matches all partitions under it.
Partition = tuple[str | None, ...]


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: partitioned by ``partition_by``, then bucketed by a hash of ``bucket_by``."""

    partition_by: list[str]
    bucket_by: str | None
    buckets: int
    format: str
    schema: dict | None = None

    @property
    def placing_columns(self) -> set[str]:
        """The partition and bucket key columns, which determine a row's directory."""
        return {*self.partition_by, self.bucket_by} - {None}

    def folder_columns(self) -> dict[str, Column]:
        columns = {name: F.col(name) for name in self.partition_by}
        if self.bucket_by:
            return columns | {
                BUCKET_COLUMN: F.pmod(
                    F.hash(F.col(self.bucket_by).cast("string")), F.lit(self.buckets)
                )
            }
        return columns or {BUCKET_COLUMN: F.lit(0)}


class Table:
    """A table in a format such as Parquet or ORC. Once written, it keeps its format and bucketing.

    Only one writer at a time is supported, and overwriting a partition invalidates earlier reads of it. Write
    methods return the number of rows written. They rebalance the data to avoid small files and split skewed
    partitions, unless ``arranged`` indicates that the caller has already repartitioned it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | Sequence[str] | None = None,
        bucket_by: str | None = None,
        buckets: int = 1,
        format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        partition_cols = (
            [partition_by]
            if isinstance(partition_by, str)
            else list(partition_by or ())
        )
        self._first_layout = Layout(partition_cols, bucket_by, buckets, format)

    def exists(self) -> bool:
        return self._folder.holds(LAYOUT_FILE)

    def layout(self) -> Layout:
        return (
            Layout(**json.loads(self._folder.read_text(LAYOUT_FILE)))
            if self.exists()
            else self._first_layout
        )

    def partitions(self) -> set[Partition]:
        """Return all partitions that have a directory, including truncated ones."""
        return set(self._folders(self.layout()))

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions that ``rows`` would be written to."""
        values = [
            F.nullif(value.cast("string"), F.lit(""))
            for value in self.layout().folder_columns().values()
        ]
        return {tuple(row) for row in rows.select(*values).distinct().collect()}

    def read(
        self, partitions: Iterable | None = None, if_absent: StructType | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions.

        If the table doesn't exist, return an empty DataFrame with the schema ``if_absent``, or raise if none is given.
        """
        layout = self.layout()
        if layout.schema is None and if_absent is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(layout.schema) if layout.schema else if_absent
        paths = (
            [self.path]
            if partitions is None
            else list(self._folders(layout, partitions).values())
        )
        if not (layout.schema and paths):
            return create_empty_df(self.spark, schema)
        rows = self.spark.read.load(paths, layout.format, schema, basePath=self.path)
        return rows.selectExpr(*[f"`{name}`" for name in schema.names])

    def overwrite(self, rows: DataFrame, arranged: bool = False) -> int:
        """Overwrite all rows and the schema. Existing rows are deleted first only if the partition columns change."""
        layout = self.layout()
        if self._asks_for_other_partitions(layout):
            layout = self._first_layout
            row_count, _ = self._write(
                materialize(rows), layout, "overwrite", arranged, "static"
            )
        else:
            row_count = self._replace(rows, layout, None, arranged)
        self._publish(layout, rows.schema)
        return row_count

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable = (), arranged: bool = False
    ) -> int:
        """Overwrite the partitions present in ``rows``, then truncate any of ``partitions`` that received no rows."""
        layout = self._layout_for_writing()
        self._publish(layout, _merge_schema(layout, rows.schema))
        return self._replace(rows, layout, partitions, arranged)

    def append(self, rows: DataFrame) -> int:
        """Append rows and merge the schemas. Columns missing from either side are read as null."""
        layout = self._layout_for_writing()
        self._publish(layout, _merge_schema(layout, rows.schema))
        return self._write(rows, layout, "append", arranged=False)[0]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _asks_for_other_partitions(self, stored_layout: Layout) -> bool:
        return self._first_layout.partition_by not in ([], stored_layout.partition_by)

    def _layout_for_writing(self) -> Layout:
        layout = self.layout()
        if self._asks_for_other_partitions(layout):
            raise ValueError(
                f"{self.path} is partitioned by {layout.partition_by}; only overwriting changes that"
            )
        return layout

    def _publish(self, layout: Layout, schema: StructType) -> None:
        updated_layout = replace(layout, schema=schema.toNullable().jsonValue())
        if updated_layout != layout:
            self._folder.write_text(LAYOUT_FILE, json.dumps(asdict(updated_layout)))

    def _folders(
        self, layout: Layout, named: Iterable | None = None
    ) -> dict[Partition, str]:
        prefixes = {()} if named is None else set(map(_normalize_partition, named))
        pattern = "/".join(f"{name}=*" for name in layout.folder_columns())
        paths = {
            _parse_partition_path(path): f"{self.path}/{path}"
            for path in prefixes and self._folder.find(pattern)
        }
        return {
            key: path
            for key, path in paths.items()
            if any(key[:n] in prefixes for n in range(len(key) + 1))
        }

    def _replace(
        self, rows: DataFrame, layout: Layout, named: Iterable | None, arranged: bool
    ) -> int:
        existing_paths = self._folders(layout, named)
        row_count, written_partitions = self._write(rows, layout, "overwrite", arranged)
        for partition in existing_paths.keys() - written_partitions:
            empty_df = create_empty_df(
                self.spark, rows.drop(*layout.partition_by).schema
            )
            empty_df.write.save(existing_paths[partition], layout.format, "overwrite")
        return row_count

    def _write(
        self,
        rows: DataFrame,
        layout: Layout,
        mode: str,
        arranged: bool,
        overwrite_mode: str = "dynamic",
    ) -> tuple[int, set[Partition]]:
        partition_cols = layout.folder_columns()
        if BUCKET_COLUMN in partition_cols:
            rows = rows.select("*", partition_cols[BUCKET_COLUMN].alias(BUCKET_COLUMN))
        if layout.placing_columns and not arranged:
            rows = rows.hint("rebalance", *partition_cols)
        partitions_type = (
            "array<struct<"
            + ", ".join(f"`{name}`: string" for name in partition_cols)
            + ">>"
        )
        metric_exprs = F.count("*").alias("rows"), F.collect_set(
            F.struct(*partition_cols)
        ).cast(partitions_type).alias("partitions")
        observation = Observation()
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "compression": "zstd",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
            # A unique attempt ID prevents this write from committing task files left behind by a killed job.
            "mapreduce.job.application.attempt.id": random.SystemRandom().randrange(
                1, 2**31
            ),
        }
        rows.observe(observation, *metric_exprs).write.save(
            self.path, layout.format, mode, list(partition_cols), **options
        )
        metrics = observation.get
        log.info("wrote %d rows to %s", metrics["rows"], self.path)
        return metrics["rows"], {
            _normalize_partition(tuple(values)) for values in metrics["partitions"]
        }


def _parse_partition_path(path: str) -> Partition:
    values = (segment.partition("=")[2] for segment in path.split("/"))
    return tuple(
        None if value == NULL_PARTITION_VALUE else unquote(value) for value in values
    )


def _normalize_partition(named: object) -> Partition:
    """Convert a value or tuple of values to Spark's partition value strings. Empty strings become null."""
    values = named if isinstance(named, tuple) else (named,)
    for value in values:
        if value is not None and type(value) not in (str, int, date):
            raise TypeError(
                f"name a partition of type {type(value).__name__} by its text"
            )
    return tuple(None if value in (None, "") else str(value) for value in values)


def _merge_schema(layout: Layout, new_schema: StructType) -> StructType:
    stored_schema = (
        StructType.fromJson(layout.schema) if layout.schema else StructType()
    )
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    for field in new_schema:
        if stored_types.get(field.name) not in (None, field.dataType.simpleString()):
            raise ValueError(
                f"{field.name} is stored as {stored_types[field.name]}, not {field.dataType.simpleString()}"
            )
    return StructType(
        stored_schema.fields
        + [field for field in new_schema if field.name not in stored_types]
    )
