"""Bronze stage: ingest raw data from topics, the operational database and file drops."""

import logging
from collections.abc import Mapping
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import functions as F

from tallyhouse.plans.lake import Lake
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.broker import Broker
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming import ingest
from tallyhouse.streaming.runner import StreamRun

log = logging.getLogger(__name__)

TOPICS = ("clickstream", "orders", "users")

# Tables to extract nightly, mapped to their partition column (None if unpartitioned).
NIGHTLY_EXTRACTS = {"users": None, "products": None}

# File suffix -> (reader for an explicit schema, reader that infers the schema).
FILE_READERS = {
    ".csv": (files.read_csv, files.infer_csv),
    ".json": (files.read_json, files.infer_json),
}


def ingest_topic(
    lake: Lake,
    broker: Broker | Dataset,
    topic: str,
    batch_limit: int | None = None,
    interval: str | None = None,
) -> None:
    """Ingest a topic into bronze, resuming from its checkpoint. User messages also update silver."""
    if topic not in TOPICS:
        raise ValueError(f"unknown topic {topic!r}; choose from {', '.join(TOPICS)}")
    messages = broker.stream(topic, batch_limit)
    run = StreamRun(lake.checkpoint(topic), interval)
    if topic == "clickstream":
        ingest.land_events(messages, lake.bronze_events, run)
    elif topic == "orders":
        ingest.land_orders(messages, lake.bronze_orders, run)
    else:
        ingest.land_users(messages, lake.bronze_user_changes, lake.users, run)


def extract_tables(
    lake: Lake,
    database: Database | Dataset,
    tables: Mapping[str, str | None] = NIGHTLY_EXTRACTS,
) -> dict[str, int]:
    """Overwrite each table's bronze copy with a full extract, and return the number of rows written per table."""

    def extract(name: str) -> int:
        df = database.read(name).withColumn("ingested_at", F.current_timestamp())
        return lake.copy_of(name, tables[name]).overwrite(df)

    return run_concurrently(
        lake.spark, {name: partial(extract, name) for name in tables}
    )


def ingest_files(
    lake: Lake,
    path: str,
    table_name: str,
    schema: str | None = None,
    only_new: bool = False,
) -> int:
    """Append a CSV or JSON file, or a directory of them, to a bronze table, and return the number of rows added.

    The schema is inferred if none is given. An unsupported suffix raises an error for a single file, but only
    logs a warning for a directory, so that one unexpected file doesn't block the rest. With ``only_new``,
    files whose names are already recorded in the table are skipped, which makes reruns idempotent.
    """
    location = Folder(lake.spark, path)
    if not location.exists():
        raise FileNotFoundError(f"there is no file or folder at {path}")
    suffix_counts = (
        {PurePosixPath(path).suffix.lower(): 1}
        if location.is_file()
        else files.count_by_suffix(lake.spark, path)
    )

    unsupported = ", ".join(
        f"{suffix or 'none'} ({suffix_counts[suffix]})"
        for suffix in sorted(suffix_counts.keys() - FILE_READERS)
    )
    if unsupported and location.is_file():
        raise ValueError(f"{path} has an unsupported suffix: {unsupported}")
    if unsupported:
        log.warning(
            "files in %s were not loaded because of their suffixes: %s",
            path,
            unsupported,
        )

    readers = [
        FILE_READERS[suffix] for suffix in FILE_READERS if suffix in suffix_counts
    ]
    dfs = [
        (
            read_with_schema(lake.spark, path, schema)
            if schema
            else read_with_inference(lake.spark, path)
        )
        for read_with_schema, read_with_inference in readers or [FILE_READERS[".csv"]]
    ]
    df = files.union_with_type_widening(dfs).withColumn(
        "ingested_at", F.current_timestamp()
    )
    table = lake.table(f"bronze/{table_name}")
    if only_new and table.exists():
        df = df.join(
            materialize(table.read().select("source_file").distinct()),
            "source_file",
            "left_anti",
        )
    return table.append(df.hint("rebalance"))
