"""The command line: one command per job, for a scheduler to call. A failed job exits with a non-zero status."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import reports
from tallyhouse.catalog import discover_queries
from tallyhouse.operators import layout
from tallyhouse.operators.merge import LOOKBACK_DAYS
from tallyhouse.plans import (
    bronze,
    erasure,
    gold,
    serving,
    silver,
    suppliers,
    validation,
)
from tallyhouse.plans.backfill import backfill
from tallyhouse.plans.lake import NUM_KEY_BUCKETS, Lake
from tallyhouse.plans.live import LiveTables
from tallyhouse.plans.nightly import run_nightly
from tallyhouse.plans.warehouse import MartSources, Warehouse
from tallyhouse.quality.suites import LAYERS
from tallyhouse.session import build_session
from tallyhouse.sources.broker import Broker
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.files import read_country_lookup
from tallyhouse.streaming.runner import STATE_STORES, StreamRun

LIVE_TABLES = (
    "clean_events",
    "sessions",
    "traffic",
    "daily_revenue",
    "purchase_matches",
)
REPORTS = (
    "revenue",
    "funnel",
    "top-customers",
    "revenue-by-status",
    "latest",
    "tiers",
    "status-mix",
)


class Commands:
    """What each command does with its parsed arguments. The docstrings are the commands' help."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    def ingest_topic(self) -> None:
        """Land a topic's waiting messages in bronze."""
        bronze.ingest_topic(
            self._lake(),
            self._broker(),
            self.args.topic,
            self.args.batch_limit,
            self.args.every,
        )

    def ingest_files(self) -> int:
        """Append a CSV or JSON file, or a folder of them, to a bronze table."""
        return bronze.ingest_files(
            self._lake(),
            self.args.path,
            self.args.table,
            self.args.schema,
            self.args.only_new,
        )

    def extract(self) -> dict:
        """Copy operational tables to bronze."""
        return bronze.extract_tables(self._lake(), self._database(), self._extracts())

    def silver(self) -> dict:
        """Rebuild the silver tables from bronze."""
        return silver.run_silver(self._lake(), self.args.task, self.args.incremental)

    def gold(self) -> dict:
        """Rebuild the gold tables from silver."""
        return gold.run_gold(self._lake(), self.args.task)

    def validate(self) -> dict:
        """Run a layer's quality suites, and fail if any does."""
        return validation.validate(
            self._lake(), self.args.layer, gate=not self.args.report_only
        )

    def quarantine(self) -> dict:
        """Store the messages that cleaning drops, with their reasons."""
        return validation.quarantine(self._lake())

    def export(self) -> dict:
        """Upsert the reports into the serving tables."""
        return serving.export_gold(self._lake(), self._serving(), self.args.now.date())

    def night(self) -> dict:
        """Land, extract, rebuild, validate and export."""
        systems = self._broker(), self._database(), self._serving()
        options = self.args.gate, self.args.incremental, self._extracts()
        return run_nightly(self._lake(), *systems, self.args.now.date(), *options)

    def backfill(self) -> dict:
        """Repair silver and gold for a range of dates."""
        return backfill(self._lake(), self.args.start, self.args.end)

    def erase(self) -> None:
        """Erase users from bronze, silver and gold."""
        erasure.erase_users(self._lake(), self.spark.read.parquet(self.args.users))

    def merge_feeds(self) -> dict:
        """Merge suppliers' feed files into a stored product table."""
        offers = suppliers.read_offers(
            self.spark, self.args.folder, self.spark.read.parquet(self.args.receipts)
        )
        outcomes = suppliers.merge_offers(self._lake().table(self.args.table), offers)
        return dict(outcomes.groupBy("outcome").count().collect())

    def warehouse(self) -> DataFrame:
        """Build or refresh the marts, and test them."""
        lake = self._lake()
        sources = MartSources.of(lake.landed_events(), self._database())
        warehouse = Warehouse(
            self.spark, f"{lake.root}/warehouse", self.args.lookback_days
        )
        return warehouse.build(
            sources, read_country_lookup(self.spark, self.args.countries), self.args.now
        )

    def live(self) -> None:
        """Keep a live table current from the topics."""
        settings = (
            self.args.batch_limit,
            self.args.every,
            self.args.state_store,
            self.args.state_partitions,
        )
        getattr(LiveTables(self._lake(), self._broker(), *settings), self.args.table)()

    def compact(self) -> int:
        """Rewrite a table's small files as large ones."""
        return layout.compact(
            self._lake().table(self.args.table), self.args.file_mb * 2**20
        )

    def cluster(self) -> int:
        """Rewrite a table so that filters on the given columns skip most files."""
        return layout.cluster(
            self._lake().table(self.args.table),
            self.args.columns,
            self.args.file_mb * 2**20,
        )

    def report(self) -> DataFrame:
        """Show a report from the stored tables."""
        lake, today = self._lake(), self.args.now.date()
        size = [] if self.args.size is None else [self.args.size]
        by_name = {
            "revenue": lambda: reports.revenue_growth(
                lake.daily_revenue.read(), today, *size
            ),
            "funnel": lambda: reports.funnel_report(
                lake.conversion_funnel.read(), today, *size
            ),
            "top-customers": lambda: reports.top_customers(
                lake.customer_metrics.read(), *size
            ),
            "revenue-by-status": lambda: reports.revenue_by_status(lake.orders.read()),
            "latest": lambda: reports.latest_periods(
                lake.daily_revenue.read(), lake.conversion_funnel.read()
            ),
            "tiers": lambda: reports.tier_summary(lake.customer_metrics.read()),
            "status-mix": lambda: reports.status_mix(lake.orders.read()),
        }
        return by_name[self.args.name]()

    def query(self) -> DataFrame:
        """Run a ready-made query over a dataset, or an analysis or a model over a lake."""
        queries = discover_queries()
        if self.args.name not in queries:
            raise SystemExit(
                f"unknown query {self.args.name!r}; choose from {', '.join(sorted(queries))}"
            )
        options = {
            name: value
            for name in ("today", "model_dir")
            if (value := getattr(self.args, name))
        }
        return queries[self.args.name](self.spark, self.args.folder, **options)

    def _lake(self) -> Lake:
        archive = self.args.archive and Dataset(self.spark, self.args.archive)
        return Lake(self.spark, self.args.lake, archive, self.args.buckets)

    def _extracts(self) -> dict[str, str | None]:
        named = (table.partition(":") for table in self.args.tables or ())
        return {
            name: column or None for name, _, column in named
        } or bronze.NIGHTLY_EXTRACTS

    def _broker(self) -> Broker | Dataset:
        if self.args.topics.startswith("kafka:"):
            return Broker(
                self.spark,
                self.args.topics.removeprefix("kafka:"),
                self._settings("kafka"),
            )
        return Dataset(self.spark, self.args.topics).topics

    def _database(self) -> Database | Dataset:
        if self.args.database.startswith("jdbc:"):
            return Database(self.spark, self.args.database, self._settings("database"))
        return Dataset(self.spark, self.args.database).database

    def _serving(self) -> Database | serving.ServingFolder:
        if self.args.serving.startswith("jdbc:"):
            return Database(self.spark, self.args.serving, self._settings("serving"))
        return serving.ServingFolder(self.spark, self.args.serving)

    def _settings(self, system: str) -> dict[str, str]:
        return (
            json.loads(self.args.connections.read_text()).get(system, {})
            if self.args.connections
            else {}
        )


def _argument(name: str, help_text: str, **settings) -> tuple[str, dict]:
    return name, {"help": help_text, **settings}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Analytics for an online store on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *arguments: tuple[str, dict]) -> None:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, settings in dict(arguments).items():
            command.add_argument(name, **settings)

    lake = [
        _argument("--lake", "the lake's root folder", required=True),
        _argument("--archive", "a dataset whose rows count as bronze too"),
        _argument(
            "--buckets",
            "the buckets of a new table that is updated by key",
            type=int,
            default=NUM_KEY_BUCKETS,
        ),
    ]
    connections = _argument(
        "--connections",
        "a JSON file of settings for kafka, database and serving",
        type=Path,
    )
    topics = [
        _argument("--topics", "kafka:HOST:PORT, or a dataset's folder", required=True),
        connections,
    ]
    database = [
        _argument("--database", "a JDBC URL, or a dataset's folder", required=True),
        connections,
    ]
    target = [
        _argument("--serving", "a JDBC URL, or a folder", required=True),
        connections,
    ]
    pace = [
        _argument(
            "--batch-limit",
            "the most messages, or files, in one batch; 0 for no limit",
            type=int,
        ),
        _argument(
            "--every", "keep running, with a batch this often, such as '1 minute'"
        ),
    ]
    now = _argument(
        "--now",
        "the run's date or time in UTC",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
    )
    stored = _argument("table", "a table of the lake, such as bronze/clickstream")
    file_size = _argument(
        "--file-mb",
        "the file size to aim for",
        type=int,
        default=layout.TARGET_FILE_BYTES // 2**20,
    )
    incremental = _argument(
        "--incremental",
        "clean only the messages landed since last time",
        action="store_true",
    )
    shown = _argument("--rows", "how many rows to print", type=int, default=100)

    add(
        Commands.ingest_topic,
        _argument("topic", "the topic", choices=bronze.TOPICS),
        *lake,
        *topics,
        *pace,
    )
    add(
        Commands.ingest_files,
        _argument("path", "a file or a folder"),
        _argument("table", "the bronze table's name"),
        _argument("--schema", "the columns as DDL; inferred if not given"),
        _argument(
            "--only-new",
            "pass over files whose names the table already holds",
            action="store_true",
        ),
        *lake,
    )
    add(
        Commands.extract,
        _argument("tables", "TABLE or TABLE:PARTITION_COLUMN", nargs="*"),
        *lake,
        *database,
    )
    task = partial(_argument, "task", "one table", nargs="?", default="all")
    add(Commands.silver, task(choices=[*silver.TASKS, "all"]), *lake, incremental)
    add(Commands.gold, task(choices=[*gold.TASKS, "all"]), *lake)
    add(
        Commands.validate,
        _argument(
            "layer", "the layer", nargs="?", default="all", choices=[*LAYERS, "all"]
        ),
        _argument(
            "--report-only", "succeed even if a suite fails", action="store_true"
        ),
        *lake,
    )
    add(Commands.quarantine, *lake)
    add(Commands.export, *lake, *target, now)
    gate = _argument("--gate", "don't export if a suite fails", action="store_true")
    tables = _argument(
        "--tables",
        "the tables to extract, as TABLE or TABLE:PARTITION_COLUMN",
        nargs="+",
    )
    add(
        Commands.night,
        *lake,
        *topics,
        *database,
        *target,
        now,
        gate,
        incremental,
        tables,
    )
    add(
        Commands.backfill,
        _argument("start", "the first date", type=date.fromisoformat),
        _argument("end", "the last date", type=date.fromisoformat),
        *lake,
    )
    add(Commands.erase, _argument("users", "a Parquet table of user_id values"), *lake)
    add(
        Commands.merge_feeds,
        _argument("folder", "the folder of feed files"),
        stored,
        _argument(
            "--receipts",
            "a Parquet table of each file_name and its received_at",
            required=True,
        ),
        *lake,
    )
    add(
        Commands.warehouse,
        _argument(
            "--countries", "the country lookup, as CSV or Parquet", required=True
        ),
        _argument(
            "--lookback-days",
            "how far back the daily marts are recomputed",
            type=int,
            default=LOOKBACK_DAYS,
        ),
        *lake,
        *database,
        now,
        shown,
    )
    add(
        Commands.live,
        _argument("table", "the live table", choices=LIVE_TABLES),
        _argument(
            "--state-store",
            "where state is kept",
            choices=STATE_STORES,
            default=StreamRun.state_store,
        ),
        _argument(
            "--state-partitions",
            "the partitions of a new stream's state; by default one per core",
            type=int,
        ),
        *lake,
        *topics,
        *pace,
    )
    add(Commands.compact, stored, file_size, *lake)
    add(
        Commands.cluster,
        stored,
        file_size,
        _argument("columns", "the columns to cluster by", nargs="+"),
        *lake,
    )
    size = _argument("--size", "the days, or the customers, to cover", type=int)
    add(
        Commands.report,
        _argument("name", "the report", choices=REPORTS),
        *lake,
        now,
        size,
        shown,
    )
    add(
        Commands.query,
        _argument("name", "the query"),
        _argument("folder", "the dataset's or the lake's folder"),
        _argument(
            "--today",
            "today's date, for a query that depends on it",
            type=date.fromisoformat,
        ),
        _argument(
            "--model-dir", "a new folder for the model, for a query that trains one"
        ),
        shown,
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print its rows or its counts."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = args.run(Commands(build_session(), args))
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2))
