"""The lake's end-to-end nightly pipeline."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from tallyhouse.plans.bronze import NIGHTLY_EXTRACTS, extract_tables, ingest_topic
from tallyhouse.plans.gold import run_gold
from tallyhouse.plans.lake import Lake
from tallyhouse.plans.serving import ServingFolder, export_gold
from tallyhouse.plans.silver import run_silver
from tallyhouse.plans.validation import validate
from tallyhouse.session import run_concurrently
from tallyhouse.sources.broker import Broker
from tallyhouse.sources.database import Database
from tallyhouse.sources.dataset import Dataset


def run_nightly(
    lake: Lake,
    broker: Broker | Dataset,
    database: Database | Dataset,
    serving: Database | ServingFolder,
    today: date,
    quality_gate: bool = False,
    incremental: bool = False,
    extracts: Mapping[str, str | None] = NIGHTLY_EXTRACTS,
) -> dict[str, dict]:
    """Ingest, extract, rebuild silver and gold, validate and export; return each stage's row counts or check results.

    Each stage starts only after the previous one succeeds. Validation runs before the export, so with
    ``quality_gate`` a failed suite stops the data from reaching the dashboards. ``incremental`` is passed to the
    silver stage. ``extracts`` maps each operational table to extract to its partition column, or None.
    """
    ingest_tasks = {
        topic: partial(ingest_topic, lake, broker, topic)
        for topic in ("clickstream", "orders")
    }
    bronze_results = run_concurrently(
        lake.spark,
        {**ingest_tasks, "extract": partial(extract_tables, lake, database, extracts)},
    )
    report = {"extract": bronze_results["extract"]}
    report["silver"] = run_silver(lake, incremental=incremental)
    report["gold"] = run_gold(lake)
    report["validation"] = validate(lake, "all", quality_gate)
    report["serving"] = export_gold(lake, serving, today)
    return report
