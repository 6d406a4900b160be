"""The lake's live tables, each maintained by one streaming query."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.plans.lake import Lake
from tallyhouse.sources.broker import Broker
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.table import Table
from tallyhouse.streaming import events, ingest, orders
from tallyhouse.streaming.replay import replay_in_arrival_order
from tallyhouse.streaming.runner import StreamRun

DECODERS = {"clickstream": ingest.decode_events, "orders": ingest.decode_orders}


@dataclass(frozen=True)
class LiveTables:
    """Streaming jobs for the live tables. Each method runs one query and returns its target table.

    The queries read the ``broker``'s topics, or replay the lake's archive if there is no broker. See
    ``StreamRun`` for ``interval``, ``state_store`` and ``state_partitions``.
    """

    lake: Lake
    broker: Broker | Dataset | None = None
    batch_limit: int | None = None
    interval: str | None = None
    state_store: str = StreamRun.state_store
    state_partitions: int | None = None

    def clean_events(self) -> Table:
        """Deduplicate valid events, keeping the first arrival of each."""
        table = self.lake.table("live/clickstream", "date_partition")
        run = self._run("clickstream")
        events.append_deduplicated_events(self._landed("clickstream", run), table, run)
        return table

    def sessions(self) -> Table:
        """Track sessions per browser, including open sessions."""
        table = self.lake.table("live/sessions", "end_date", "anonymous_id")
        run = self._run("sessions")
        events.track_sessions(self._landed("clickstream", run), table, run)
        return table

    def traffic(self) -> Table:
        """Count events per type and sliding window."""
        table = self.lake.table("live/traffic")
        run = self._run("traffic")
        events.count_traffic(self._landed("clickstream", run), table, run)
        return table

    def daily_revenue(self) -> Table:
        """Aggregate daily revenue from the latest version of each order."""
        table = self.lake.table("live/daily_revenue")
        run = self._run("daily_revenue")
        completed_orders = self.lake.table(
            "live/completed_orders", "date_partition", "order_id"
        )
        orders.track_daily_revenue(
            self._landed("orders", run), table, completed_orders, run
        )
        return table

    def purchase_matches(self) -> Table:
        """Match purchase events to orders, keeping unmatched events."""
        table = self.lake.table("live/purchase_matches", "day", "user_id")
        run = self._run("purchase_matches")
        signals = self.lake.table("live/purchase_signals", "day")
        streams = self._landed("clickstream", run), self._landed("orders", run)
        orders.track_purchase_matches(*streams, table, signals, run)
        return table

    def _landed(self, topic: str, run: StreamRun) -> DataFrame:
        source, name = (
            (self.broker, topic)
            if self.broker
            else (self.lake.archive, f"bronze_{topic}")
        )
        if isinstance(source, Dataset) and self.batch_limit:
            stream = replay_in_arrival_order(
                source.stream(name), name, self.batch_limit, run
            )
        else:
            stream = source.stream(name, self.batch_limit)
        return DECODERS[topic](stream) if self.broker else stream

    def _run(self, name: str) -> StreamRun:
        return StreamRun(
            self.lake.checkpoint(f"live/{name}"),
            self.interval,
            self.state_store,
            self.state_partitions,
        )
