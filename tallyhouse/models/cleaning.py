"""Transform raw messages into typed, validated and deduplicated silver rows.

Rows are validated before they are deduplicated, so an invalid duplicate never replaces a valid record.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions import evaluate_once
from tallyhouse.functions.text import labels
from tallyhouse.functions.times import read_time
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.matching import matching, split_candidate_duplicates
from tallyhouse.schemas import ARRIVAL_ORDER, USER_MESSAGE_SCHEMA

ORDER_TIMES = ("created_at", "updated_at", "shipped_at", "delivered_at")


@dataclass(frozen=True)
class CleaningRules:
    """Validation and deduplication rules for a topic, shared by silver cleaning and the quarantine.

    ``requirements`` maps each rejection reason to the SQL predicate that a valid row must satisfy, evaluated on
    the output of ``typed``. The latest valid message per key, sorted by ``order``, is kept.
    """

    key: str
    order: tuple[str, ...]
    typed: Callable[[DataFrame], DataFrame]
    requirements: Mapping[str, str]

    def valid(self, messages: DataFrame) -> DataFrame:
        """Return the typed messages that pass every validation rule. Also supports streaming DataFrames."""
        return self.typed(messages).filter(
            " AND ".join(f"({condition})" for condition in self.requirements.values())
        )

    def kept(self, messages: DataFrame, few_copies: bool = False) -> DataFrame:
        """Return the latest valid message per key.

        ``few_copies`` returns the same rows but shuffles only candidate duplicates, at the cost of extra scans.
        Use it when reading full rows from a stored table in which most keys are unique.
        """
        if few_copies:
            candidate_duplicates, unique_messages = split_candidate_duplicates(
                messages, [self.key]
            )
            return self.valid(unique_messages).unionByName(
                self.kept(candidate_duplicates)
            )
        return keep_last(self.valid(messages), [self.key], self.order)

    def kept_of(self, messages: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Apply ``kept`` to only the keys in ``keys_df``. Messages with other keys are not shuffled."""
        return self.kept(matching(messages, keys_df, [self.key]))

    def first_fault(self) -> Column:
        """Return the name of the first validation rule that a typed message fails, or null if it is valid."""
        checks = self.requirements.items()
        return F.coalesce(
            *[
                F.when(F.expr(f"({condition}) IS NOT TRUE"), reason)
                for reason, condition in checks
            ]
        )


def _normalize_events(messages: DataFrame) -> DataFrame:
    events = messages.drop("raw_json").withColumn(
        "event_ts", evaluate_once(read_time("timestamp"))
    )
    normalized_cols = {
        **labels("device"),
        "browser": F.trim("browser"),
        "os": F.trim("os"),
    }
    return events.withColumns(
        {**normalized_cols, "date_partition": F.to_date("event_ts")}
    )


def _normalize_orders(messages: DataFrame) -> DataFrame:
    normalized_cols = {
        **labels("status"),
        **{name: read_time(name) for name in ORDER_TIMES},
    }
    return (
        messages.drop("raw_json")
        .withColumns(normalized_cols)
        .withColumn("date_partition", F.to_date("created_at"))
    )


EVENT_RULES = CleaningRules(
    key="event_id",
    order=ARRIVAL_ORDER,
    typed=_normalize_events,
    requirements={
        "missing_id": "event_id IS NOT NULL",
        "missing_type": "event_type IS NOT NULL",
        "bad_time": "event_ts IS NOT NULL",
    },
)

ORDER_RULES = CleaningRules(
    key="order_id",
    order=("updated_at", *ARRIVAL_ORDER),
    typed=_normalize_orders,
    requirements={
        "missing_id": "order_id IS NOT NULL",
        "missing_user": "user_id IS NOT NULL",
        # Spark sorts NaN above infinity, so the upper bound rules out both.
        "bad_total": "total_amt > 0 AND total_amt < double('infinity')",
    },
)


def clean_events(messages: DataFrame, few_copies: bool = False) -> DataFrame:
    """Return the latest valid message per event, with ``event_ts`` and its date as ``date_partition``."""
    return EVENT_RULES.kept(messages, few_copies)


def clean_orders(messages: DataFrame) -> DataFrame:
    """Return each order's latest valid version, with parsed timestamps and its creation date as ``date_partition``."""
    return ORDER_RULES.kept(messages)


def filter_valid_users(users: DataFrame) -> DataFrame:
    """Keep extracted or decoded users that have an id and an email, normalising labels and parsing timestamps."""
    dtypes = dict(users.dtypes)
    timestamp_cols = {
        name: read_time(name)
        for name in ("created_at", "updated_at")
        if dtypes[name] == "string"
    }
    valid_users = users.filter(
        F.col("user_id").isNotNull() & F.col("email").isNotNull()
    )
    return valid_users.withColumns(
        {**labels("email", "segment", "acquisition_channel"), **timestamp_cols}
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Deduplicate valid users by id, keeping the most recently updated row."""
    return keep_last(
        filter_valid_users(users).select(*user_columns()),
        ["user_id"],
        ["updated_at", "email"],
    )


def user_columns() -> list[str]:
    """Return the user column names, excluding ingestion metadata."""
    return StructType.fromDDL(USER_MESSAGE_SCHEMA).names
