"""Customer journey and conversion analytics. A session consists of all cleaned events with the same session id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import union_by_name
from tallyhouse.functions.money import to_cents
from tallyhouse.functions.text import label, search_term, url_page
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.timeline import steps_reached, with_previous
from tallyhouse.sources.scratch import materialize

EVENT_ORDER = ("event_ts", "event_id")

# A cart event only contributes to the cart value if its quantity and price match these formats.
QUANTITY_PATTERN = r"^\d{1,4}\z"
UNIT_PRICE_PATTERN = r"^\d{1,8}(\.\d{1,2})?\z"


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per start date that reach each step in order: product view, add to cart, checkout, purchase."""
    event_type = label("event_type")
    page_type = label("page_type")
    steps = {
        "viewed": (event_type == "page_view") & (page_type == "product"),
        "carted": event_type == "add_to_cart",
        "checked_out": page_type == "checkout",
        "purchased": event_type == "purchase",
    }
    sessions = steps_reached(events, "session_id", EVENT_ORDER, list(steps.values()))
    return sessions.groupBy(F.to_date("started_at").alias("session_date")).agg(
        F.count("*").alias("total_sessions"),
        *[
            F.count_if(F.col("steps_reached") >= step_num).alias(name)
            for step_num, name in enumerate(steps, start=1)
        ],
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return sessions with add-to-cart events not followed by a purchase, with the value of the abandoned items."""
    quantity = F.col("properties")["quantity"]
    price = F.col("properties")["price"]
    is_valid = quantity.rlike(QUANTITY_PATTERN) & price.rlike(UNIT_PRICE_PATTERN)
    line_value = F.when(
        is_valid, quantity.try_cast("decimal(4,0)") * price.try_cast("decimal(10,2)")
    ).otherwise(0)
    cart_adds = _with_last_purchase(
        events, "add_to_cart", F.col("user_id"), line_value.alias("value")
    )
    is_converted = F.coalesce(
        F.col("last_purchase_at") >= F.col("event_ts"), F.lit(False)
    )
    return (
        cart_adds.filter(F.col("session_id").isNotNull() & ~is_converted)
        .groupBy("session_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.count("*").alias("abandoned_adds"),
            F.max("event_ts").alias("last_add_at"),
            to_cents(F.sum("value")).alias("cart_value"),
        )
    )


def search_terms(events: DataFrame) -> DataFrame:
    """Count searches, sessions, zero-result searches and sessions with a subsequent purchase per search term."""
    properties = F.col("properties")
    searches = _with_last_purchase(
        events,
        "search",
        search_term(properties["query"]).alias("term"),
        (properties["results_count"] == "0").alias("found_nothing"),
    )
    per_session = (
        searches.filter(F.col("term") != "")
        .groupBy("term", "session_id")
        .agg(
            F.count("*").alias("searches"),
            F.count_if("found_nothing").alias("zero_results"),
            F.bool_or(F.col("last_purchase_at") >= F.col("event_ts")).alias(
                "converted"
            ),
        )
    )
    return per_session.groupBy("term").agg(
        F.sum("searches").alias("searches"),
        F.count("session_id").alias("search_sessions"),
        F.sum("zero_results").alias("zero_results"),
        F.count_if("converted").alias("converted_sessions"),
    )


def page_conversion_probability(
    events: DataFrame, max_transitions: int = 10
) -> DataFrame:
    """Compute each page's probability of leading to a purchase within ``max_transitions`` Markov chain steps.

    Sessions are truncated at their first purchase. Events are aggregated once into a sparse page transition
    matrix, and each additional step is one matrix-vector multiplication, implemented as a join and a sum.
    """
    page_events = events.filter(F.col("url").isNotNull()).select(
        "session_id",
        *EVENT_ORDER,
        url_page("url").alias("page"),
        (label("event_type") == "purchase").alias("buys"),
    )
    lookback_cols = {
        "came_from": F.col("page"),
        "bought_before": F.when(F.col("buys"), True),
    }
    transitions = materialize(
        with_previous(page_events, "session_id", EVENT_ORDER, lookback_cols)
        .filter(F.col("bought_before").isNull())
        .groupBy("came_from", F.when(~F.col("buys"), F.col("page")).alias("went_to"))
        .agg(F.count("*").alias("times"))
    )

    # Every page visit has exactly one outgoing transition, which may be an exit. A null ``went_to`` is a purchase.
    to_page = transitions.filter(F.col("went_to").isNotNull())
    to_purchase = transitions.filter(
        F.col("went_to").isNull() & F.col("came_from").isNotNull()
    )
    partial_counts = [
        to_page.select(
            F.col("went_to").alias("page"),
            F.col("times").alias("moves"),
            F.lit(0.0).alias("wins"),
        ),
        to_purchase.select(
            F.col("came_from").alias("page"),
            F.col("times").cast("double").alias("wins"),
        ),
    ]
    one_step_stats = materialize(_aggregate_page_transitions(partial_counts))

    page_stats = one_step_stats
    edges = to_page.dropna()
    for _ in range(max_transitions - 1):
        page_probs = page_stats.select(
            F.col("page").alias("went_to"),
            (F.col("wins") / F.col("moves")).alias("value"),
        )
        contributions = edges.join(page_probs, "went_to").select(
            F.col("came_from").alias("page"),
            (F.col("times") * F.col("value")).alias("wins"),
        )
        page_stats = materialize(
            _aggregate_page_transitions([one_step_stats, contributions])
        )
    return page_stats.select(
        "page", "moves", (F.col("wins") / F.col("moves")).alias("probability")
    )


def _aggregate_page_transitions(partial_counts: list[DataFrame]) -> DataFrame:
    """Sum outgoing transitions (``moves``) and expected conversions (``wins``) per page."""
    return (
        union_by_name(partial_counts)
        .groupBy("page")
        .agg(F.sum("moves").alias("moves"), F.sum("wins").alias("wins"))
    )


def _with_last_purchase(
    events: DataFrame, event_type: str, *columns: Column
) -> DataFrame:
    """Return events of the given type with the timestamp of their session's last purchase."""
    type_col = label("event_type")
    filtered_events = events.filter(type_col.isin(event_type, "purchase")).select(
        "session_id",
        *EVENT_ORDER,
        F.when(type_col == "purchase", F.col("event_ts")).alias("purchased_at"),
        *columns,
    )
    materialized = materialize(filtered_events)
    enriched = with_group_aggregates(
        materialized, "session_id", "event_id", last_purchase_at=(F.max, "purchased_at")
    )
    return enriched.filter(F.col("purchased_at").isNull())
