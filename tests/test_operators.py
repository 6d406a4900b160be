"""Tests comparing the skew-safe operators with brute-force results on random rows with one hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.components import find_component_roots
from tallyhouse.operators.dedup import keep_first, keep_last
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.matching import matching, null_safe_anti_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.timeline import (
    build_activity_spans,
    assign_ranges,
    merge_spans,
    steps_reached,
    with_row_number,
    with_previous,
)
from tests.compare import assert_rows
from tests.rows import at

RANGE_ROWS = [1, 10, 100_000]


@pytest.fixture(scope="module")
def timeline_rows():
    """Return ``(key, time, id, value)`` rows with tied timestamps, sparse values, and null keys and timestamps."""
    rng = random.Random(1)
    keys = ["hot"] * 20 + [f"k{n}" for n in range(40)] + [None]
    timestamps = [
        at(minutes=10 * step, microseconds=offset)
        for step in range(40)
        for offset in (0, 1)
    ] + [None]
    values = [None] * 4 + [*range(1, 8)]
    return [
        (rng.choice(keys), rng.choice(timestamps), n, rng.choice(values))
        for n in range(600)
    ]


@pytest.fixture
def timeline(spark, timeline_rows):
    return create_literal_df(
        spark, timeline_rows, "key string, time timestamp, id int, value int"
    ).repartition(3)


def group_by_key(rows) -> dict:
    rows_by_key = defaultdict(list)
    for row in sorted(row for row in rows if row[0] and row[1]):
        rows_by_key[row[0]].append(row)
    return rows_by_key


def test_keep_first_and_last_treat_null_as_earliest(spark):
    df = create_literal_df(
        spark,
        [("a", None), ("a", 1), ("a", 2), ("a", 2), ("b", None), (None, 5)],
        "key string, n int",
    )
    assert_rows(keep_last(df, ["key"], ["n"]), [("a", 2), ("b", None), (None, 5)])
    assert_rows(keep_first(df, ["key"], ["n"]), [("a", None), ("b", None), (None, 5)])


def test_group_aggregates_match_brute_force(timeline, timeline_rows):
    def aggregate_group(key):
        group = [row for row in timeline_rows if key and row[0] == key]
        return sum(row[2] for row in group) if group else None, max(
            (row[3] for row in group if row[3]), default=None
        )

    result = with_group_aggregates(
        timeline, "key", "id", total=(F.sum, "id"), highest=(F.max, "value")
    )
    assert_rows(result, [(*row, *aggregate_group(row[0])) for row in timeline_rows])


@pytest.mark.parametrize("range_rows", RANGE_ROWS)
def test_with_previous_crosses_range_boundaries_and_ignores_nulls(
    timeline, timeline_rows, range_rows
):
    expected = []
    for rows in group_by_key(timeline_rows).values():
        last_id = last_value = None
        for row in rows:
            expected.append((*row, last_id, last_value))
            last_id, last_value = row[2], row[3] or last_value
    lag_cols = {"last_id": F.col("id"), "last_value": F.col("value")}
    assert_rows(
        with_previous(timeline, "key", ["time", "id"], lag_cols, range_rows), expected
    )


@pytest.mark.parametrize("range_rows", RANGE_ROWS)
def test_funnel_steps_must_occur_in_strict_order(timeline, timeline_rows, range_rows):
    # Each value is a bitmask of matching steps. A row may match several steps but must count for only one.
    masks = [1, 2, 4, 1]
    expected = []
    for key, rows in group_by_key(timeline_rows).items():
        step_count = 0
        for row in rows:
            step_count += step_count < len(masks) and bool(
                (row[3] or 0) & masks[step_count]
            )
        expected.append((key, rows[0][1], step_count))
    assert len({row[2] for row in expected}) >= 4
    steps = [F.col("value").bitwiseAND(mask) > 0 for mask in masks]
    assert_rows(
        steps_reached(timeline, "key", ["time", "id"], steps, range_rows), expected
    )


def test_hot_key_with_tied_timestamps_is_split_across_ranges_in_order(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(150_000).select(key.alias("key"), F.lit(at()).alias("time"), "id")
    order_by = ["time", "id"]
    assert (
        assign_ranges(df, "key", order_by)
        .groupBy("key", "_range")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 20_000
    )
    lagged_df = with_previous(df, "key", order_by, {"before": F.col("id")})
    assert (
        lagged_df.filter("before <=> if(key < 0 AND id > 0, id - 3, NULL)").count()
        == 150_000
    )
    assert (
        with_row_number(df, "key", order_by, "place")
        .filter("place = if(key < 0, id / 3, 0) + 1")
        .count()
        == 150_000
    )


def test_matching_is_exact_when_filter_is_saturated(
    timeline, timeline_rows, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.matching.FILTER_WORDS", 2)
    lookup_keys = {(row[0], row[3]) for row in timeline_rows[:60]}
    join_cols = ["key", "value"]
    matched = [row for row in timeline_rows if (row[0], row[3]) in lookup_keys]
    assert_rows(matching(timeline, timeline.filter("id < 60"), join_cols), matched)
    assert null_safe_anti_join(
        timeline, timeline.filter("id < 60"), join_cols
    ).count() == len(timeline_rows) - len(matched)


@pytest.mark.parametrize("gap", [timedelta(minutes=10), timedelta(minutes=30)])
def test_spans_split_only_where_the_gap_is_exceeded(timeline, timeline_rows, gap):
    expected = []
    for key, rows in group_by_key(timeline_rows).items():
        runs = [[rows[0][1]]]
        for prev_ts, ts in pairwise(row[1] for row in rows):
            runs.append([ts]) if ts - prev_ts > gap else runs[-1].append(ts)
        expected += [
            (key, span_no, run[0], run[-1], len(run))
            for span_no, run in enumerate(runs, start=1)
        ]
    spans = build_activity_spans(timeline, "key", "time", gap, {"rows": F.count("*")})
    assert_rows(merge_spans(spans, "key", gap, ["rows"]), expected)


def test_nested_span_does_not_truncate_enclosing_span(spark):
    spans = [
        ("k", at(), at(hours=5), 1),
        ("k", at(hours=1), at(hours=1), 1),
        ("k", at(hours=5.5), at(hours=6), 1),
    ]
    df = create_literal_df(
        spark, spans, "key string, span_start timestamp, span_end timestamp, n int"
    )
    assert_rows(
        merge_spans(df, "key", timedelta(minutes=30), ["n"]),
        [("k", 1, at(), at(hours=6), 3)],
    )


@pytest.mark.parametrize("accuracy", [10, 200, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(6001)],
        "tied": [rng.choice([1.0, 1.0, 1.0, 2.0, rng.random()]) for _ in range(3000)],
        "ten": [float(n) for n in range(10)],
        None: [-4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    quantiles = {
        f"p{percent}": Fraction(percent, 100) for percent in (0, 20, 50, 90, 100)
    }
    expected = [
        (
            name,
            len(values),
            *[
                sorted(values)[max(1, math.ceil(q * len(values))) - 1]
                for q in quantiles.values()
            ],
        )
        for name, values in groups.items()
    ]
    df = create_literal_df(spark, rows, "name string, value double").repartition(7)
    assert_rows(
        exact_quantiles(df, ["name"], "value", quantiles, accuracy=accuracy), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(2000, leaf) for leaf in range(1000, 1200)],
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    edges_with_duplicates = create_literal_df(
        spark, [*edges, *edges[:9], (None, 7)], "a bigint, b bigint"
    )
    assert_rows(find_component_roots(edges_with_duplicates, "a", "b"), expected)


@pytest.mark.parametrize(
    "min_baskets, small_basket", [(1, 4), (2, 1), (3, 4), (3, 100), (5, 4)]
)
def test_frequent_pair_counts_are_exact_for_large_baskets(
    spark, min_baskets, small_basket
):
    rng = random.Random(4)
    baskets = [
        rng.choices([None, 0, 0, *range(40)], k=rng.choice([0, 1, 2, 3, 4, 9, 25]))
        for _ in range(60)
    ]
    itemsets = [sorted(set(items) - {None}) for items in baskets]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    total = sum(map(bool, itemsets))
    expected = [
        (a, b, n, item_counts[a], item_counts[b], total)
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    df = create_literal_df(
        spark, enumerate([*baskets, None]), "basket_id int, items array<int>"
    )
    assert_rows(find_frequent_pairs(df, min_baskets, small_basket), expected)


def test_frequent_pairs_handle_huge_baskets_without_enumerating_all_pairs(spark):
    last_item = F.when(F.col("id") < 2, 60_000).otherwise(2)
    baskets = spark.range(3).select(
        F.col("id").alias("basket_id"), F.sequence(F.lit(1), last_item).alias("items")
    )
    assert_rows(find_frequent_pairs(baskets, 3), [(1, 2, 3, 3, 3, 3)])
