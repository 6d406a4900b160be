"""Test per-source targets against a reference implementation, and sampling against those targets."""

import random
from collections import Counter
from itertools import cycle

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import mix, plan_mix, weights_by_name, round_robin_weights
from tallyhouse.session import temporarily
from tests.llm.corpus import EDGE_CASE_ROWS, documents, canonicalize_rows, split_words

ROUND_ROBIN_WEIGHTS = round_robin_weights([3, 1, 2])


def brute_force_targets(sizes: dict, epochs: float = 1.5, max_epochs: int = 2) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = epochs * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if targets[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(plan: list) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = brute_force_targets(source_sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    source_names = ["hot", "B", "a", "", "é", "～", "\U0001f600", "a10", None]
    sources = rng.choices(source_names, [40, 9, 1, 4, 12, 2, 15, 3, 8], k=900)
    rows = [(n, "w " * rng.randrange(60)) for n in range(900)] + [
        *EDGE_CASE_ROWS,
        (999, " "),
        (998, "w " * 200_000),
    ]
    return rows, [*sources, *["hot"] * len(EDGE_CASE_ROWS), "wordless", "one long text"]


def test_plan_meets_targets_regardless_of_partitioning(spark, corpus):
    rows, sources = corpus
    plan = plan_mix(
        documents(spark, rows, source=sources), ROUND_ROBIN_WEIGHTS, 1.5, 2
    ).collect()
    assert canonicalize_rows(
        (row.doc_id, row.size) for row in plan
    ) == canonicalize_rows((n, len(split_words(text))) for n, text in rows)
    assert_meets_targets(plan)
    repartitioned_plan_df = plan_mix(
        documents(spark, rows[::-1], 7, source=sources[::-1]),
        ROUND_ROBIN_WEIGHTS,
        1.5,
        2,
    )
    assert canonicalize_rows(repartitioned_plan_df.collect()) == canonicalize_rows(plan)


def test_mix_repeats_full_rows_as_planned_without_python_udfs(spark, corpus):
    docs_df = documents(spark, corpus[0][:-1], source=corpus[1][:-1])
    plan = plan_mix(docs_df, ROUND_ROBIN_WEIGHTS, 1.5, 2).collect()
    mixed_df = mix(docs_df, ROUND_ROBIN_WEIGHTS, 1.5, 2)
    assert_meets_targets(plan)
    expected = canonicalize_rows(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and canonicalize_rows(mixed_df.select("doc_id", "source").collect()) == expected
    )
    assert (
        canonicalize_rows(
            mix(docs_df, ROUND_ROBIN_WEIGHTS, 1.5, 2, seed=1)
            .select("doc_id", "source")
            .collect()
        )
        != expected
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_texts_are_shuffled_once_when_plan_is_too_large_to_broadcast(spark, tiny_dir):
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix(
            spark.read.parquet(f"{tiny_dir}/documents.parquet"),
            ROUND_ROBIN_WEIGHTS,
            1.5,
            2,
        )
        assert (
            mixed_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 2
        )


def test_duplicate_rows_are_sampled_individually(spark):
    docs_df = spark.range(100_000).selectExpr(
        "7L AS doc_id", "'w' AS text", "'a' AS source", "map(1, 2) AS extra"
    )
    assert dict(
        plan_mix(docs_df, ROUND_ROBIN_WEIGHTS, 1.25, 2)
        .groupBy("copies")
        .count()
        .collect()
    ) == {1: 75_000, 2: 25_000}
    assert mix(docs_df, ROUND_ROBIN_WEIGHTS, 1.25, 2).count() == 125_000


def test_named_weights_with_excess_budget_are_capped_at_max_epochs(spark):
    docs_df = documents(spark, [(n, "w w") for n in range(3)], source=["a", "b", None])
    plan_df = plan_mix(
        docs_df, weights_by_name({"a": 1, "b": 9}), epochs=9, max_epochs=3
    )
    assert canonicalize_rows(
        plan_df.select("source", "target", "taken").collect()
    ) == canonicalize_rows([("a", 6.0, 6), ("b", 6.0, 6), (None, 0.0, 0)])


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(documents(spark, [], source=[]), ROUND_ROBIN_WEIGHTS, 1.5, 2).collect()
        == []
    )


def test_source_mix_query_meets_targets(spark, small_dir):
    assert_meets_targets(queries.source_mix(spark, small_dir).collect())
