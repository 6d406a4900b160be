"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tallyhouse.llm import jaccard, queries
from tallyhouse.llm.jaccard import (
    JaccardThreshold,
    drop_near_duplicates,
    near_duplicate_groups,
    ordered_sets,
    similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_text,
    canonicalize_rows,
    split_words,
)


def shingles(text: str | None, width: int) -> set:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def brute_force_clusters(rows, threshold_pct: int = 75, width: int = 5):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (row[0], len(shingle_set), min(ids_by_label[label], default=None))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def test_groups_match_brute_force_on_ties_chains_and_edge_cases(spark):
    words = random_text(200, 1).split()
    long_text = random_text(60_000, 2)
    texts = [
        " ".join(words[:44]),
        " ".join(words[:34]).upper(),
        random_text(44, 3),
        " ".join(random_text(44, 3).split()[:33]),
        *[" ".join(words[50 + 8 * step : 130 + 8 * step]) for step in range(9)],
        "Three short words",
        "three\tSHORT\nwords ",
        "three short",
        "ÉCOLE",
        "école",
        "a b c d e " * 50,
        "a b c d e " * 2,
        long_text,
        apply_random_edits(long_text, 500, 0),
    ]
    rows = [
        *zip(range(len(texts), 0, -1), texts),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        (9005, texts[2]),
    ]
    actual = near_duplicate_groups(
        documents(spark, rows), shard_bytes=100_000
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(brute_force_clusters(rows))
    component_by_id = {row.doc_id: row.component_id for row in actual}
    assert (
        component_by_id[len(texts)] == len(texts) - 1
    ), "30 of 40 shingles is exactly the threshold"
    assert (
        component_by_id[len(texts) - 2] != component_by_id[len(texts) - 3]
    ), "29 of 40 is below it"


@pytest.mark.parametrize("percent, width", [(75, 5), (50, 1)])
def test_finds_groups_near_threshold_without_central_document(spark, percent, width):
    rng = random.Random(percent)
    rows = [
        (
            n,
            apply_random_edits(
                random_text(60 + 20 * (n % 3), n % 3), rng.randint(1, 4), n
            ),
        )
        for n in range(240)
    ]
    rows += [
        (1000 + n, " ".join(rng.sample(random_text(60, 9).split(), rng.randint(1, 14))))
        for n in range(200)
    ]
    actual = near_duplicate_groups(
        documents(spark, rows), percent / 100, width
    ).collect()
    expected = brute_force_clusters(rows, percent, width)
    assert 10 < len({component for *_, component in expected}) < len(rows) - 10
    assert canonicalize_rows(actual) == canonicalize_rows(expected)


def test_similar_pairs_lists_each_pair_of_distinct_sets_once(spark):
    rows = [
        (n, apply_random_edits(random_text(100 + 50 * (n % 2), n % 2), n % 5, n))
        for n in range(150)
    ] + EDGE_CASE_ROWS[:3]
    min_ids = {frozenset(shingles(text, 5)): doc_id for doc_id, text in reversed(rows)}
    pairs = [
        (*sorted([min_ids[a], min_ids[b]]), len(a & b) / len(a | b))
        for a, b in combinations(min_ids, 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.75]
    assert len(expected) > 500 and canonicalize_rows(
        similar_pairs(documents(spark, rows)).collect()
    ) == canonicalize_rows(expected)


def test_link_counts_cover_every_row_including_duplicates(spark):
    rows = (
        [
            (n, apply_random_edits(random_text(100, n % 2), n % 5, n % 30))
            for n in range(90)
        ]
        + EDGE_CASE_ROWS
        + [(None, random_text(100, 0))]
    )
    shingle_sets = [(doc_id, shingles(text, 5)) for doc_id, text in rows]

    def build_expected_row(doc_id, shingle_set):
        if not shingle_set:
            return doc_id, doc_id, 0
        min_id = min(
            (
                other_id
                for other_id, other in shingle_sets
                if other == shingle_set and other_id is not None
            ),
            default=None,
        )
        return (
            doc_id,
            min_id,
            sum(
                4 * len(shingle_set & other) >= 3 * len(shingle_set | other)
                for _, other in shingle_sets
            )
            - 1,
        )

    actual = jaccard.link_counts(documents(spark, rows), shard_bytes=5_000).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        [build_expected_row(*row) for row in shingle_sets]
    )
    assert jaccard.link_counts(documents(spark, [])).collect() == []


def test_connects_large_near_duplicate_group_without_comparing_all_pairs(
    spark, monkeypatch
):
    template = random_text(300, 0)
    candidate_counts = []
    original_verified = jaccard._verified
    rows = [(n, apply_random_edits(template, 2, n)) for n in range(1500)]

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert {
        row.component_id
        for row in near_duplicate_groups(documents(spark, rows)).collect()
    } == {0}
    assert sum(candidate_counts) < 100 * len(rows)


def test_prefix_is_extended_only_while_cost_is_low(spark):
    common_shingles = list(range(1000, 1060))
    nodes = [(n, 70, common_shingles + list(range(2000, 2010))) for n in range(2, 50)]
    # Eleven rare shingles fill the shortest prefix, so any longer prefix would include common shingles.
    nodes += [
        (0, 70, [*range(11), *common_shingles[:59]]),
        (1, 70, [*range(10, 21), *common_shingles[:59]]),
    ]
    nodes_df = spark.createDataFrame(
        nodes, "node long, size long, shingles array<long>"
    )
    sets_df = ordered_sets(nodes_df, JaccardThreshold.of(0.75))
    levels = {row.node: row.level for row in sets_df.collect()}
    assert levels[0] == 1 and levels[2] > 1


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = random_text(200, 0)
    rows = [
        (None, text),
        (7, text),
        (3, apply_random_edits(text, 1, 0)),
        (3, apply_random_edits(text, 1, 0)),
        (5, random_text(200, 1)),
        (6, None),
    ]
    docs_df = documents(
        spark, [*rows, (8, "")], source=["a", "b", "d", "c", None, "e", "f"]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert canonicalize_rows(
        deduplicated_df.select("doc_id", "source").collect()
    ) == canonicalize_rows([(3, "c"), (5, None), (6, "e"), (8, "f")])


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        near_duplicate_groups(documents(spark, []), similarity=0)


def test_near_duplicates_query_matches_brute_force(spark, tiny_dir):
    rows = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert canonicalize_rows(
        queries.near_duplicates(spark, tiny_dir).collect()
    ) == canonicalize_rows(brute_force_clusters(rows))
