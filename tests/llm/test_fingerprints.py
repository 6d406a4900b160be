"""Test that the fingerprint collision rate matches the generalised Jaccard similarity."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_text,
    canonicalize_rows,
)

SAMPLES = 4096


def generalised_jaccard(left: str, right: str) -> float:
    left_counts = Counter(left.split())
    right_counts = Counter(right.split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    text = random_text(400, 0, "abc")
    pairs = [
        ("a", "a a"),
        ("a " * 30, "a " * 100),
        ("a a a b", "a b b b"),
        ("a b c", "d e f"),
        ("a b c", "c b a"),
        (text, apply_random_edits(text, 150, 1)),
        (text, random_text(900, 2, "abc")),
    ]
    fingerprints_df = spark.createDataFrame(pairs, "one string, other string").select(
        "*",
        *[
            fingerprint(name, SAMPLES).alias(f"{name}_print")
            for name in ("one", "other")
        ],
    )
    estimates_df = fingerprints_df.select(
        "one", "other", estimate_similarity(F.col("one_print"), F.col("other_print"))
    )
    for left, right, estimate in estimates_df.collect():
        exact = generalised_jaccard(left, right)
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / SAMPLES)
        )


def test_fingerprint_depends_only_on_full_text(spark):
    prefix = random_text(200_000, 0)
    rows = [
        (1, prefix),
        (2, f"{prefix} {random_text(100_000, 1)}"),
        (3, "Said\tTWICE"),
        *EDGE_CASE_ROWS,
    ]
    actual = fingerprint_documents(documents(spark, rows, partitions=1)).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        fingerprint_documents(documents(spark, rows, partitions=7)).collect()
    )
    fingerprints = dict(actual)
    assert (
        len(actual) == len(rows)
        and fingerprints[1] != fingerprints[2]
        and fingerprints[3] == fingerprints[9004]
    )
    assert fingerprints[9001] == fingerprints[9002] == fingerprints[9003] == bytes(256)


def test_handles_empty_input_and_all_null_texts(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    assert fingerprint_documents(
        documents(spark, [(1, None)]), samples=1
    ).collect() == [(1, bytes(4))]
