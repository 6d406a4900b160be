"""Test byte-level and phrase-level deduplication against a brute-force reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries, stretches
from tallyhouse.llm.phrase_dedup import remove_repeated_phrases
from tallyhouse.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_text,
    canonicalize_rows,
    split_words,
)


def brute_force_repeats(
    sequences: list, window: int
) -> list[tuple[list[tuple[int, int]], list]]:
    """Return, for each sequence, the maximal ranges covered by repeated windows and the remaining bytes or words."""
    window_counts = Counter(
        units[start : start + window]
        for units in sequences
        for start in range(len(units) - window + 1)
    )
    results = []
    for units in sequences:
        repeat_mask = np.zeros(len(units), bool)
        for start in range(len(units) - window + 1):
            if window_counts[units[start : start + window]] > 1:
                repeat_mask[start : start + window] = True
        runs = [
            list(positions)
            for is_repeat, positions in groupby(
                range(len(units)), repeat_mask.__getitem__
            )
            if is_repeat
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                [u for u, is_repeat in zip(units, repeat_mask) if not is_repeat],
            )
        )
    return results


def expected_bytes(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    results = zip(rows, texts, brute_force_repeats(texts, window))
    return [
        (row[0], len(text), ranges, bytes(remaining))
        for row, text, (ranges, remaining) in results
    ]


def expected_phrases(rows, window):
    texts = [tuple(split_words(text)) for _, text in rows]
    results = zip(rows, texts, brute_force_repeats(texts, window))
    return [
        (row[0], len(text), ranges, " ".join(remaining))
        for row, text, (ranges, remaining) in results
    ]


def collect_canonical_rows(df):
    return canonicalize_rows(
        (doc_id, size, list(map(tuple, ranges)), remaining)
        for doc_id, size, ranges, remaining in df.collect()
    )


OPERATORS = [
    (remove_repeated_bytes, expected_bytes, 400),
    (remove_repeated_phrases, expected_phrases, 35),
]
parametrize_operators = pytest.mark.parametrize(
    "remove, expected, window", OPERATORS, ids=["bytes", "phrases"]
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab\x00é", max_size=70), st.integers(1, 90)), max_size=4
    ),
    st.integers(1, 300),
)
def test_sorted_buckets_concatenate_to_suffix_array(periodic_parts, bucket_size):
    text = "".join(part * repeats for part, repeats in periodic_parts).encode()[:2500]
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), bucket_size)
    suffix_array = [
        position
        for bucket in sorter.sorted_buckets(np.arange(len(text)))
        for position in bucket
    ]
    assert suffix_array == sorted(
        range(len(text)), key=lambda position: text[position:]
    )


@parametrize_operators
def test_matches_brute_force_on_duplicate_periodic_long_and_edge_case_texts(
    spark, remove, expected, window
):
    passage = random_text(120, 1)
    accented = random_text(90, 2, "aéü語")
    at_threshold = random_text(200, 3)[:400] if window == 400 else random_text(35, 3)
    below_threshold = random_text(200, 4)[:399] if window == 400 else random_text(34, 4)
    texts = [
        *[
            f"{random_text(30, 10 + n)} {passage}\n{random_text(n, 20 + n)}"
            for n in range(4)
        ],
        *[apply_random_edits(random_text(600, 5), 4, seed) for seed in range(3)],
        *[
            (
                f"{delimiter}{part}{delimiter}"
                if window == 400
                else f"{delimiter} {part}\t\n{delimiter}"
            )
            for delimiter in "12"
            for part in (at_threshold, below_threshold)
        ],
        f"é{accented}è between ê{accented}ë",
        "a" * 401,
        "b" * 400,
        "xy " * 36,
        "z " * 35,
        "pq rs " * 3000,
        passage[:300],
        passage[300:],
        f"{random_text(40_000, 6)} {passage} {random_text(9, 7)}",
    ]
    duplicate_text = random_text(100, 8)
    null_id_text = random_text(100, 9)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (70, duplicate_text),
        (70, duplicate_text),
        (70, random_text(99, 30)),
        (None, null_id_text),
        (0, null_id_text),
    ]
    assert collect_canonical_rows(remove(documents(spark, rows))) == canonicalize_rows(
        expected(rows, window)
    )


@parametrize_operators
def test_skewed_passage_is_split_across_small_shards(
    spark, monkeypatch, remove, expected, window
):
    common_passage = random_text(200, 1)[:390] if window == 400 else random_text(34, 1)
    rows = [
        (n, f"{random_text(25, n)} {common_passage} {random_text(25, -n)}")
        for n in range(150)
    ]
    rows += [(200 + n, random_text(100, 0)) for n in range(100)]
    max_anchor_bytes = []
    original_per_shard = stretches.per_shard

    def per_shard_spy(sharded, *args):
        max_anchor_bytes.append(
            sharded.groupBy("anchor")
            .agg(F.sum("bytes").alias("bytes"))
            .agg(F.max("bytes"))
            .first()[0]
        )
        return original_per_shard(sharded, *args)

    monkeypatch.setattr(stretches, "per_shard", per_shard_spy)
    assert collect_canonical_rows(
        remove(documents(spark, rows), shard_bytes=20_000)
    ) == canonicalize_rows(expected(rows, window))
    assert len(max_anchor_bytes) > 1 and max(max_anchor_bytes) <= 20_000


@pytest.mark.parametrize(
    "remove, expected, window", [(*OPERATORS[0][:2], 9), (*OPERATORS[1][:2], 3)]
)
def test_matches_brute_force_with_short_windows_and_small_alphabet(
    spark, remove, expected, window
):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab ", k=rng.randrange(60)))) for n in range(120)]
    assert collect_canonical_rows(
        remove(documents(spark, rows), window, shard_bytes=900)
    ) == canonicalize_rows(expected(rows, window))


@parametrize_operators
def test_empty_input_returns_no_rows(spark, remove, expected, window):
    assert remove(documents(spark, [])).collect() == []


def test_queries_return_hash_of_deduplicated_text(spark, tiny_dir):
    rows = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert canonicalize_rows(
        queries.repeated_bytes(spark, tiny_dir).collect()
    ) == canonicalize_rows(
        (
            doc_id,
            size,
            size - len(remaining),
            len(ranges),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, ranges, remaining in expected_bytes(rows, 400)
    )
    assert canonicalize_rows(
        queries.repeated_phrases(spark, tiny_dir).collect()
    ) == canonicalize_rows(
        (
            doc_id,
            size,
            size - len(split_words(remaining)),
            hashlib.sha256(remaining.encode()).hexdigest(),
        )
        for doc_id, size, _, remaining in expected_phrases(rows, 35)
    )
