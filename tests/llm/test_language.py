"""Test the forward algorithm against brute-force segmentation, and predictions against held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.segmentation import Lattice, Vocabulary
from tests.llm.corpus import documents, random_text, canonicalize_rows

PIECES = [b"ab", b"aba", b"bab", b"abab", b"aaaa", b" a", "é".encode(), b"xy"]


def segmentations(word: bytes, pieces: list[bytes]):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    vocabulary = Vocabulary(PIECES)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)), 2).T
    words = [b"ababab", b" abaaaaa", "éab語".encode(), b"q", b"aaa"]
    word_counts = np.array([3, 1, 2, 5, 1])
    lattice = Lattice(Ragged.of_bytes(pa.array(words)), vocabulary)

    paths_by_word = [list(segmentations(word, vocabulary.pieces)) for word in words]
    likelihoods = np.array(
        [
            sum(probabilities[path].prod(axis=0) for path in paths)
            for paths in paths_by_word
        ]
    )
    assert lattice.likelihoods(probabilities) == pytest.approx(
        likelihoods, rel=1e-9, abs=0
    )
    expected_counts = np.zeros(len(vocabulary))
    for paths, likelihood, word_count in zip(
        paths_by_word, likelihoods[:, 0], word_counts
    ):
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                word_count * math.prod(probabilities[path, 0]) / likelihood,
            )
    assert lattice.expected_counts(probabilities[:, 0], word_counts) == pytest.approx(
        expected_counts
    )


def test_handles_edge_cases_and_ties_and_scores_long_texts_in_full(spark):
    ab_text = random_text(300, 0, "ab")
    xy_text = random_text(300, 0, "xy")
    training_rows = [(1, ab_text), (2, xy_text), (3, None), (None, ""), (4, xy_text)]
    model = fit_language_model(
        documents(spark, training_rows, lang=["ab", "xy", "ab", "xy", None]), []
    )
    expected = [
        (1, "ABBA baab", "ab"),
        (1, "ABBA baab", "ab"),
        (None, "xyx", "xy"),
        (2, f"{random_text(100_000, 1, 'ab')} {random_text(110_000, 2, 'xy')}", "xy"),
        (3, "yx" * 100_000, "xy"),
        (4, "語", "ab"),
        *[(5, text, "und") for text in (None, "", " \n", "12 + 3 = \U0001f600")],
    ]
    actual = identify_languages(
        documents(spark, [row[:2] for row in expected]), model
    ).collect()
    assert canonicalize_rows(row[:2] for row in actual) == canonicalize_rows(
        (doc_id, lang) for doc_id, _, lang in expected
    )
    assert {row.doc_id: round(row.score, 3) for row in actual} == {
        1: 1,
        None: 1,
        2: 1,
        3: 1,
        4: 0.5,
        5: 0,
    }


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], lang=[])
    model = fit_language_model(empty_df, PIECES)
    assert identify_languages(empty_df, model).collect() == []
    assert identify_languages(documents(spark, [(1, "word")]), model).collect() == [
        (1, "und", 0.0)
    ]


def test_held_out_accuracy(spark, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.languages(spark, small_dir).join(labels_df, "doc_id").collect()
    )
    match_counts = Counter(
        row.lang == row.lang_pred for row in predictions if row.held_out
    )
    assert (
        len(predictions) == labels_df.count()
        and 0.2 < match_counts.total() / len(predictions) < 0.3
    )
    assert match_counts[True] / match_counts.total() > 0.98
