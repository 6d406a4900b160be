"""Test rule-based quality metrics against brute force, and isolation forest predictions against held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.isolation import IsolationForest
from tallyhouse.llm.quality import calibrate_threshold, drop_low_quality, quality_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    canonicalize_rows,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_metrics_for_boundary_and_edge_case_rows_without_labels(spark):
    repeated_passage = random_text(15, 1)
    texts = [
        random_text(49, 0),
        random_text(50, 0),
        f"{repeated_passage} {random_text(30, 2)} {repeated_passage}",
        f"{repeated_passage} {random_text(29, 2)} {repeated_passage}",
        "a a a a",
        "a b c",
        "a b c",
        "x <y>\n\n \n \nx <y>\nx <y>\r\n#*$%&|\nx <y>",
        random_text(300_000, 3, "abc"),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    report = (
        quality_report(documents(spark, rows), make_labels_df(spark, []))
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert canonicalize_rows(row[:-1] for row in report) == canonicalize_rows(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in report)


def test_drops_low_quality_docs_despite_null_duplicate_and_conflicting_labels(spark):
    # Synthetic texts, deliberately corrupted.
    low_quality = [
        (100 + n, random_text(80, n).replace(" ", noise))
        for n, noise in enumerate(["### ", " | ", "$$ ", " <> "])
    ]
    clean = [(n, random_text(80, 50 + n)) for n in range(40)] + [
        (None, random_text(70, 7) + " R&D 1984")
    ]
    labels = [
        *[(n, 1) for n in range(30)],
        (0, 1),
        (1, None),
        (None, 0),
        (100, 0),
        (101, 1),
        (101, 0),
        (555, 0),
    ]
    docs = documents(spark, [*clean, clean[0], *low_quality, *EDGE_CASE_ROWS])
    filtered = drop_low_quality(docs, make_labels_df(spark, labels))
    assert filtered.dtypes == docs.dtypes
    assert canonicalize_rows(
        filtered.select("doc_id", "text").collect()
    ) == canonicalize_rows([*clean, clean[0]])


def test_predictions_match_held_out_labels(spark, small_dir):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    report = quality_report(docs, labels.filter(~is_held_out), sample_rows=100)
    predictions = (
        report.filter("NOT base_failed")
        .join(labels.filter(is_held_out), "doc_id")
        .collect()
    )
    assert sum(not row.quality for row in predictions) >= 5
    assert (
        sum(row.kept == bool(row.quality) for row in predictions) / len(predictions)
        > 0.98
    )


def test_query_reports_metrics_for_every_document(spark, tiny_dir):
    rows = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.quality_verdicts(spark, tiny_dir).select(BASE_COLUMNS)
    assert canonicalize_rows(report.collect()) == canonicalize_rows(
        brute_force_quality_metrics(*row) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality_report(documents(spark, []), make_labels_df(spark, [(1, 1)])).collect()
        == []
    )


def test_anomaly_score_increases_with_distance_along_constant_feature():
    sample = np.column_stack(
        [np.random.default_rng(0).normal(0.5, 0.03, 500), np.zeros(500)]
    )
    scores = IsolationForest.fit(sample).score(
        np.array([[0.5, 0.0], [0.5, 0.05], [0.5, 0.3], [0.5, 1.0]])
    )
    assert list(scores) == sorted(set(scores)) and 0 < scores[0] and scores[-1] < 1


def test_calibrated_threshold_is_midpoint_of_optimal_interval():
    bad_histogram, good_histogram = np.zeros((2, 1001), int)
    good_histogram[[300, 400, 900]], bad_histogram[[350, 601]] = [50, 5, 1], [1, 9]
    assert calibrate_threshold(bad_histogram, good_histogram) == pytest.approx(0.501)
