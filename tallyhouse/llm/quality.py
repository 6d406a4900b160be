"""Quality filtering using two hard limits, plus an isolation forest on rule statistics to catch other outliers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Ragged,
    range_coverage_mask,
    duplicate_mask,
    mix_hash64,
    window_hashes,
)
from tallyhouse.llm.isolation import IsolationForest
from tallyhouse.llm.jobs import (
    bounded_sample,
    map_text_blocks,
    checkpoint_reliably,
    to_struct_array,
)
from tallyhouse.llm.words import Words, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SHORT_WORD = 3
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
DIGITS = b"0123456789"
SCORE_STEPS = 1000

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_digits",
    "n_symbol_words",
    "n_punctuated_words",
    "n_letterless_words",
    "n_upper_words",
    "n_short_words",
)
STATISTICS_SCHEMA = (
    ", ".join(f"{name} long" for name in COUNT_FIELDS) + ", base_failed boolean"
)
# Isolation forest features, as (numerator, denominator) pairs of count fields.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_symbol_words", "n_words"),
    ("n_punctuated_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_short_words", "n_words"),
)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float


def quality_report(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, rule statistics, ``base_failed``, ``kept`` and ``anomaly`` for each input row.

    ``base_failed`` is true if the text has fewer than 50 words or over half of them fall in repeated 3-word
    windows. Null or empty text has all-zero counts and fails. Other documents are kept if their anomaly score
    is below the threshold; see ``fit_quality_model``. Duplicate rows get identical results, a null ``doc_id``
    is processed normally, other columns are ignored, and empty input returns no rows.
    """
    statistics = checkpoint_reliably(rule_statistics(docs))
    model = fit_quality_model(statistics, labels, sample_rows, seed)
    scored = _with_anomaly_score(statistics, model.forest).select(
        "doc_id", "statistics.*", "anomaly"
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < model.threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> DataFrame:
    """Return the rows that ``quality_report`` keeps, with all columns. Text is scanned twice but never shuffled."""
    model = fit_quality_model(rule_statistics(docs), labels, sample_rows, seed)

    def passes_quality_checks(texts: pa.Array) -> pa.Array:
        statistics = _compute_text_statistics(texts)
        is_inlier = (
            model.forest.score(_compute_ratio_features(statistics)) < model.threshold
        )
        return pc.and_not(pa.array(is_inlier), statistics.field("base_failed"))

    return docs.filter(map_text_blocks(passes_quality_checks, "text", "boolean"))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` struct for each row."""
    return docs.select(
        "doc_id",
        map_text_blocks(_compute_text_statistics, "text", STATISTICS_SCHEMA).alias(
            "statistics"
        ),
    )


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, sample_rows: int, seed: int
) -> QualityModel:
    """Fit a model using the ``labels`` (``doc_id``, ``quality`` 1 or 0) of documents that pass the hard limits.

    The forest is trained on at most ``sample_rows`` good documents. The threshold minimizes misclassifications
    across all labelled documents. Null labels are ignored, and conflicting labels resolve to bad.
    Calibration requires both good and bad documents; otherwise the model rejects nothing.
    """
    resolved_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    labelled = checkpoint_reliably(statistics.join(resolved_labels, "doc_id")).filter(
        ~F.col("statistics.base_failed")
    )
    sample = bounded_sample(labelled.filter("good"), sample_rows, seed).toArrow()
    forest = IsolationForest.fit(
        _compute_ratio_features(sample["statistics"].combine_chunks()), seed=seed
    )
    bin_counts = (
        _with_anomaly_score(labelled, forest)
        .groupBy("good", F.floor(F.col("anomaly") * SCORE_STEPS))
        .count()
    )
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for good, bin_index, doc_count in bin_counts.collect():
        histogram[int(good), bin_index] = doc_count
    return QualityModel(
        forest, calibrate_threshold(bad=histogram[0], good=histogram[1])
    )


def calibrate_threshold(bad: np.ndarray, good: np.ndarray) -> float:
    """Return the minimum-error threshold for the given anomaly score histograms, choosing the middle one on ties."""
    if not (bad.any() and good.any()):
        return float("inf")
    errors = np.cumsum(bad) + good.sum() - np.cumsum(good)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / SCORE_STEPS


def _with_anomaly_score(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    @F.arrow_udf("double")
    def compute_anomaly_score(counts: pa.Array) -> pa.Array:
        return pa.array(forest.score(_compute_ratio_features(counts)))

    return statistics.withColumn("anomaly", compute_anomaly_score("statistics"))


def _compute_ratio_features(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in COUNT_FIELDS}
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIO_FEATURES
        ]
    )


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    counts = {
        name: words.each(values).sums()
        for name, values in _compute_word_statistics(words.distinct).items()
    }
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    counts |= {
        "n_words": words.ids.lengths,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
    }
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    return to_struct_array(
        **{name: counts[name] for name in COUNT_FIELDS}, base_failed=failed
    )


def _compute_word_statistics(words: pa.Array) -> dict[str, np.ndarray]:
    """Compute each word's contribution to the document-level counts."""
    word_bytes = Ragged.of_bytes(words)
    n_symbols, n_punctuation, n_digits = (
        word_bytes.holding(
            np.isin(np.arange(256), list(char_class))[word_bytes.values]
        ).sums()
        for char_class in (SYMBOLS, PUNCTUATION, DIGITS)
    )
    lengths = pc.utf8_length(words).to_numpy()
    n_letters = lengths - n_punctuation - n_digits
    return {
        "word_chars": lengths,
        "n_symbols": n_symbols,
        "n_punctuation": n_punctuation,
        "n_digits": n_digits,
        "n_symbol_words": n_symbols > 0,
        "n_punctuated_words": n_punctuation > 0,
        "n_letterless_words": n_letters == 0,
        "n_upper_words": pc.utf8_is_upper(words).to_numpy(zero_copy_only=False),
        "n_short_words": (n_letters > 0) & (lengths <= SHORT_WORD),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each document covered by a window that occurs at least twice in that document."""
    windows = words.ids.window_starts(REPEAT_WINDOW)
    # Offset word ids by document index so that windows don't match across documents.
    doc_word_ids = words.ids.values + words.ids.owners() * len(words.distinct)
    hashes = window_hashes(
        mix_hash64(doc_word_ids.astype(np.uint64) + np.uint64(1)), REPEAT_WINDOW
    )[windows.values]
    starts = windows.values[duplicate_mask(hashes)]
    return words.ids.holding(
        range_coverage_mask(starts, starts + REPEAT_WINDOW, len(doc_word_ids))
    ).sums()
