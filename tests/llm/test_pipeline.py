"""Test each stage of the corpus pipeline. The low-quality text and PII are synthetic."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.jobs import checkpoint_reliably
from tallyhouse.llm.pii import fit_tagger_to_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, apply_random_edits, random_text
from tests.llm.test_packing import assert_gapless, tokenize_whole_texts


@pytest.fixture
def dataset(spark, tmp_path, monkeypatch):
    """Return a dataset writer. Tagger training is shortened because these tests only need pattern matching."""
    monkeypatch.setattr(
        corpus_pipeline, "fit_tagger_to_corpus", partial(fit_tagger_to_corpus, steps=50)
    )

    def write_dataset(rows: list, labels: list) -> str:
        sources = [["a", "b", None][n % 3] for n in range(len(rows))]
        docs = documents(spark, rows, lang=[None] * len(rows), source=sources)
        docs.withColumn("n_chars", F.lit(None).cast("long")).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_dataset


def test_each_stage_processes_previous_stage_output(spark, dataset):
    clean = [(n, random_text(90, n)) for n in range(60)] + [
        (None, random_text(90, 61)),
        (62, random_text(40_000, 62)),
    ]
    pii_row = (63, f"{random_text(60, 63)} kim@mail.example")
    duplicates = [
        clean[1],
        (70, clean[2][1]),
        (71, apply_random_edits(clean[3][1], 1, 0)),
    ]
    low_quality = [
        (80 + n, random_text(80, 80 + n).replace(" ", "### ")) for n in range(2)
    ]
    data_dir = dataset(
        [*clean, pii_row, *duplicates, *low_quality, *EDGE_CASE_ROWS],
        [*[(n, 1) for n in range(40)], (80, 0)],
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_reliably(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, deduplicated, redacted, mixed, packed = (
        result.collect() for result in results[1:]
    )

    def count_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert count_ids(filtered) == count_ids([*clean, pii_row, *duplicates])
    assert count_ids(deduplicated) == count_ids([*clean, pii_row])
    assert {row.doc_id: row.text for row in redacted} == dict(
        [*clean, (63, f"{random_text(60, 63)} [EMAIL]")]
    )
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) <= set(redacted) and max(count_ids(mixed).values()) == 2
    assert count_ids(piece for piece in packed if piece.piece == 0) == count_ids(mixed)
    assert sum(piece.length for piece in packed) == sum(
        len(tokens) + 1 for tokens in tokenize_whole_texts([row.text for row in mixed])
    )
    assert_gapless(packed, 2048)


def test_empty_dataset_returns_no_rows(spark, dataset):
    result = corpus_pipeline.run(spark, dataset([], []))
    assert result.collect() == [] and "sequence_id" in result.columns
