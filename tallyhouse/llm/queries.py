"""Queries that run the corpus operators with production settings on a dataset's ``documents`` and ``labels``.

Each query reports on every document. Text and spans are summarized as counts and digests, making it cheap to
compare runs or corpus versions. The underlying operators return the full text and spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import pii, secret_scan
from tallyhouse.llm.jaccard import near_duplicate_groups
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.mixing import plan_mix, round_robin_weights
from tallyhouse.llm.packing import pack_sequences, tokenize_into_pieces
from tallyhouse.llm.phrase_dedup import remove_repeated_phrases
from tallyhouse.llm.quality import quality_report
from tallyhouse.llm.spans import format_spans
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.tokens import read_pieces, tokenizer_file
from tallyhouse.sources.dataset import Dataset

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0
SOURCE_WEIGHTS = (3, 1, 2)
EPOCHS = 1.5
MAX_EPOCHS = 2


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report email addresses, IP addresses, card numbers and phone numbers. Returns counts and a digest of the
    regex matches, plus ``spans``, which also includes the tagger's detections."""
    docs = _read_documents(spark, data_dir)
    findings = pii.find_personal_data(docs, pii.fit_tagger_to_corpus(docs))
    return _span_report(
        findings, "tagged_spans", pii.PII_KINDS, pii.PII_KINDS, by_kind_first=True
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics, hard-limit failure flag, keep decision and anomaly score."""
    report = quality_report(
        _read_documents(spark, data_dir), Dataset(spark, data_dir).read("labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return report.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the predicted language and its probability. A quarter of documents are ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(
        docs.filter(~held_out), read_pieces(tokenizer_file(LANGUAGE_VOCABULARY))
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 5-word shingle count and the minimum id in its connected component (Jaccard >= 0.75)."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret assignments, access keys and long hex strings. Returns counts and a digest of the
    regex matches, plus ``spans``, which also includes other random-looking tokens."""
    findings = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return _span_report(
        findings,
        "random_spans",
        list(secret_scan.PATTERNS),
        secret_scan.KINDS,
        by_kind_first=False,
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report byte and span counts for duplicate 400-byte substrings, and a digest of the remaining text."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _removed_count(),
        F.size("removed").cast("long").alias("n_spans"),
        _kept_digest(),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a 1.5-epoch mix, with each source capped at 2 epochs."""
    plan = plan_mix(
        _read_documents(spark, data_dir),
        round_robin_weights(SOURCE_WEIGHTS),
        EPOCHS,
        MAX_EPOCHS,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words covered by duplicate 35-word windows, and a digest of the remaining text."""
    return remove_repeated_phrases(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", _removed_count(), _kept_digest()
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return packing_plan(_read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Build the ``packed_pieces`` report for an arbitrary documents DataFrame."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(TOKENIZER), SEQUENCE_LENGTH, END_ID
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("documents")


def _span_report(
    findings: DataFrame,
    extra_spans_column: str,
    counted_kinds: Sequence[str],
    kinds: Sequence[str],
    by_kind_first: bool,
) -> DataFrame:
    matched = F.col("pattern_spans")
    return findings.select(
        "doc_id",
        *[
            (F.size(matched) - F.size(F.array_remove(matched["kind"], k)))
            .cast("long")
            .alias(f"n_{k}")
            for k in counted_kinds
        ],
        F.sha2(format_spans(matched, kinds, by_kind_first), 256).alias("base_sha256"),
        format_spans(
            F.concat(matched, F.col(extra_spans_column)), kinds, by_kind_first
        ).alias("spans"),
    )


def _removed_count() -> Column:
    total = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return total.alias("n_removed")


def _kept_digest() -> Column:
    return F.sha2("kept", 256).alias("kept_sha256")
