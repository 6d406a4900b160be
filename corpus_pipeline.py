"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All but the last preserve
the input columns. Stages accept nulls in any column and duplicate rows, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.jobs import checkpoint_reliably
from tallyhouse.llm.mixing import mix, round_robin_weights
from tallyhouse.llm.pii import fit_tagger_to_corpus, redact_personal_data
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import EPOCHS, MAX_EPOCHS, SOURCE_WEIGHTS, packing_plan
from tallyhouse.session import build_session
from tallyhouse.sources.dataset import Dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short, repetitive or anomalous text, using thresholds calibrated on ``labels``."""
    return drop_low_quality(docs, Dataset(spark, sf_dir).read("labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs, fit_tagger_to_corpus(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears zero to two times and keeps its original id."""
    return mix(docs, round_robin_weights(SOURCE_WEIGHTS), EPOCHS, MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row into 2,048-token sequences. A document sampled twice is packed twice."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = Dataset(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = checkpoint_reliably(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and pack a corpus."
    )
    parser.add_argument(
        "dataset", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
