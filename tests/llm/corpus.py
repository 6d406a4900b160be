"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size shard key_id key_text row group anchor digest start spans statistics anomaly kept copies identity first "
    "copy lot piece length offset sequence_id node root place guess score fingerprint findings origin uses weight"
).split()

Row = tuple[int | None, str | None]

# Null and blank texts, null ids, a duplicate row, one id with two texts, and characters of every UTF-8 length.
EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, "no id here"),
    (None, None),
    (9004, "said twice"),
    (9004, "said twice"),
    (9005, "one id"),
    (9005, "for two texts"),
    (-(2**63), "Ünï cödé \x00 \x1c 語 \U0001f600 end"),
]


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3, **columns: list
) -> DataFrame:
    """Build a DataFrame from (id, text) rows and optional string columns, adding columns to test name collisions."""
    rows = list(rows)
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    df = spark.createDataFrame(pa.table(arrays)).repartition(partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(num_words: int, seed: int, alphabet: str = ascii_lowercase) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [random_text(1, rng.random())]]
        )
    return " ".join(words)


def canonicalize_rows(rows: Iterable) -> list[str]:
    """Convert rows to sorted strings for order-independent, null-safe comparison."""
    return sorted(repr(tuple(row)) for row in rows)
