"""Test that shared shingles map back to their source rows and that shuffle size barely depends on shard count."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm import shingles
from tests.llm.corpus import random_text


def sharded_size_bytes(texts: list[str], shards: int) -> int:
    ids = np.arange(len(texts))
    block = pa.record_batch(
        {
            "text": texts,
            "row": ids,
            "doc_id": ids,
            "key_id": ids,
            "key_text": ids.astype(np.int32),
        }
    )
    return pa.table(shingles._partition_shingles(block, 5, shards)).nbytes


def test_size_per_shingle_stays_under_twelve_bytes_with_many_shards():
    texts = [random_text(504, seed) for seed in range(200)]
    assert sharded_size_bytes(texts, shards=1000) < 12 * 500 * len(texts)


def test_duplicate_texts_in_a_block_emit_shingles_once():
    text = random_text(5000, 0)
    assert sharded_size_bytes([text] * 100, shards=10) < 1.2 * sharded_size_bytes(
        [text], shards=10
    )


def test_handles_row_count_exceeding_block_index_range(spark):
    ids = spark.range(70_000, numPartitions=1)
    docs = ids.selectExpr(
        "id AS doc_id", "IF(id IN (3, 69999), 'a b c d e ', '') || id AS text"
    )
    profiles, shared_shingles = shingles.shingle_corpus(docs, 5, shard_bytes=100_000)
    assert profiles.select("row").distinct().count() == 70_000
    result = profiles.join(shared_shingles, "row").selectExpr(
        "doc_id", "size", "size(shingles)"
    )
    assert sorted(map(tuple, result.collect())) == [(3, 2, 1), (69_999, 2, 1)]
