"""Exact substring deduplication with suffix arrays (Lee et al., "Deduplicating Training Data Makes Language
Models Better", 2022). Suffixes are sharded so that those with the same prefix are co-located; see ``stretches``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.jobs import MEGABYTE, map_row_blocks
from tallyhouse.llm.stretches import (
    ByteUnits,
    RepeatSearch,
    as_range_lists,
    merged_ranges,
    remaining_positions,
    with_repeats,
)
from tallyhouse.llm.suffix_array import SuffixSorter


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 2 * MEGABYTE
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if a substring of ``min_bytes`` covering it also occurs elsewhere, in the
    same document or another. All occurrences are removed. ``kept`` is binary because removal may split a character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Every row is a separate
    document, even if its id is null or duplicated, so identical rows count as duplicates of each other. Other
    columns are ignored, and empty input returns no rows.
    """
    search = RepeatSearch(
        ByteUnits, min_bytes, _find_repeats_by_suffix_array, shard_bytes
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_row_blocks(
        with_repeats(docs, search), _remove_repeated_bytes, schema, MEGABYTE
    )


def _find_repeats_by_suffix_array(
    stretches: ByteUnits, copies: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find substrings that lie in a duplicated stretch or match the prefix of an adjacent suffix array entry."""
    suffixes = stretches.rows.window_starts(length)
    is_repeat_start = np.zeros(len(stretches.rows.values), bool)
    is_repeat_start[suffixes.values] = np.repeat(copies > 1, suffixes.lengths)
    sorter = SuffixSorter(stretches.rows.values)
    sorted_suffixes = suffixes.values[:0]
    for bucket in sorter.sorted_buckets(suffixes.values):
        sorted_suffixes = np.append(sorted_suffixes[-1:], bucket)
        matches = sorter.agree(sorted_suffixes[:-1], sorted_suffixes[1:], length)
        is_repeat_start[sorted_suffixes[matches]] = is_repeat_start[
            sorted_suffixes[matches + 1]
        ] = True
    starts = np.flatnonzero(is_repeat_start)
    return starts, starts + length


def _remove_repeated_bytes(block: pa.RecordBatch) -> dict:
    texts = ByteUnits(block["text"])
    removed = merged_ranges(block["repeats"], texts.rows)
    return {
        "doc_id": block["doc_id"],
        "n_bytes": texts.rows.lengths,
        "removed": as_range_lists(removed),
        "kept": texts.excerpts(remaining_positions(removed, texts.rows)),
    }
