"""Word-level passage deduplication using Aho-Corasick automata.

The repeated passages of a large corpus do not fit in one automaton, and scanning the corpus with each of many
automata would take quadratic time. Passages and text are therefore co-partitioned (see ``stretches``), so each
document segment is scanned only against the one shard whose passages it can contain.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import Ragged, window_hashes
from tallyhouse.llm.jobs import MEGABYTE, block_slices, map_row_blocks
from tallyhouse.llm.stretches import (
    RepeatSearch,
    WordUnits,
    as_range_lists,
    merged_ranges,
    remaining_positions,
    with_repeats,
)

# An automaton uses about 64 bytes of memory per byte of passage text.
AUTOMATON_BYTES = MEGABYTE


def remove_repeated_phrases(
    docs: DataFrame, min_words: int = 35, shard_bytes: int = MEGABYTE // 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, maximal ``removed`` word ranges and remaining ``kept`` text.

    A word is removed if it lies in a window of ``min_words`` words that also occurs elsewhere, in the same document
    or another. All occurrences are removed. Words are compared verbatim, and the remaining words are joined by
    single spaces.

    A null text has no words, and texts shorter than ``min_words`` keep all their words. Every row is a separate
    document, even with a null or duplicate id, so duplicate rows count as repeats of each other. Other columns are
    ignored, and empty input returns no rows.
    """
    search = RepeatSearch(WordUnits, min_words, _locate_passages, shard_bytes)
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept string"
    return map_row_blocks(with_repeats(docs, search), _remove_repeated_passages, schema)


def find_repeated_passages(
    stretches: WordUnits, copies: np.ndarray, window: int
) -> pa.Array:
    """Return the distinct passages whose window hashes occur at least twice.

    Consecutive windows are merged into one passage if they always occur together. A passage therefore occurs
    wherever any of its windows does, so it needs a single pattern rather than one per window.
    """
    codes = stretches.codes()
    counts, extended_counts = (
        _count_window_occurrences(stretches.rows, codes, copies, width)
        for width in (window, window + 1)
    )
    merges_with_next = (
        (counts > 1) & (counts == extended_counts) & (counts == np.roll(counts, -1))
    )
    first_windows = np.flatnonzero((counts > 1) & ~np.roll(merges_with_next, 1))
    last_windows = np.flatnonzero((counts > 1) & ~merges_with_next)
    return stretches.excerpts(
        Ragged.of_ranges(first_windows, last_windows - first_windows + window)
    ).unique()


def _count_window_occurrences(
    rows: Ragged, codes: np.ndarray, copies: np.ndarray, width: int
) -> np.ndarray:
    """Return the corpus frequency of the window starting at each word, or 0 where no full window fits."""
    windows = rows.window_starts(width)
    hash_ids = (
        pa.array(window_hashes(codes, width)[windows.values])
        .dictionary_encode()
        .indices.to_numpy()
    )
    counts = np.zeros(len(codes))
    counts[windows.values] = np.bincount(hash_ids, np.repeat(copies, windows.lengths))[
        hash_ids
    ]
    return counts


def _locate_passages(
    stretches: WordUnits, copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of all occurrences of passages with at least two exact matches."""
    passages = find_repeated_passages(stretches, copies, window)
    word_indices = np.arange(len(stretches.rows.values))
    search_text = _pad_with_spaces(
        stretches.excerpts(Ragged.of_lengths(word_indices, [len(word_indices)]))[
            0
        ].as_py()
    )
    space_offsets = np.flatnonzero(
        np.frombuffer(search_text.encode("latin-1"), np.uint8) == ord(" ")
    )

    ranges = [np.zeros((2, 0), np.int64)]
    for block_slice in block_slices(passages, AUTOMATON_BYTES):
        patterns = [
            _pad_with_spaces(passage) for passage in passages[block_slice].to_pylist()
        ]
        match_end_offsets, pattern_ids = np.array(
            list(_build_automaton(patterns).iter(search_text))
        ).T
        ends = np.searchsorted(space_offsets, match_end_offsets)
        starts = (
            ends
            - np.array([pattern.count(" ") - 1 for pattern in patterns])[pattern_ids]
        )
        segment_ids = stretches.rows.row_at(starts)
        within_segment = ends <= stretches.rows.offsets[segment_ids + 1]
        is_repeated = within_segment & (
            np.bincount(pattern_ids, within_segment * copies[segment_ids])[pattern_ids]
            > 1
        )
        ranges.append(np.stack([starts, ends])[:, is_repeated])
    return tuple(np.hstack(ranges))


def _build_automaton(patterns: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(patterns):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    return automaton


def _pad_with_spaces(words: bytes) -> str:
    """Decode as Latin-1 (one character per byte) and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _remove_repeated_passages(block: pa.RecordBatch) -> dict:
    texts = WordUnits(block["text"])
    removed_ranges = merged_ranges(block["repeats"], texts.rows)
    return {
        "doc_id": block["doc_id"],
        "n_words": texts.rows.lengths,
        "removed": as_range_lists(removed_ranges),
        "kept": texts.excerpts(remaining_positions(removed_ranges, texts.rows)).cast(
            pa.string()
        ),
    }
