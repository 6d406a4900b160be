"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix
Sorting", 2007).

Only suffixes at sampled positions are fully ranked. The sample guarantees that any two suffixes reach
sampled positions after a common shift of less than ``PERIOD`` bytes. Two suffixes that share their first ``PERIOD``
bytes can therefore be ordered with a single rank comparison, regardless of the length of their common prefix.
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import Ragged, changes, run_offsets, tied

PERIOD = 64
# A minimum difference cover: every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)
SPLITTER_OVERSAMPLING = 32

_RESIDUES = np.arange(PERIOD)
_IN_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
_SHIFT = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)
_SLOT = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)


class SuffixSorter:
    """Sorts the suffixes of a text. The text must not contain byte 255, which never occurs in UTF-8."""

    def __init__(self, text: np.ndarray, bucket_size: int = 1 << 13):
        # Increment every byte so that the zero padding sorts first.
        self._padded = np.append(text + np.uint8(1), np.zeros(PERIOD, np.uint8))
        self._length = len(text)
        self._bucket_size = bucket_size
        self._sample_ranks = self._rank_sample()

    def sorted_buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array for the given start positions, one bucket at a time."""
        for bucket, group_starts in self._by_head(suffixes):
            yield self._break_ties(bucket, group_starts)

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return indices of suffix pairs whose first ``length`` bytes match. Suffixes must be at least that long."""
        width = min(length, PERIOD)
        prefixes = self._heads(f"S{width}")
        matches = np.arange(len(left))
        for offset in [*range(0, length - width, width), length - width]:
            matches = matches[
                prefixes[left[matches] + offset] == prefixes[right[matches] + offset]
            ]
        return matches

    def _heads(self, dtype: str) -> np.ndarray:
        """Return the fixed-width prefix of every suffix as a view of the text."""
        return np.ndarray((self._length + 1,), dtype, self._padded, strides=(1,))

    def _by_head(self, suffixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sample-sort on the first ``PERIOD`` bytes, yielding buckets with the start of each suffix's tie group."""
        bucket_keys = self._heads(">u8")[suffixes].astype(np.uint64)
        sampled_keys = np.sort(
            bucket_keys[:: max(1, self._bucket_size // SPLITTER_OVERSAMPLING)]
        )
        splitters = np.unique(sampled_keys[::SPLITTER_OVERSAMPLING])
        bucket_ids = np.searchsorted(splitters, bucket_keys).astype(
            np.min_scalar_type(len(splitters))
        )
        buckets = Ragged.of_lengths(
            suffixes[np.argsort(bucket_ids, kind="stable")], np.bincount(bucket_ids)
        )
        for index in np.flatnonzero(buckets.lengths):
            prefixes = self._heads(f"S{PERIOD}")[buckets[index]]
            order = np.argsort(prefixes, kind="stable")
            yield buckets[index][order], _run_starts(prefixes[order])

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. A sampled position plus the period is also sampled."""
        positions = (
            PERIOD * np.arange(self._length // PERIOD + 1)[:, None] + DIFFERENCE_COVER
        ).ravel()
        ranks = np.zeros(len(positions), np.int64)
        n_ranked = 0
        tied_indices = [positions[:0]]
        for bucket, group_starts in self._by_head(positions[positions <= self._length]):
            ranks[_sample_index(bucket)] = n_ranked + group_starts
            tied_indices.append(_sample_index(bucket[tied(group_starts)]))
            n_ranked += len(bucket)
        unresolved = np.concatenate(tied_indices)
        stride = len(DIFFERENCE_COVER)
        while len(unresolved):
            keys = ranks[unresolved] << 32 | ranks[unresolved + stride]
            order = np.argsort(keys)
            unresolved, keys = unresolved[order], keys[order]
            ranks[unresolved] += _run_starts(keys) - _run_starts(keys >> 32)
            unresolved = unresolved[tied(keys)]
            stride = 2 * stride
        return ranks

    def _break_ties(self, bucket: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        """Quicksort all tie groups in the bucket at once, comparing only sample ranks."""
        tied_indices = np.flatnonzero(tied(group_starts))
        group_ids = group_starts[tied_indices]
        while len(tied_indices):
            ties = Ragged(bucket[tied_indices], run_offsets(group_ids))
            pivots = np.repeat(
                ties.values[ties.starts + ties.lengths // 2], ties.lengths
            )
            shift = _SHIFT[ties.values % PERIOD, pivots % PERIOD]
            suffix_ranks, pivot_ranks = (
                self._sample_ranks[_sample_index(positions + shift)]
                for positions in (ties.values, pivots)
            )
            partition_ids = 3 * ties.owners() + np.sign(suffix_ranks - pivot_ranks)
            order = np.argsort(partition_ids, kind="stable")
            bucket[tied_indices], group_ids = ties.values[order], partition_ids[order]
            unresolved = tied(group_ids)
            tied_indices = tied_indices[unresolved]
            group_ids = group_ids[unresolved]
        return bucket


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(DIFFERENCE_COVER) + _SLOT[positions % PERIOD]


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(
        np.where(changes(sorted_values), np.arange(len(sorted_values)), 0)
    )
