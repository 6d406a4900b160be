"""Array helpers for the work inside a task: rows of varying length, hashing and sliding windows."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator's output function.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Rows of varying length, laid end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """The bytes of strings or binaries, without copying them. A null is an empty row."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """One row of consecutive integers for each start and length."""
        ends = np.cumsum(lengths, dtype=np.int64)
        shifts = np.repeat(starts - (ends - lengths), lengths)
        return cls(shifts + np.arange(len(shifts)), np.concatenate([[0], ends]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, places: np.ndarray) -> np.ndarray:
        """The rows that hold the values at these places."""
        return np.searchsorted(self.offsets, places, side="right") - 1

    def holding(self, values: np.ndarray) -> "Ragged":
        """The same rows with other values."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        places = Ragged.of_ranges(self.starts[rows], self.lengths[rows])
        return places.holding(self.values[places.values])

    def window_starts(self, width: int) -> "Ragged":
        """For each row, the places at which ``width`` consecutive values lie wholly inside it."""
        return Ragged.of_ranges(self.starts, np.maximum(self.lengths - width + 1, 0))

    def sums(self) -> np.ndarray:
        """The sum of each row, 0 for an empty one. Unsigned 64-bit values wrap around."""
        kind = (
            self.values.dtype
            if self.values.itemsize == 8
            else np.result_type(self.values, np.int64)
        )
        totals = np.zeros((len(self), *self.values.shape[1:]), kind)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(self.values, self.starts[filled], dtype=kind)
        return totals

    def as_binary(self) -> pa.Array:
        """Each row's bytes as one Arrow value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.ravel()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    mixed = values * _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SECOND_MULTIPLIER
    return mixed


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """A figure for every window of ``width`` values, in log2(width) passes. ``combine`` must allow overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` values."""
    return sliding_window_reduce(
        values.astype(np.uint64, copy=False),
        width,
        lambda left, right: mix_hash64(left) + right,
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """True at the first place, and wherever any column differs from the place before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def tied(ordered: np.ndarray) -> np.ndarray:
    """Which values equal a neighbour."""
    first = changes(ordered)
    return ~(first & np.roll(first, -1))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    flags = np.empty(len(values), bool)
    flags[order] = tied(values[order])
    return flags


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values, as the offsets of a ``Ragged``."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each maximal run of true values starts and ends."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open ranges, which may overlap."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0
