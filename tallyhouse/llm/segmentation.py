"""Marginalization over all subword segmentations of a word, as in unigram language models (Kudo, 2018)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import Ragged


class Vocabulary:
    """A trie of byte-level subword pieces. All single bytes are included, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def __len__(self) -> int:
        return len(self.pieces)

    def extend(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance by one byte, returning the child nodes (0 if none) and ids of pieces ending there (-1 if none)."""
        child_nodes = self._edges.get_indexer(nodes << 8 | next_bytes) + 1
        return child_nodes, self._piece_at[child_nodes]


class Lattice:
    """A segmentation lattice for a batch of words, with each piece occurrence as an arc between byte boundaries.

    Arcs are grouped by start offset within the word and by length. Groups are ordered by offset and contain
    at most one arc per word, so each group is a single vectorized operation over all words.
    """

    def __init__(self, words: Ragged, vocabulary: Vocabulary):
        lengths = words.lengths
        self._first = words.starts + np.arange(len(words))
        self._last = self._first + lengths
        self._boundaries = len(words.values) + len(words)
        self._arcs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for offset in range(lengths.max(initial=0)):
            word_indices = np.flatnonzero(lengths > offset)
            nodes = np.zeros(len(word_indices), np.int64)
            end = offset
            while len(word_indices):
                nodes, piece_ids = vocabulary.extend(
                    nodes, words.values[words.offsets[word_indices] + end]
                )
                end += 1
                matched = np.flatnonzero(piece_ids >= 0)
                word_starts = self._first[word_indices[matched]]
                self._arcs.append(
                    (word_starts + offset, word_starts + end, piece_ids[matched])
                )
                active = np.flatnonzero((nodes > 0) & (lengths[word_indices] > end))
                word_indices = word_indices[active]
                nodes = nodes[active]

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's probability summed over its segmentations. Input and output have one column per model."""
        return np.column_stack(
            [self._forward(model)[self._last] for model in probabilities.T]
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, weighting segmentations by probability (forward-backward)."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._boundaries)
        backward[self._last] = word_counts / forward[self._last]
        counts = np.zeros(len(probabilities))
        for source, target, piece_ids in reversed(self._arcs):
            arc_backward = probabilities[piece_ids] * backward[target]
            backward[source] += arc_backward
            np.add.at(counts, piece_ids, forward[source] * arc_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._boundaries)
        forward[self._first] = 1
        for source, target, piece_ids in self._arcs:
            forward[target] += forward.take(source) * probabilities.take(piece_ids)
        return forward
