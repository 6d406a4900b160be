"""Isolation forest (Liu, Ting and Zhou, 2008) for ratio features in the range [0, 1]."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees of random splits, indexed by (tree, node). Node ``n`` has children ``2n``, ``2n + 1``.

    Split thresholds are drawn from the node's region of the unit cube rather than the range of its samples.
    A feature that is zero for all inliers can therefore still isolate a row where it is large, while a
    small deviation, such as one digit in a page of prose, rarely isolates a row.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_trees: int = 200,
        rows_per_tree: int = 256,
        seed: int = 0,
    ) -> Self:
        """Fit each tree on a random subsample, up to the depth a balanced tree would need to isolate every row."""
        rng = np.random.default_rng(seed)
        max_depth = int(np.ceil(np.log2(rows_per_tree)))
        rows_per_tree = min(rows_per_tree, len(sample))
        trees = [
            _build_tree(
                rng.choice(sample, rows_per_tree, replace=False), max_depth, rng
            )
            for _ in range(num_trees)
        ]
        return cls(*map(np.stack, zip(*trees)), rows_per_tree)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. Shorter mean path lengths give higher scores."""
        num_trees, num_leaves = self.features.shape
        tree_idx = np.arange(num_trees)
        row_idx = np.arange(len(rows))[:, None]
        node = np.ones((len(rows), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                rows[row_idx, self.features[tree_idx, node]]
                > self.splits[tree_idx, node]
            )
        mean_path_length = self.path_lengths[tree_idx, node].mean(axis=1)
        return 2 ** (
            -mean_path_length / max(1.0, _expected_path_length(self.rows_per_tree))
        )


def _build_tree(
    rows: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one isolation tree. A node that terminates early routes all rows left to a leaf storing its path length."""
    features = np.zeros(1 << max_depth, np.int64)
    splits = np.full(1 << max_depth, np.inf)
    path_lengths = np.zeros(2 << max_depth)

    def split_node(
        node: int, depth: int, node_rows: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        if depth == max_depth or not len(node_rows):
            path_lengths[node << (max_depth - depth)] = depth + _expected_path_length(
                len(node_rows)
            )
            return
        feature = features[node] = rng.integers(len(low))
        threshold = splits[node] = rng.uniform(low[feature], high[feature])
        right_mask = node_rows[:, feature] > threshold
        feature_mask = np.arange(len(low)) == feature
        split_node(
            2 * node,
            depth + 1,
            node_rows[~right_mask],
            low,
            np.where(feature_mask, threshold, high),
        )
        split_node(
            2 * node + 1,
            depth + 1,
            node_rows[right_mask],
            np.where(feature_mask, threshold, low),
            high,
        )

    split_node(1, 0, rows, np.zeros(rows.shape[1]), np.ones(rows.shape[1]))
    return features, splits, path_lengths


def _expected_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    return 2 * sum(1 / k for k in range(2, num_rows + 1))
