"""Array-based isolation forest (Liu, Ting and Zhou, "Isolation Forest", 2008).

Nodes use binary heap numbering: the root is 1 and the children of n are 2n and 2n + 1.
"""

from __future__ import annotations

from functools import reduce
from operator import iand
from typing import NamedTuple

import numpy as np

LEAF = -1

# Scoring batch sizes, chosen so that lookup tables and work arrays fit in the CPU cache.
_TREES_PER_GROUP = 25
_ROWS_PER_BLOCK = 512


class ForestNodes(NamedTuple):
    """Forest nodes stored as parallel arrays. ``feature`` is ``LEAF`` for leaf nodes."""

    tree: np.ndarray
    number: np.ndarray
    sample_rows: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


def draw_sample_indices(
    row_count: int, num_trees: int, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each tree's sample as indices into a random ordering of all ``row_count`` rows.

    Each tree samples independently and without replacement from the full population. The sampled
    rows are then reindexed as 0, 1, 2, ..., which preserves randomness, so only the first
    ``num_trees * sample_size`` rows of the ordering are ever needed.
    """
    samples = [
        rng.choice(row_count, min(sample_size, row_count), replace=False)
        for _ in range(num_trees)
    ]
    return np.unique(samples, return_inverse=True)[1].reshape(num_trees, -1)


def build_trees(samples: np.ndarray, rng: np.random.Generator) -> ForestNodes:
    """Build all trees at once, level by level, from an array of shape (trees, rows, features)."""
    num_trees, sample_size, _ = samples.shape
    max_depth = _height(sample_size)
    points = samples.reshape(num_trees * sample_size, -1)
    tree_ids = np.arange(num_trees)
    node_ids = np.ones(num_trees, np.int64)
    counts = np.full(num_trees, sample_size)
    levels = []
    while len(tree_ids):
        offsets = np.cumsum(counts) - counts
        node_idx = np.arange(len(tree_ids))
        mins = np.minimum.reduceat(points, offsets)
        maxs = np.maximum.reduceat(points, offsets)
        splittable = (maxs > mins) & (len(levels) < max_depth)
        is_internal = splittable.any(axis=1)
        feature = np.where(splittable, rng.random(splittable.shape), -1).argmax(axis=1)
        low = mins[node_idx, feature]
        high = maxs[node_idx, feature]
        threshold = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
        levels.append(
            ForestNodes(
                tree_ids,
                node_ids,
                counts,
                np.where(is_internal, feature, LEAF),
                threshold,
            )
        )

        parent = np.repeat(node_idx, counts)
        points = points[is_internal[parent]]
        parent = parent[is_internal[parent]]
        child = 2 * parent + (
            points[np.arange(len(parent)), feature[parent]] > threshold[parent]
        )
        points = points[np.argsort(child, kind="stable")]
        children, counts = np.unique(child, return_counts=True)
        tree_ids = tree_ids[children // 2]
        node_ids = 2 * node_ids[children // 2] + children % 2
    return ForestNodes(*map(np.concatenate, zip(*levels)))


def expected_depth(row_counts: np.ndarray) -> np.ndarray:
    """Return the mean number of random splits needed to isolate one row, for each row count."""
    n = np.maximum(row_counts, 3)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(row_counts > 2, estimate, row_counts - 1.0)


def _height(sample_size: int) -> int:
    return (int(sample_size) - 1).bit_length()


class _Leaves(NamedTuple):
    """Leaves sorted by tree, each with a bounding box of ``(low, high]`` per feature."""

    tree: np.ndarray
    path_length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _extract_leaves(nodes: ForestNodes, num_features: int) -> _Leaves:
    node_idx = np.zeros((nodes.tree.max() + 1, nodes.number.max() + 1), np.intp)
    node_idx[nodes.tree, nodes.number] = np.arange(len(nodes.tree))
    leaves = np.flatnonzero(nodes.feature == LEAF)
    leaves = leaves[np.lexsort((nodes.number[leaves], nodes.tree[leaves]))]
    tree_ids = nodes.tree[leaves]
    node_ids = nodes.number[leaves]
    path_length = expected_depth(nodes.sample_rows[leaves])
    low = np.full((len(tree_ids), num_features), -np.inf)
    high = np.full((len(tree_ids), num_features), np.inf)
    while len(non_root := np.flatnonzero(node_ids > 1)):
        parent = node_idx[tree_ids[non_root], node_ids[non_root] // 2]
        is_right = node_ids[non_root] % 2 == 1
        bound_idx = (non_root, nodes.feature[parent])
        threshold = nodes.threshold[parent]
        low[bound_idx] = np.maximum(
            low[bound_idx], np.where(is_right, threshold, -np.inf)
        )
        high[bound_idx] = np.minimum(
            high[bound_idx], np.where(is_right, np.inf, threshold)
        )
        path_length[non_root] += 1
        node_ids = node_ids // 2
    return _Leaves(tree_ids, path_length, low, high)


class _BitmaskTreeGroup:
    """A group of trees encoded with one bit per leaf. Trees never share a 64-bit word.

    Split thresholds divide each feature into bins, and each bin has a bitmask of the leaves whose
    bounding box covers it. ANDing a row's masks yields its leaves without any tree traversal
    (based on Lucchese et al., "QuickScorer", 2015).
    """

    def __init__(self, leaves: _Leaves, forest_thresholds: list[np.ndarray]) -> None:
        bit = (
            np.arange(len(leaves.tree)) - np.searchsorted(leaves.tree, leaves.tree)
        ) % 64
        word = np.cumsum(bit == 0) - 1
        leaf_mask = np.uint64(1) << bit.astype(np.uint64)
        self._masks, self._gaps = [], []
        for low, high, all_thresholds in zip(
            leaves.low.T, leaves.high.T, forest_thresholds
        ):
            thresholds = np.unique(high)
            toggles = np.zeros((len(thresholds) + 1, word[-1] + 1), np.uint64)
            for bound in (low, high):
                np.bitwise_xor.at(
                    toggles,
                    (np.searchsorted(thresholds, bound, "right"), word),
                    leaf_mask,
                )
            self._masks.append(np.bitwise_xor.accumulate(toggles))
            self._gaps.append(np.searchsorted(thresholds, all_thresholds))
        # Entry 64 of each word is a sentinel for "no bit set" and contributes zero path length.
        self._word_starts = 65 * np.arange(word[-1] + 1)
        self._lengths = np.bincount(
            65 * word + bit, leaves.path_length, 65 * (word[-1] + 1)
        )

    def path_lengths(self, forest_bins: np.ndarray) -> np.ndarray:
        """Return each row's total path length across the trees in this group."""
        row_masks = (
            masks.take(bin_map.take(row_bins), axis=0)
            for masks, bin_map, row_bins in zip(self._masks, self._gaps, forest_bins)
        )
        bits = np.bitwise_count(reduce(iand, row_masks) - np.uint64(1))
        return self._lengths.take(self._word_starts + bits).sum(axis=1)


class Forest:
    """A trained isolation forest, optimized for batch scoring."""

    def __init__(self, nodes: ForestNodes, num_features: int) -> None:
        leaves = _extract_leaves(nodes, num_features)
        self._usual_total = (leaves.tree[-1] + 1) * expected_depth(
            nodes.sample_rows.max()
        )
        self._cuts = [np.unique(high) for high in leaves.high.T]
        group_ids = leaves.tree // _TREES_PER_GROUP
        self._groves = [
            _BitmaskTreeGroup(
                _Leaves(*(field[group_ids == group_id] for field in leaves)), self._cuts
            )
            for group_id in range(group_ids[-1] + 1)
        ]

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between -1 and 0. Rows isolated in fewer splits score lower."""
        bins = np.stack(list(map(np.searchsorted, self._cuts, points.T)))
        totals = np.zeros(len(points))
        for group in self._groves:
            for start in range(0, len(points), _ROWS_PER_BLOCK):
                block = slice(start, start + _ROWS_PER_BLOCK)
                totals[block] += group.path_lengths(bins[:, block])
        return -np.exp2(-totals / self._usual_total)
