"""An R-tree over set count vectors (Zhang et al., 2017), for one cell of a similarity join.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. The
sum of the element-wise minima of two vectors is an upper bound on the sets' overlap. Computed
against the upper corner of a node's bounding box, it bounds the overlap with every set in that
subtree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_FANOUT = 8
# With more than about ten elements per bucket, unrelated sets pass the bound as false positives.
_MEMBERS_PER_GROUP = 8
_MIN_GROUPS, _MAX_GROUPS = 64, 1024


class _Node(NamedTuple):
    corner: np.ndarray
    smallest: int
    largest: int
    entry: int
    children: tuple[_Node, ...]


def is_similar(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold_pct: int
) -> np.ndarray:
    """Return whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )


class CountTree:
    """An R-tree bulk-loaded from one or more non-empty sets of hashes."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(hashes) for hashes in sets])
        target_buckets = self._sizes.max() // _MEMBERS_PER_GROUP
        self._groups = int(np.clip(target_buckets, _MIN_GROUPS, _MAX_GROUPS))
        self._points = self._count(sets)
        self._root = self._pack(np.arange(len(sets)))

    def candidates(
        self, queries: Sequence[np.ndarray], threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, query indices) for candidates not pruned by the overlap bound."""
        vectors = self._count(queries)
        sizes = vectors.sum(axis=1)
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_ids = stack.pop()
            bound = (
                np.minimum(vectors[query_ids], node.corner)
                .sum(axis=1)
                .clip(max=node.largest)
            )
            best_case_size = np.maximum(node.smallest, bound)
            query_ids = query_ids[
                is_similar(bound, sizes[query_ids] + best_case_size, threshold_pct)
            ]
            if len(query_ids) and node.children:
                stack += [(child, query_ids) for child in node.children]
            elif len(query_ids):
                yield node.entry, query_ids

    def _count(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        counts = [
            np.bincount(hashes % self._groups, minlength=self._groups)
            for hashes in sets
        ]
        return np.array(counts, np.int32)

    def _pack(self, entries: np.ndarray) -> _Node:
        """Build a subtree, splitting by set size if sizes vary widely, else by the widest axis."""
        vectors = self._points[entries]
        sizes = self._sizes[entries]
        children = ()
        if len(entries) > 1:
            split_by_size = sizes.max() > 1.25 * sizes.min()
            sort_keys = (
                sizes if split_by_size else vectors[:, np.ptp(vectors, axis=0).argmax()]
            )
            tiles = np.array_split(
                entries[np.argsort(sort_keys)], min(_FANOUT, len(entries))
            )
            children = tuple(map(self._pack, tiles))
        return _Node(
            vectors.max(axis=0), sizes.min(), sizes.max(), entries[0], children
        )
