"""An interpolated Kneser-Ney character model (Chen and Goodman, 1998) in sorted hash arrays."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np

BASE_PROBABILITY = 1 / (sys.maxunicode + 1)
MIN_DISCOUNT, MAX_DISCOUNT = 0.3, 0.9
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


class _LookupTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, keys).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class SurprisalTable(_LookupTable):
    """Precomputed surprisal for a subset of a model's n-grams, sorted by n-gram hash."""

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return surprisal like :meth:`CharacterModel.bits`, but 0 for n-grams not in the table."""
        return self.get(hash_ngrams(ngrams), 0.0)

    def lacks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the n-grams missing from the table."""
        return np.isnan(self.get(hash_ngrams(ngrams), np.nan))


class CharacterModel:
    """A character model built from distinct n-grams (rows of code points) and their counts.

    Each order stores the discounted probability of each n-gram and the backoff weight of each
    context. Lower orders use continuation counts: the number of distinct characters seen before an
    n-gram. The lowest order backs off to a uniform distribution over all code points.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._orders: list[tuple[_LookupTable, _LookupTable]] = []
        while ngrams.size:
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1),
                MIN_DISCOUNT,
                MAX_DISCOUNT,
            )
            contexts, context_indices = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            hashes, sort_indices = np.unique(hash_ngrams(ngrams), return_index=True)
            discounted_probs = ((counts - discount) / totals[context_indices])[
                sort_indices
            ].astype(np.float32)
            backoff_weights = (discount * np.bincount(context_indices) / totals).astype(
                np.float32
            )
            self._orders.insert(
                0,
                (
                    _LookupTable(hashes, discounted_probs),
                    _LookupTable(contexts, backoff_weights),
                ),
            )
            suffixes = ngrams[:, 1:]
            _, first_indices, counts = np.unique(
                hash_ngrams(suffixes), return_index=True, return_counts=True
            )
            ngrams = suffixes[first_indices]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), BASE_PROBABILITY)
        for order, (discounted_probs, backoff_weights) in enumerate(self._orders, 1):
            probs *= backoff_weights.get(hash_ngrams(ngrams[:, -order:-1]), 1.0)
            probs += discounted_probs.get(hash_ngrams(ngrams[:, -order:]), 0.0)
        return -np.log2(probs)
