"""Find long repeated substrings in a block of passages using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is filled in order of increasing length, by extending suffix
intervals backwards one symbol per level (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search
stops at the minimum repeat length: any unresolved adjacent suffixes share at least that prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from offerlens.llm.arrays import (
    merge_ranges,
    sizes_to_offsets,
    find_run_starts,
    expand_ranges,
)

# Two ranks and a position have to fit into one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 257


def find_repeated_ranges(
    passages: Sequence[bytes], passage_counts: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, start and end of ranges covered by repeats of ``min_bytes`` or more.

    ``passage_counts`` gives the number of occurrences of each passage.
    """
    sizes = np.array([len(passage) + 1 for passage in passages])
    offsets = sizes_to_offsets(sizes)
    # End each passage with a unique sentinel so common prefixes cannot cross passage boundaries.
    symbols = np.frombuffer(b"\0".join([*passages, b""]), np.uint8) + np.uint32(
        len(passages)
    )
    symbols[offsets[1:] - 1] = np.arange(len(passages))
    suffixes = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols[suffixes - 1], min_bytes)

    passage_ids = np.repeat(np.arange(len(passages)), sizes)
    suffix_passage_ids = passage_ids[suffixes]
    interval_ids = np.cumsum(lcp < min_bytes)
    occurrences = np.bincount(interval_ids, passage_counts[suffix_passage_ids])[
        interval_ids
    ]
    starts = suffixes[
        (occurrences > 1) & (suffixes + min_bytes < offsets[1:][suffix_passage_ids])
    ]
    starts, ends = merge_ranges(starts, starts + min_bytes)
    range_passage_ids = passage_ids[starts]
    return (
        range_passage_ids,
        starts - offsets[range_passage_ids],
        ends - offsets[range_passage_ids],
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols")
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint32)
    max_rank = int(symbols.max())
    depth = 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.astype(np.uint64)
        for shift in range(depth, ranks_per_key * depth, depth):
            keys <<= np.uint64(rank_bits)
            keys[: max(size - shift, 0)] |= ranks[shift:]
        keys <<= np.uint64(position_bits)
        keys |= positions
        keys.sort()
        order = (keys & np.uint64((1 << position_bits) - 1)).view(np.int64)
        keys >>= np.uint64(position_bits)
        sorted_ranks = np.zeros(size, np.uint32)
        np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32, out=sorted_ranks[1:])
        max_rank = int(sorted_ranks[-1])
        depth = depth * ranks_per_key
        if max_rank == size - 1:
            return order
        ranks[order] = sorted_ranks


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``max_lcp``."""
    size = len(bwt)
    by_symbol = np.argsort(bwt.astype(np.min_scalar_type(bwt.max())), kind="stable")
    starts = find_run_starts(bwt[by_symbol])
    ends = np.append(starts[1:], size)
    # Precompute each row's LF mapping and the previous and next rows with the same symbol.
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_row[by_symbol], next_row[by_symbol] = np.roll(by_symbol, 1), np.roll(
        by_symbol, -1
    )
    prev_row[by_symbol[starts]], next_row[by_symbol[ends - 1]] = -1, size

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = lcp[ends] = 0
    for length in range(1, max_lcp):
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        # A symbol's first and last rows in an interval map to the bounds of the extended interval.
        # Intervals within a level are disjoint, so sorting starts and ends pairs them up again.
        starts = np.sort(lf_mapping[rows[prev_row[rows] < np.repeat(starts, widths)]])
        ends = np.sort(lf_mapping[rows[next_row[rows] >= np.repeat(ends, widths)]]) + 1
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]
