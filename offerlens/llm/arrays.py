"""Size-bounded text batching for Arrow UDFs, and shared NumPy and Arrow array utilities."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of about ``batch_bytes``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_and_release_memory(batches):
            yield from map(func, slice_by_bytes(batch, batch_bytes))

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(text)


def iter_and_release_memory(batches: Iterator) -> Iterator:
    """Yield a task's batches, then release unused memory to the operating system.

    Spark reuses Python workers, so each would otherwise retain its peak memory allocation.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    # The system pool is the C heap, which NumPy and the tokenizers also use.
    pa.system_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices, each exceeding ``batch_bytes`` by less than its last text's size."""
    for start, end in balanced_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes
    ):
        yield texts[start:end]


def balanced_ranges(sizes: np.ndarray, bucket_size: int) -> Iterator[tuple[int, int]]:
    """Bucket consecutive items by start offset and return each bucket's index range."""
    bucket_ids = sizes_to_offsets(sizes)[:-1] // bucket_size
    return pairwise([*find_run_starts(bucket_ids).tolist(), len(sizes)])


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return shifts + np.arange(len(shifts))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning zero-based codes and the distinct values by code."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def make_struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(
    sizes: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


class TextParts(NamedTuple):
    """Dictionary-encoded words or lines from a batch of texts, in their original order."""

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def flatten_parts(lists: pa.ListArray) -> TextParts:
    """Flatten and dictionary-encode one list of strings per text, dropping blank strings."""
    strings = lists.flatten()
    is_nonblank = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(strings)), 0)
    encoded = strings.filter(is_nonblank).dictionary_encode()
    text_indices = pc.list_parent_indices(lists).filter(is_nonblank).to_numpy()
    return TextParts(
        text_indices, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    )


def split_words(texts: pa.Array) -> TextParts:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    return flatten_parts(pc.ascii_split_whitespace(texts))
