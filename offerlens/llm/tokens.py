"""Compute token counts and token ids from a tokenizer file by batch encoding in Arrow UDFs.

Texts are split into *segments* at safe boundaries that the tokenizer never merges across: before
a space or newline that follows a non-whitespace character and, for some tokenizers, between a word
and its punctuation. This lets a long text span batches of equal byte size, and repeated segments
are cached so they are encoded only once per task.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.arrays import slice_by_bytes, sizes_to_offsets, map_text_batches
from offerlens.llm.frames import text_bytes, sanitize_text
from offerlens.llm.tokenizer_files import PROBE_TEXT, Tokenizer, get_tokenizer_loader

BATCH_BYTES = 1 << 22
_MAX_CACHE_BYTES = 80 << 20
_BYTES_PER_ENTRY = 130
_ENCODE_BATCH_SIZE = 1 << 15
_MULTIBYTE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]
# SentencePiece represents spaces with this character, so it treats a literal one as a space.
_SPACE_MARK = "\u2581".encode()


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens per row, with no added special tokens, padding or truncation.

    ``tokenizer_path`` is a ``.json`` (tokenizers), ``.model`` (sentencepiece) or ``.tiktoken`` file.
    Special tokens in the text get the library's default handling. Null and empty texts count as 0,
    and duplicate rows are counted separately. There is no shuffle, and Python returns only counts.
    """
    encoder = Encoder(tokenizer_path, batch_bytes)
    return docs.select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        map_text_batches(encoder.lengths, sanitize_text(), "bigint", batch_bytes).alias(
            "n_tokens"
        ),
    )


class Encoder:
    """A tokenizer that is serialized with each task, so executors do not need its file."""

    def __init__(self, path: str, batch_bytes: int = BATCH_BYTES) -> None:
        self._load = get_tokenizer_loader(path)
        self._model = Path(path).read_bytes()
        self._batch_bytes = batch_bytes
        self._memory: dict[Callable, dict[str, object]] = {}
        self._remembered_bytes = 0

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        segments, text_offsets = self._segments(texts)
        counts = pa.chunked_array(self._encoded(segments, len, pa.int64()), pa.int64())
        return pa.array(np.diff(sizes_to_offsets(counts.to_numpy())[text_offsets]))

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text as a uint32 array."""
        segments, text_offsets = self._segments(texts)
        packed = pa.chunked_array(
            self._encoded(segments, _pack_ids, pa.binary()), pa.binary()
        )
        offsets, data = _get_string_buffers(packed.combine_chunks())
        return np.split(data.view(np.uint32), offsets[text_offsets[1:-1]] // 4)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load(self._model)

    @cached_property
    def _works_by_words(self) -> bool:
        """Whether segmenting preserves the probe text's ids. If not, texts are encoded whole."""
        encode, _, stops = self._tokenizer
        segment_ids = encode(
            _split_segments(pa.array([PROBE_TEXT]), stops)[0].to_pylist()
        )
        return [token for ids in segment_ids for token in ids] == encode([PROBE_TEXT])[
            0
        ]

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of segments and the offsets of each text within it."""
        _, prefix, stops = self._tokenizer
        if prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return (
            _split_segments(texts, stops)
            if self._works_by_words
            else (texts, np.arange(len(texts) + 1))
        )

    def _encoded(
        self,
        segments: pa.Array,
        transform: Callable[[list[int]], object],
        dtype: pa.DataType,
    ) -> Iterator[pa.Array]:
        """Yield ``transform`` of each segment's ids in batches. The cache is cleared when full."""
        for batch in slice_by_bytes(segments, self._batch_bytes):
            if self._remembered_bytes > _MAX_CACHE_BYTES:
                self._memory, self._remembered_bytes = {}, 0
            cache = self._memory.setdefault(transform, {})
            dict_encoded = batch.dictionary_encode()
            distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            cached = pa.array(list(map(cache.get, distinct)), dtype)
            cache_misses = dict_encoded.dictionary.filter(cached.is_null())
            computed = []
            for chunk in slice_by_bytes(cache_misses, _ENCODE_BATCH_SIZE):
                texts = chunk.to_numpy(zero_copy_only=False).tolist()
                computed += map(transform, self._tokenizer.encode(texts))
                cache.update(zip(texts, computed[-len(texts) :]))
            self._remembered_bytes += 3 * cache_misses.nbytes + _BYTES_PER_ENTRY * len(
                cache_misses
            )
            results = pc.replace_with_mask(
                cached, cached.is_null(), pa.array(computed, dtype)
            )
            yield results.take(dict_encoded.indices)


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's offsets and a zero-copy view of its data buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _split_segments(texts: pa.Array, stops: str) -> tuple[pa.Array, np.ndarray]:
    offsets, data = _get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    for space in (*_MULTIBYTE_SPACES, _SPACE_MARK):
        candidates = after_multibyte
        for lookback, byte in enumerate(reversed(space), 1):
            candidates = candidates[
                data.take(candidates - lookback, mode="clip") == byte
            ]
        is_boundary[candidates] = False
    before_stops = np.flatnonzero(
        np.isin(np.arange(256), list(stops.encode())).take(data[1:])
    )
    lowercased = data[before_stops] | 0x20
    is_boundary[
        before_stops[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *buffers
    ), np.searchsorted(boundaries, offsets)
