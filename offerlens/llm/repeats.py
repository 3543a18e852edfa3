"""Suffix-array deduplication: remove every byte covered by a long repeated substring.

A suffix index of the whole corpus does not fit in one task, so the corpus is split into *pieces*
and partitioned so that identical substrings share a small index. The *anchor* (minimizer) of a
``min_bytes`` window is the minimum hash of its shorter substrings, and a piece is a run of windows
with the same anchor. Identical windows have the same anchor, so a piece whose anchor occurs once
contains no duplicates, and the rest are compared only within their anchor. Identical pieces are
indexed once, with an occurrence count.

Pieces of a skewed anchor that exceed one index are split recursively using longer anchors. In the
worst case, recursion stops when the anchor covers the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.arrays import (
    make_list_array,
    map_text_batches,
    find_run_starts,
    make_struct_array,
)
from offerlens.llm.burrows_wheeler import MAX_SYMBOLS, find_repeated_ranges
from offerlens.llm.excision import remove_byte_ranges
from offerlens.llm.frames import (
    assign_row_keys,
    join_with_prefilter,
    stored,
    text_bytes,
)
from offerlens.operators.relational import lookup, target_partition_count

BLOCK_BYTES = 1 << 18
# An anchor is skewed if its distinct pieces exceed this many blocks.
_SKEW_THRESHOLD_BLOCKS = 4
_WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PIECES_SCHEMA = "array<struct<start: bigint, length: bigint, anchor: bigint, digest: bigint, n: bigint>>"
_REPEATS_SCHEMA = "anchor bigint, digest bigint, start bigint, end bigint"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove all bytes covered by a ``min_bytes`` substring that occurs more than once.

    Returns doc_id, n_bytes, the removed byte ``spans`` and the ``kept`` bytes for each row; the
    latter may end mid-character. All occurrences are removed, including the first and overlapping
    ones, so duplicate rows lose their entire text. Matches never cross document boundaries; null,
    empty and shorter texts are unaffected. ``block_bytes`` sets the index size and does not change
    the result.
    """
    if min(min_bytes, block_bytes) < 1:
        raise ValueError("min_bytes and block_bytes must be positive")
    if (_SKEW_THRESHOLD_BLOCKS + 1) * block_bytes + 2 * min_bytes > MAX_SYMBOLS:
        raise ValueError("min_bytes or block_bytes is too large for one index")
    keyed_docs = assign_row_keys(docs)
    passages = keyed_docs.select(
        "key", text_bytes("row.text").alias("data"), F.lit(1).alias("copies")
    )
    find_ranges = partial(
        _find_repeats, passages, min_bytes, min_bytes * 3 // 4, block_bytes
    )
    n_bytes = F.length(text_bytes("row.text")).cast("bigint")
    return remove_byte_ranges(keyed_docs, find_ranges).select(
        "row.doc_id", n_bytes.alias("n_bytes"), "spans", "kept"
    )


def _find_repeats(
    passages: DataFrame, min_bytes: int, slack: int, block_bytes: int
) -> DataFrame:
    """Find duplicate ranges (key, start, end) with anchors ``slack`` bytes shorter than a window."""
    pieces_col = map_text_batches(
        lambda data: _split_passages(data, min_bytes, slack),
        F.col("data"),
        _PIECES_SCHEMA,
    )
    pieces = passages.select("key", "copies", pieces_col.alias("pieces"))
    pieces = stored(pieces.select("key", "copies", F.inline("pieces")))
    repeated_anchors = (
        pieces.groupBy("anchor").agg(F.expr("sum(copies * n) AS n")).filter("n > 1")
    )
    pieces = stored(lookup(pieces, repeated_anchors.select("anchor"), "anchor"))

    distinct_pieces = pieces.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "length")).alias("first"),
    )
    distinct_pieces = stored(
        distinct_pieces.select("anchor", "digest", "copies", "first.*")
    )
    is_skewed = (F.sum(F.col("length") + 1) > _SKEW_THRESHOLD_BLOCKS * block_bytes) & (
        F.count("*") > 1
    )
    skewed_anchors = distinct_pieces.groupBy("anchor").agg(
        (is_skewed & F.lit(slack > 0)).alias("crowded")
    )
    skewed_anchors = stored(skewed_anchors.filter("crowded").select("anchor"))

    matches = (
        _with_piece_bytes(
            distinct_pieces.join(skewed_anchors, "anchor", "anti"), passages
        )
        .repartition(target_partition_count(passages), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: _search(batches, min_bytes, block_bytes), _REPEATS_SCHEMA
        )
    )
    if not skewed_anchors.isEmpty():
        skewed_pieces = _with_piece_bytes(
            distinct_pieces.join(skewed_anchors, "anchor"), passages
        )
        skewed_pieces = stored(
            skewed_pieces.select(
                F.struct("anchor", "digest").alias("key"), "data", "copies"
            )
        )
        skewed_matches = _find_repeats(
            skewed_pieces, min_bytes, slack // 4, block_bytes
        )
        matches = matches.union(skewed_matches.select("key.*", "start", "end"))
    occurrences = pieces.withColumnRenamed("start", "at").join(
        stored(matches), ["anchor", "digest"]
    )
    return occurrences.selectExpr("key", "at + start AS start", "at + end AS end")


def _split_passages(passages: pa.Array, min_bytes: int, slack: int) -> pa.Array:
    """Split each passage into pieces, where ``n`` counts the anchor's occurrences in the piece."""
    pieces = [
        list(_iter_pieces(data, min_bytes, slack)) for data in passages.to_pylist()
    ]
    table = np.array(
        [piece for passage_pieces in pieces for piece in passage_pieces], np.uint64
    ).reshape(-1, 5)
    start, length, anchor, digest, n = table.view(np.int64).T
    fields = make_struct_array(
        start=start, length=length, anchor=anchor, digest=digest, n=n
    )
    return make_list_array([len(passage_pieces) for passage_pieces in pieces], fields)


def _iter_pieces(data: bytes, min_bytes: int, slack: int) -> Iterator[tuple[int, ...]]:
    for offset in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_BATCH + min_bytes - 1]
        hashes = np.frombuffer(chunk, np.uint8).astype(np.uint64)
        for level, step in enumerate(_doubling_steps(min_bytes - slack)):
            hashes = (
                hashes[:-step] * np.uint64(_HASH_MULTIPLIER + 2 * level) + hashes[step:]
            )
        min_hashes = hashes
        for step in _doubling_steps(slack + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        run_starts = find_run_starts(min_hashes).tolist()
        for run_start, run_end, anchor in zip(
            run_starts, [*run_starts[1:], len(min_hashes)], min_hashes[run_starts]
        ):
            # Cap the piece length, since an anchor's run is unbounded in periodic text.
            for start in range(run_start, run_end, min_bytes):
                end = min(start + min_bytes, run_end)
                piece = chunk[start : end + min_bytes - 1]
                anchor_count = np.count_nonzero(hashes[start : end + slack] == anchor)
                yield offset + start, len(piece), anchor, xxhash.xxh3_64_intdigest(
                    piece
                ), anchor_count


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width``, at most doubling it per step."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _with_piece_bytes(pieces: DataFrame, passages: DataFrame) -> DataFrame:
    """Fetch each piece's bytes, shuffling a passage only once regardless of its piece count."""
    request = F.struct("start", "length", "anchor", "digest", "copies")
    requests_by_key = stored(
        pieces.groupBy("key").agg(F.collect_list(request).alias("wanted"))
    )

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, lengths, *metadata = batch["wanted"].flatten().flatten()
            parent_indices = pc.list_parent_indices(batch["wanted"]).to_pylist()
            texts = [memoryview(text.as_buffer()) for text in batch["data"]]
            slices = zip(parent_indices, starts.to_pylist(), lengths.to_pylist())
            data = pa.array(
                (texts[i][start : start + size] for i, start, size in slices),
                pa.binary(),
            )
            yield pa.record_batch(
                [*metadata, data], ["anchor", "digest", "copies", "data"]
            )

    joined = join_with_prefilter(passages, requests_by_key).select("data", "wanted")
    return joined.mapInArrow(
        slice_passages, "anchor bigint, digest bigint, copies bigint, data binary"
    )


def _search(
    batches: Iterator[pa.RecordBatch], min_bytes: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, block_bytes):
        anchors, digests, copies, data = zip(*block)
        piece_indices, starts, ends = find_repeated_ranges(
            data, np.array(copies), min_bytes
        )
        columns = [
            np.array(anchors)[piece_indices],
            np.array(digests)[piece_indices],
            starts,
            ends,
        ]
        yield pa.record_batch(columns, ["anchor", "digest", "start", "end"])


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[tuple]]:
    """Group pieces into blocks without splitting an anchor. Input must be sorted by anchor."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    block, size = [], 0
    for _, pieces in groupby(rows, itemgetter(0)):
        for piece in pieces:
            block.append(piece)
            size += len(piece[-1]) + 1
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block
