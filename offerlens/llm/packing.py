"""Pack tokenised documents into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces are processed in descending length order and assigned to the feasible
sequence with the smallest weighted norm of residual capacity (Panigrahy et al., 2011). Pieces are
hash-partitioned into pools that are packed independently; packing shuffles lengths, not token ids.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlens.llm.arrays import make_list_array, map_text_batches, make_struct_array
from offerlens.llm.frames import stored, sanitize_text
from offerlens.llm.tokens import BATCH_BYTES, Encoder
from offerlens.operators.relational import target_partition_count

_PIECE_FIELDS = "piece: int, start: bigint, length: bigint, ids_crc32: bigint"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the ``weights`` of the three normalised residuals.

    ``attention`` is a fraction of the cost of one full-length piece; a piece that exceeds it gets
    its own sequence. Larger pools pack more tightly but take longer per piece.
    """

    tokens: int = 1024
    documents: int = 128
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    pool_pieces: int = 30_000

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention, self.pool_pieces) <= 0:
            raise ValueError("capacities must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Split documents into pieces and assign each piece to a training sequence.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``eos_token_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than a sequence are split: the first piece holds the remainder and the rest
    are full-length. The checksum covers a piece's token ids as little-endian 32-bit integers.
    Duplicate rows are each packed. Ties are broken by lowest id, then earliest sequence.
    """
    return _place(
        _tokenize_into_pieces(docs, tokenizer_path, eos_token_id, capacity.tokens),
        capacity,
    ).drop("row")


def build_packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Build training-ready sequences using the same packing as :func:`pack_documents`.

    Returns sequence_id, unpadded input_ids, and the doc_ids and lengths of the sequence's pieces.
    """
    pieces = _tokenize_into_pieces(
        docs, tokenizer_path, eos_token_id, capacity.tokens, with_ids=True
    )
    assignments = _place(pieces.drop("ids"), capacity).join(
        pieces.select("row", "ids"), "row"
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        assignments.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("input_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and offset, given descending ``lengths``."""
    attention_limit = capacity.attention * capacity.tokens**2
    limits = np.array([capacity.tokens, capacity.documents, attention_limit])
    scale = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2])
    sequences = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    # Pieces over half the token limit cannot share a sequence, and full sequences can be skipped.
    n_open = np.count_nonzero(2 * lengths > capacity.tokens)
    n_full = np.count_nonzero(lengths == capacity.tokens)
    remaining = np.repeat(limits[:, None], len(lengths), axis=1).astype(float)
    remaining[:, :n_open] -= demands[:, :n_open]
    for piece in range(n_open, len(lengths)):
        candidates = n_full + np.flatnonzero(
            remaining[0, n_full:n_open] >= lengths[piece]
        )
        residuals = remaining.take(candidates, axis=1) - demands[:, piece, None]
        norms = np.where(residuals.min(axis=0) >= 0, scale @ residuals**2, np.inf)
        if len(norms) and norms.min() < np.inf:
            target = candidates[norms.argmin()]
        else:
            target, n_open = n_open, n_open + 1
        sequences[piece], offsets[piece] = (
            target,
            capacity.tokens - remaining[0, target],
        )
        remaining[:, target] -= demands[:, piece]
    return sequences, offsets


def _tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise documents once and materialise the pieces, each with a unique ``row`` id."""
    encoder = Encoder(tokenizer_path)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        piece_counts, records, token_arrays = [], [], []
        for text_ids in encoder.ids(texts):
            ids = np.append(text_ids, eos_token_id).astype("<u4")
            ends = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
            for piece, (start, end) in enumerate(pairwise([0, *ends])):
                records.append((piece, start, end - start, zlib.crc32(ids[start:end])))
            piece_counts.append(len(ends))
            token_arrays.append(ids)
        piece, start, length, checksum = np.array(records, np.int64).T
        fields = dict(
            piece=piece.astype(np.int32), start=start, length=length, ids_crc32=checksum
        )
        if with_ids:
            fields["ids"] = make_list_array(
                length, np.concatenate(token_arrays).astype(np.int32)
            )
        return make_list_array(piece_counts, make_struct_array(**fields))

    return_type = (
        f"array<struct<{_PIECE_FIELDS}{', ids: array<int>' if with_ids else ''}>>"
    )
    pieces = docs.select(
        "doc_id",
        map_text_batches(
            tokenize_batch, sanitize_text(), return_type, BATCH_BYTES
        ).alias("cut"),
    )
    pieces = pieces.select("doc_id", F.inline("cut"))
    return stored(pieces.withColumn("row", F.monotonically_increasing_id()))


def _place(pieces: DataFrame, capacity: SequenceCapacity) -> DataFrame:
    content_hash = F.xxhash64("doc_id", "piece", "ids_crc32")
    hash_counts = pieces.groupBy(content_hash).count()
    n_pieces, max_copies = hash_counts.agg(F.sum("count"), F.max("count")).first()
    n_pools = max(1, -(-(n_pieces or 0) // capacity.pool_pieces))
    # Partitioning by content hash is deterministic, but heavily duplicated rows would cause skew.
    partition_key = (
        content_hash if (max_copies or 0) <= capacity.pool_pieces else F.xxhash64("row")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "piece", "ids_crc32", "row")
        ]
        pool = pool.sort_by([("length", "descending"), *tie_breakers])
        sequences, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
        sequence_ids = sequences * n_pools + pool["pool"][0].as_py()
        assignments = pool.drop_columns("pool").append_column(
            "sequence_id", [sequence_ids]
        )
        return assignments.append_column("offset", [offsets])

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    pooled = pieces.withColumn("pool", F.pmod(partition_key, F.lit(n_pools)))
    return (
        pooled.repartition(target_partition_count(pooled), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
