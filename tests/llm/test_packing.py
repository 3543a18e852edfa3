"""Test that sequence packing keeps each token once, respects capacity and needs little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.packing import (
    SequenceCapacity,
    pack_best_fit,
    pack_documents,
    build_packed_sequences,
)
from offerlens.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_tokens import library

TOKENIZER, END = "byte_bpe_50k.json", 2


def reference_chunks(text, max_tokens):
    """Tokenize a text and chunk it from the end, returning (index, start, token IDs) tuples."""
    token_ids = [*library(TOKENIZER)(text or ""), END]
    starts = [
        max(end - max_tokens, 0) for end in range(len(token_ids), 0, -max_tokens)
    ][::-1]
    ranges = enumerate(zip(starts, [*starts[1:], len(token_ids)]))
    return [
        (chunk_index, start, tuple(token_ids[start:end]))
        for chunk_index, (start, end) in ranges
    ]


def assert_packed(rows, doc_ids, texts, max_tokens):
    """Assert that chunks and offsets are correct, and return the number of sequences."""
    assert Counter(row[:5] for row in rows) == Counter(
        (
            doc_id,
            chunk_index,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for doc_id, text in zip(doc_ids, texts)
        for chunk_index, start, token_ids in reference_chunks(text, max_tokens)
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 16), min_size=1), st.integers(1, 5), st.floats(0.05, 1))
def test_best_fit_respects_all_capacity_limits(lengths, max_chunks, attention_budget):
    lengths = np.array(sorted(lengths, reverse=True))
    sequence_ids, offsets = pack_best_fit(
        lengths, SequenceCapacity(16, max_chunks, attention_budget)
    )
    for sequence_id in range(sequence_ids.max() + 1):
        chunk_lengths = lengths[sequence_ids == sequence_id]
        assert (
            offsets[sequence_ids == sequence_id].tolist()
            == (np.cumsum(chunk_lengths) - chunk_lengths).tolist()
        )
        assert chunk_lengths.sum() <= 16 and 1 <= len(chunk_lengths) <= max_chunks
        assert (
            len(chunk_lengths) == 1
            or (chunk_lengths**2).sum() <= attention_budget * 16**2
        )


def test_weights_determine_best_fit_sequence():
    lengths = np.array([11, 7, 7, 2])
    by_tokens, _ = pack_best_fit(lengths, SequenceCapacity(16, weights=(1, 0, 0)))
    by_attention, _ = pack_best_fit(lengths, SequenceCapacity(16, weights=(0, 0, 1)))
    assert (by_tokens.tolist(), by_attention.tolist()) == ([0, 1, 1, 1], [0, 1, 1, 0])


def test_packing_across_pools_preserves_chunks_with_little_padding(spark):
    texts = [generate_text(seed, 1 + seed % 40) for seed in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text("long", 5000),
    ]
    doc_ids = [None, None, *range(len(texts) - 2)]
    docs_df = documents(spark, texts * 2, doc_ids * 2)
    capacity = SequenceCapacity(64, pool_pieces=800)
    rows = pack_documents(
        docs_df, resolve_tokenizer_path(TOKENIZER), END, capacity
    ).collect()
    num_sequences = assert_packed(rows, doc_ids * 2, texts * 2, 64)
    assert num_sequences <= 1.04 * sum(row.length for row in rows) / 64


def test_packed_sequences_round_trip_to_document_chunks(spark):
    texts = [generate_text(seed, 10 * seed) for seed in range(12)] + [None] * 20
    docs_df = documents(spark, texts, [*range(12), *[None] * 20])
    actual = Counter()
    capacity = SequenceCapacity(50, pool_pieces=10)
    for row in build_packed_sequences(
        docs_df, resolve_tokenizer_path(TOKENIZER), END, capacity
    ).collect():
        assert len(row.input_ids) == sum(row.lengths) <= 50
        actual.update(
            zip(
                row.doc_ids, map(tuple, np.split(row.input_ids, np.cumsum(row.lengths)))
            )
        )
    assert actual == Counter(
        (row.doc_id, token_ids)
        for row in docs_df.collect()
        for *_, token_ids in reference_chunks(row.text, 50)
    )
