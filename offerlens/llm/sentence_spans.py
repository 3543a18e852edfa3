"""Substring deduplication using a sliding window of sentences.

Each span of consecutive sentences is hashed, the hashes are joined across the corpus, and sentences
in any previously seen span are removed. The first occurrence of a passage is kept.

A sentence ends at a line break, after ``.``, ``!`` or ``?`` (and closing quotes or brackets)
followed by whitespace, or at a CJK sentence terminator. Sentences are compared after normalising
whitespace and lowercasing ASCII letters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.arrays import (
    make_list_array,
    sizes_to_offsets,
    map_text_batches,
    find_run_starts,
    make_struct_array,
)
from offerlens.llm.excision import remove_byte_ranges
from offerlens.llm.frames import assign_row_keys, stored, text_bytes
from offerlens.operators.relational import lookup

_SENTENCE_END_PATTERN = re.compile(
    r"""\.["')\]]*\s+|!["')\]]*\s+|\?["')\]]*\s+|\n\s*|。\s*|！\s*|？\s*""".encode()
)
_HASHED_SPANS_SCHEMA = (
    "array<struct<start: int, end: int, high: bigint, low: bigint, again: boolean>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Span size settings: ``sentences`` consecutive sentences, adjusted by word count.

    A span is extended until it has ``min_words``, because runs of very short sentences repeat by
    chance. It ends early at ``enough_words``, so duplicates of one or two long sentences are also
    detected. Every sentence starts one span and ends one span.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError("need sentences >= 1 and 1 <= min_words <= enough_words")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence.

    Returns doc_id, the remaining ``text``, the removed byte ``spans`` and n_removed bytes per row.

    Occurrences are ordered by doc_id, then by offset; among duplicate rows, one keeps its text.
    Sentences are removed with their trailing whitespace. Null texts and texts too short for a span
    are unchanged.
    """
    n_removed = F.length(text_bytes("row.text")) - F.length("kept")
    return _deduplicate_spans(docs, rule).select(
        "row.doc_id", "text", "spans", n_removed.cast("bigint").alias("n_removed")
    )


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Deduplicate spans, preserving all columns and dropping documents left blank as a result."""
    remaining_docs = _deduplicate_spans(docs, rule).filter(
        (F.size("spans") == 0) | F.col("text").rlike(r"\S")
    )
    return remaining_docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _deduplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    keyed_docs = assign_row_keys(docs)
    deduplicated = remove_byte_ranges(
        keyed_docs, lambda: _find_duplicate_spans(keyed_docs, rule)
    )
    return deduplicated.withColumn(
        "text", F.when(F.isnotnull("row.text"), F.col("kept").cast("string"))
    )


def _find_duplicate_spans(keyed_docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return spans already seen in an earlier row or at an earlier offset in the same row."""
    spans_col = map_text_batches(
        lambda texts: _extract_spans(texts, rule),
        text_bytes("row.text"),
        _HASHED_SPANS_SCHEMA,
    )
    spans = stored(
        keyed_docs.select("key", spans_col.alias("spans")).select(
            "key", F.inline("spans")
        )
    )
    first_in_doc = spans.filter(~F.col("again"))
    hash_stats = first_in_doc.groupBy("high", "low").agg(
        F.min("key").alias("first"), F.count("*").alias("n")
    )
    shared_spans = lookup(
        first_in_doc, hash_stats.filter("n > 1").drop("n"), ["high", "low"]
    )
    cross_doc_duplicates = shared_spans.filter(F.col("key") > F.col("first")).drop(
        "first"
    )
    return cross_doc_duplicates.unionByName(spans.filter("again"))


def _extract_spans(texts: pa.Array, rule: SpanRule) -> pa.Array:
    """Return each text's spans with byte range, 128-bit hash and within-text duplicate flag."""
    sentence_metadata, digests = [], bytearray()
    for text_index, text in enumerate(map(bytes.lower, texts.to_pylist())):
        ends = [match.end() for match in _SENTENCE_END_PATTERN.finditer(text)]
        for start, end in pairwise([0, *ends, len(text)]):
            if words := text[start:end].split():
                sentence_metadata += (text_index, start, end, len(words))
                digests += xxhash.xxh3_128_digest(b" ".join(words))
    text_indices, starts, ends, n_words = (
        np.array(sentence_metadata, np.int32).reshape(-1, 4).T
    )
    span_starts, span_stops = _find_sentence_ranges(text_indices, n_words, rule)
    digest_ranges = zip((16 * span_starts).tolist(), (16 * span_stops).tolist())
    hashes = b"".join(
        [xxhash.xxh3_128_digest(digests[first:stop]) for first, stop in digest_ranges]
    )
    high, low = np.frombuffer(hashes, np.int64).reshape(-1, 2).T
    text_indices = text_indices[span_starts]
    order = np.lexsort((low, high))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = ~np.diff(
        np.stack([high, low, text_indices])[:, order]
    ).any(axis=0)
    fields = make_struct_array(
        start=starts[span_starts],
        end=ends[span_stops - 1],
        high=high,
        low=low,
        again=is_duplicate,
    )
    return make_list_array(np.bincount(text_indices, minlength=len(texts)), fields)


def _find_sentence_ranges(
    text_indices: np.ndarray, n_words: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, half-open sentence ranges of all spans contained in a single text."""
    n_sentences = len(text_indices)
    positions = np.arange(n_sentences)

    def find_span_stops(word_counts: np.ndarray) -> np.ndarray:
        word_offsets = sizes_to_offsets(word_counts)
        min_stops = np.searchsorted(word_offsets, word_offsets[:-1] + rule.min_words)
        max_stops = np.searchsorted(word_offsets, word_offsets[:-1] + rule.enough_words)
        return np.clip(positions + rule.sentences, min_stops, max_stops)

    starts = np.concatenate([positions, n_sentences - find_span_stops(n_words[::-1])])
    stops = np.concatenate([find_span_stops(n_words), n_sentences - positions])
    valid = np.flatnonzero((starts >= 0) & (stops <= n_sentences))
    valid = valid[text_indices[starts[valid]] == text_indices[stops[valid] - 1]]
    encoded_ranges = np.sort(starts[valid] * (n_sentences + 1) + stops[valid])
    return np.divmod(encoded_ranges[find_run_starts(encoded_ranges)], n_sentences + 1)
