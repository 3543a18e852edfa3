"""Test suffix array deduplication against a brute-force count of every byte window."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeated_ranges,
    build_suffix_array,
)
from offerlens.llm.repeats import remove_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def reference_remove_repeats(texts, window_size):
    """Yield the removed spans and remaining bytes of each text, computed by brute force."""
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), mask.__getitem__)
            if is_repeated
        ]
        deduped = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield tuple((run[0], run[-1] + 1) for run in runs), deduped


def assert_matches_reference(spark, texts, ids, window_size, **options):
    encoded_texts = [
        text if isinstance(text, bytes) else (text or "").encode() for text in texts
    ]
    reference = reference_remove_repeats(encoded_texts, window_size)
    expected = [
        (doc_id, len(text), *result)
        for doc_id, text, result in zip(ids, encoded_texts, reference)
    ]
    rows = remove_repeats(
        documents(spark, texts, ids), window_size, **options
    ).collect()
    actual = [(*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows]
    assert Counter(actual) == Counter(expected)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 9))
def test_lcp_array_matches_common_prefixes_of_sorted_suffixes(symbols, limit):
    text = np.array([*symbols, 0], np.uint32)
    suffixes = [text[offset:].tolist() for offset in build_suffix_array(text)]
    assert suffixes == sorted(suffixes)
    expected = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(text[build_suffix_array(text) - 1], limit).tolist() == [
        0,
        *expected,
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("a\0", max_size=25).map(str.encode), min_size=1), st.integers(1, 8)
)
def test_repeated_ranges_in_block_match_reference(texts, window_size):
    actual = zip(*find_repeated_ranges(texts, np.ones(len(texts)), window_size))
    reference = enumerate(reference_remove_repeats(texts, window_size))
    assert list(actual) == [
        (doc_idx, *span) for doc_idx, (spans, _) in reference for span in spans
    ]


def test_production_window_size_handles_boundaries_overlaps_and_long_texts(spark):
    exact = generate_text("a", 200)[:400]
    short = generate_text("b", 200)[:399]
    long = generate_text("long", 25_000, "de")
    text_to_split = generate_text("halves", 200)[:600]
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"1{short}2",
        f"3{short}4",
        "x" * 400,
        "y" * 401,
    ]
    texts += [
        "é" * 3000,
        long,
        "…" + long[60_000:70_000],
        generate_text("own", 100) * 2,
    ]
    texts += [
        text_to_split,
        text_to_split[:300],
        text_to_split[300:],
        b"\xff" * 450 + b"\xc3",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_reference(spark, texts, list(range(len(texts))), 400)


def test_handles_skewed_anchors_duplicate_rows_and_null_ids(spark):
    rng = random.Random(3)
    template = generate_text("template", 25)
    texts = [
        "".join(rng.choice("XYZ") if rng.random() < 0.05 else char for char in template)
        for _ in range(150)
    ]
    texts += [generate_text("twice", 20)] * 2 + [generate_text("once", 20), None]
    assert_matches_reference(
        spark, texts, [*range(150), 7, 7, None, None], 20, block_bytes=64
    )


def test_rejects_block_size_exceeding_index_capacity(spark):
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), block_bytes=1 << 30)
