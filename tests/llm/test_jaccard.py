"""Test that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.components import connected_components
from offerlens.llm.count_tree import CountTree
from offerlens.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    words,
)


def shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold_pct=75):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def connected_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Build borderline, chained and exact duplicates, texts sharing a passage, and edge cases."""
    rng = random.Random(1)
    template = words("template", 90)
    long_doc = words("long", 30_000)
    texts = []
    for i in range(70):
        edited = list(template)
        for pos in rng.sample(range(90), rng.randint(0, 4)):
            edited[pos] = f"edit{i}"
        texts.append(edited)
    texts += [words("chain", 400)[start : start + 60] for start in range(0, 300, 8)]
    texts += [words("passage", 64) + words(i, 8 + i) for i in range(25)]
    texts += [
        words("edge", 16),
        words("edge", 20),
        words("beyond", 15),
        words("beyond", 19),
    ]
    texts += [long_doc, long_doc[:27_000], long_doc[:15_000] + words("tail", 15_000)]
    texts = (
        [" ".join(tokens) for tokens in texts]
        + EDGE_CASE_TEXTS * 2
        + [generate_text(1, 40)] * 30
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("cell_shingles", [300, 1 << 17])
def test_similar_groups_match_brute_force(spark, cell_shingles):
    texts = make_near_duplicate_texts()
    sets = list(map(shingles, texts))
    expected = zip(
        range(len(sets)),
        map(len, sets),
        connected_component_labels(len(sets), brute_force_similar_pairs(sets)),
    )
    groups_df = find_similar_groups(
        documents(spark, texts), SimilarityConfig(cell_shingles=cell_shingles)
    )
    assert row_multiset(groups_df, "doc_id", "n_shingles", "component_id") == Counter(
        expected
    )


def test_finds_all_similar_pairs_between_distinct_sets(spark):
    texts = make_near_duplicate_texts()
    sets = [shingles(text, 3) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    result = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(60, 3, cell_shingles=500)
    )
    assert row_multiset(result.members, "doc_id", "class_id") == Counter(
        enumerate(class_ids)
    )
    assert row_multiset(result.links, *result.links.columns) == Counter(
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in brute_force_similar_pairs(sets, 60)
        if (class_ids[a], class_ids[b]) == (a, b)
    )


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    texts = [first, first, second, second + " more", third, None, None]
    docs_df = documents(spark, texts, [5, 5, 5, None, None, -1, -1])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(5, first), (5, second), (None, third), (-1, None), (-1, None)]
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1),
    st.integers(1, 100),
)
def test_count_tree_has_no_false_negatives(sets, threshold_pct):
    arrays = [np.array(sorted(shingle_set)) * 24 for shingle_set in sets]
    candidates = dict(CountTree(arrays).candidates(arrays, threshold_pct))
    assert all(
        b in candidates[a] and a in candidates[b]
        for a, b in brute_force_similar_pairs(sets, threshold_pct)
    )


def test_count_tree_prunes_dissimilar_sets():
    arrays = list(np.sort(np.random.default_rng(0).integers(1 << 62, size=(200, 300))))
    num_candidates = sum(
        len(candidates) for _, candidates in CountTree(arrays).candidates(arrays, 75)
    )
    assert num_candidates < 2 * len(arrays)


def test_connected_components_of_chain_and_star_with_max_key_hub(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, spoke) for spoke in range(50, 99)),
        (45, 45),
    ]
    labels = enumerate(connected_component_labels(100, edges))
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert row_multiset(components_df, "key", "component") == Counter(
        pair for pair in labels if pair[0] != pair[1]
    )
