"""Test text metrics against a pure-Python reference, and both quality models on unlabelled rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import measures
from offerlens.llm.quality_classifier import QualityTrainingConfig, classify_quality
from offerlens.llm.quality_rules import IsolationForest, QualityRules, apply_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    words,
)

GOOD, BAD = 450, 150


def reference_quality_metrics(text):
    def tokenize(segment):
        return re.findall(r"[^\x20\x09-\x0d]+", segment)

    tokens = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_top_word": max(Counter(tokens).values(), default=0),
    }


@pytest.fixture
def corpus(spark):
    """Return clean prose documents followed by three kinds of synthetic low-quality text."""
    corruptions = [" | ".join, "$$$ ".join, lambda tokens: "!! ".join(tokens).upper()]
    clean_texts = [generate_text(seed, 60 + seed % 200) for seed in range(GOOD)]
    return documents(
        spark,
        clean_texts
        + [corruptions[seed % 3](words(seed, 60 + seed)) for seed in range(BAD)],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("aaÉ#<  \n\n\r\x0b\x1c\xa0\0😀", max_size=40), min_size=1, max_size=5
    )
)
def test_text_metrics_match_reference(texts):
    actual = measures._count(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert all(
        reference_quality_metrics(text).items() <= row.items()
        for text, row in zip(texts, actual, strict=True)
    )


def test_isolation_forest_scores_outliers_higher():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest(points, QualityRules())
    inlier_score, tail_score, outlier_score = forest.scores(
        np.array([[0, 0, 0], [3, 0, 0], [50, 0, 0]])
    )
    assert inlier_score < 0.5 < tail_score < outlier_score


def test_calibrated_rules_generalize_to_unlabelled_rows(spark, corpus):
    label_rows = [(doc_id, int(doc_id < GOOD)) for doc_id in range(0, GOOD + BAD, 2)]
    label_rows = [*label_rows, *label_rows, (None, 1), (1, None)]
    labels_df = spark.createDataFrame(label_rows, "doc_id int, quality int")
    rows = apply_rules(corpus, labels_df).collect()
    assert len(rows) == GOOD + BAD
    assert (
        np.mean([row.kept == (row.doc_id < GOOD) for row in rows if row.doc_id % 2])
        > 0.98
    )


def test_base_rule_boundaries_without_labels(spark):
    unique_words = [f"w{i}" for i in range(200_000)]
    cases = [
        (unique_words[:49], True),
        (unique_words[:50], False),
        (unique_words, False),
    ]
    cases += [
        (unique_words[:30] + ["x"] * 30, False),
        (unique_words[:30] + ["x"] * 31, True),
    ]
    cases = [(" ".join(tokens), should_fail) for tokens, should_fail in cases]
    cases += [(text, True) for text in [*EDGE_CASE_TEXTS, b"\xff"]]
    texts = [text for text, _ in cases]
    doc_ids = [None, *range(len(cases) - 1)]
    labels_df = spark.createDataFrame([], "doc_id int, quality int")
    rows = apply_rules(documents(spark, texts * 2, doc_ids * 2), labels_df).collect()
    expected = [
        (doc_id, should_fail) for doc_id, (_, should_fail) in zip(doc_ids, cases)
    ]
    assert Counter((row.doc_id, row.base_failed) for row in rows) == Counter(
        expected * 2
    )
    assert len(set(rows)) == len(cases) and not any(
        row.kept and row.base_failed for row in rows
    )


def test_classifier_learns_prior_and_classes_from_positive_labels_only(spark, corpus):
    positives_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (*range(0, GOOD, 2), 0, -5, None)], ["doc_id"]
    )
    model, scores_df = classify_quality(corpus, positives_df)
    assert model.prior == pytest.approx(GOOD / (GOOD + BAD), abs=0.04)
    rows = scores_df.collect()
    assert len(rows) == GOOD + BAD
    assert (
        np.mean(
            [(score >= 0.3) == (doc_id < GOOD) for doc_id, score in rows if doc_id % 2]
        )
        > 0.98
    )

    texts = [*EDGE_CASE_TEXTS, b"\xff", generate_text("long", 100_000)]
    edge_case_scores = dict(model.score(documents(spark, texts)).collect())
    assert all(0 <= score <= 1 for score in edge_case_scores.values())
    assert (
        edge_case_scores[0] == edge_case_scores[1]
        and edge_case_scores[len(texts) - 1] > 0.5
    )


def test_overestimated_prior_does_not_drive_risk_negative(spark, corpus):
    positives_df = spark.range(0, GOOD, 2).toDF("doc_id")
    model, _ = classify_quality(corpus, positives_df, QualityTrainingConfig(prior=0.99))
    assert (
        np.isfinite(model.coefficients).all() and np.abs(model.coefficients).max() < 50
    )


def test_scores_default_to_half_without_positive_labels(spark):
    docs_df = documents(spark, ["a", "a", None], [1, 1, None])
    _, scores_df = classify_quality(docs_df, spark.range(0).toDF("doc_id"))
    assert row_multiset(scores_df, "doc_id", "score") == Counter(
        [(1, 0.5), (1, 0.5), (None, 0.5)]
    )
