"""Test Kneser-Ney against its textbook recursion, and language identification on held-out text."""

import math
import sys
from collections import Counter

import numpy as np
import pytest

from offerlens.llm.kneser_ney import CharacterModel
from offerlens.llm.language import LanguageTrainingConfig, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    row_multiset,
    documents,
    generate_text,
)


def reference_ngram_probability(counts, ngram):
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_ngram_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.3,
        ),
        0.9,
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


@pytest.fixture(scope="module")
def labelled(spark):
    langs = [*SYLLABLES] * 60
    texts = [generate_text(seed, 5 + seed, lang) for seed, lang in enumerate(langs)]
    return documents(
        spark, [*texts, None, "123", "zzz"], lang=[*langs, "fr", "it", None]
    )


def test_probabilities_match_reference_recursion():
    train_text = generate_text(1, 300)
    eval_text = generate_text(2, 30) + " ?x"
    counts = Counter(train_text[i : i + 3] for i in range(len(train_text) - 2))
    model = CharacterModel(code_points(counts), np.array(list(counts.values())))
    eval_ngrams = [eval_text[i : i + 3] for i in range(len(eval_text) - 2)]
    expected = [
        -math.log2(reference_ngram_probability(counts, ngram)) for ngram in eval_ngrams
    ]
    assert model.bits(code_points(eval_ngrams)) == pytest.approx(expected, abs=1e-5)


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, labelled):
    model = train_language_model(labelled)
    cases = [
        (generate_text(-seed, 30, lang), lang)
        for seed in range(1, 30)
        for lang in SYLLABLES
    ]
    cases += [(generate_text(-1, 30, "ru").upper(), "ru")]
    cases += [(generate_text(-1, 2000) + generate_text(-1, 2000, "de") * 100, "de")]
    cases += [(text, "und") for text in (None, "", " 12, 3! ", "😀 —", b"\xff")]
    unknown_lang_texts = [
        "το γρήγορο καφέ αλεπού πηδά",
        "quixotic jazz baffles my pygmy kudzu vendor",
    ]
    docs_df = documents(spark, [text for text, _ in cases] + unknown_lang_texts)
    rows = model.identify(docs_df).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows[: len(cases)]] == [lang for _, lang in cases]
    assert [row.rejected for row in rows] == [lang == "und" for _, lang in cases] + [
        True,
        True,
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )

    docs_df = documents(
        spark, [cases[0][0]] * 3 + unknown_lang_texts, [1, 1, None, 1, None]
    )
    accepted_df = model.drop_rejected(docs_df)
    assert accepted_df.dtypes == docs_df.dtypes
    assert row_multiset(accepted_df, "doc_id", "verdict") == Counter(
        {(1, "verdict"): 2, (None, "verdict"): 1}
    )


def test_model_exceeding_max_ngrams_matches_in_memory_model(spark, labelled):
    texts = [generate_text(-1, 40, lang) for lang in SYLLABLES]
    texts += [
        *EDGE_CASE_TEXTS,
        b"\xff th",
        "το γρήγορο καφέ αλεπού 𐐷𐐷",
        generate_text(-1, 2000) * 100,
        texts[0],
    ]
    docs_df = documents(spark, texts, [*range(len(texts) - 2), None, 0])
    in_memory_model = train_language_model(labelled, LanguageTrainingConfig(order=3))
    table_backed_model = train_language_model(
        labelled, LanguageTrainingConfig(order=3, max_ngrams=150)
    )
    assert (
        sum(
            len(partial_model.hashes)
            for partial_model in table_backed_model.models.values()
        )
        <= 150
    )
    assert table_backed_model.limits == {
        lang: pytest.approx(limit) for lang, limit in in_memory_model.limits.items()
    }

    expected = in_memory_model.identify(docs_df).orderBy("doc_id").collect()
    actual = table_backed_model.identify(docs_df).orderBy("doc_id").collect()
    assert list(map(tuple, actual)) == [
        pytest.approx(tuple(row), abs=1e-5) for row in expected
    ]
    accepted_df = table_backed_model.drop_rejected(docs_df)
    assert accepted_df.dtypes == docs_df.dtypes
    assert row_multiset(accepted_df, "doc_id") == Counter(
        (row.doc_id,) for row in expected if not row.rejected
    )
    assert table_backed_model.identify(docs_df.limit(0)).collect() == []


def test_breaks_language_ties_alphabetically(spark):
    docs_df = documents(spark, ["one text"] * 2, lang=["b", "a"])
    predictions_df = train_language_model(docs_df).identify(docs_df)
    assert row_multiset(predictions_df, "lang_pred", "score", "rejected") == Counter(
        {("a", 0.5, False): 2}
    )


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = documents(spark, ["words", "42"], lang=[None, None])
    predictions_df = train_language_model(docs_df).identify(docs_df)
    assert row_multiset(predictions_df, "lang_pred", "rejected") == Counter(
        [("und", False), ("und", True)]
    )
