"""Test that sentence span deduplication preserves first occurrences and coincidental repeats."""

import random
import re
from collections import Counter

from offerlens.llm.sentence_spans import (
    SpanRule,
    drop_repeated_spans,
    remove_repeated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    words,
)


def reference_deduplicate_spans(texts, rule):
    """Deduplicate texts of period-terminated sentences in order, tracking every span seen."""

    def is_span(window):
        word_count = len("".join(window).split())
        return word_count >= (
            rule.min_words if len(window) >= rule.sentences else rule.enough_words
        )

    seen = set()
    for text in texts:
        sentences = re.findall(r"[^.]+\.\s*", text)
        bounds = range(len(sentences) + 1)
        ranges = [
            (start, end)
            for start in bounds
            for end in bounds
            if is_span(sentences[start:end])
        ]
        duplicate_indices = set()
        for start, end in ranges:
            if (start, end - 1) not in ranges or (start + 1, end) not in ranges:
                span = tuple(
                    sentence.lower().strip() for sentence in sentences[start:end]
                )
                duplicate_indices.update(range(start, end) if span in seen else ())
                seen.add(span)
        yield "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )


def test_span_deduplication_matches_reference(spark):
    rng = random.Random(4)
    rule = SpanRule(sentences=3, min_words=8, enough_words=14)
    sentence_pool = [
        " ".join(words(size, size)) + "." for size in (1, 2, 3, 4, 5, 7, 9, 15)
    ]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice([" ", "\n", "  "])
            for _ in range(i % 9)
        )
        for i in range(120)
    ]
    expected_texts = list(reference_deduplicate_spans(texts, rule))
    expected = [
        (i, text, len(texts[i]) - len(text)) for i, text in enumerate(expected_texts)
    ]
    result_df = remove_repeated_spans(documents(spark, texts), rule)
    assert row_multiset(result_df, "doc_id", "text", "n_removed") == Counter(expected)


def test_removes_duplicate_passages_and_preserves_clean_texts(spark):
    passage = generate_text("passage", 60)
    sentence = " ".join(words("sentence", 55)) + "."
    before = generate_text("before", 40)
    after = generate_text("after", 40)
    long = generate_text("long", 200_000)
    cases = [
        (f"{passage}\n{sentence}",) * 2,
        (f"{before} {passage.upper()} {after}", f"{before} {after}"),
        (f"{long} {sentence}", f"{long} "),
        (f"{generate_text('own', 50)} " * 2, f"{generate_text('own', 50)} "),
        *((f"{generate_text(seed, 30)} Yes. No. Maybe so.",) * 2 for seed in range(2)),
        *((text, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    texts, expected_texts = zip(*cases)
    result_df = remove_repeated_spans(documents(spark, texts))
    assert row_multiset(result_df, "doc_id", "text") == Counter(
        enumerate(expected_texts)
    )


def test_filter_preserves_schema_and_deduplicates_rows(spark):
    text = generate_text(0, 50)
    docs_df = documents(spark, [text, text, text, None, ""], [None, 3, 3, None, 3])
    deduped_df = drop_repeated_spans(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert row_multiset(deduped_df, "doc_id", "text", "spans") == Counter(
        [(3, text, "spans"), (None, None, "spans"), (3, "", "spans")]
    )
