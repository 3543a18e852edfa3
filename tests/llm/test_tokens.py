"""Test that segmented encoding matches each tokenizer library's full-text encoding."""

import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.tokenizer_files import get_tokenizer_loader, resolve_tokenizer_path
from offerlens.llm.tokens import Encoder, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, generate_text

TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
    "byte_bpe_50k.tiktoken",
]
# Synthetic text fragments that tokenizers treat specially, concatenated in arbitrary order.
TEXT_FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\u0301",
    *"▁'.,!?#$%&*:;<|>-1İıßẞΣéÉŉªµ東😀",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        " The",
        "aB",
        "<|endoftext|>",
        "<|startoftext|>",
        "</s>",
    ],
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text()


@cache
def library(name):
    path = resolve_tokenizer_path(name)
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tiktoken_tokenizer = get_tokenizer_loader(path)(Path(path).read_bytes())
    return lambda text: tiktoken_tokenizer.encode([text])[0]


@cache
def encoder(name):
    return Encoder(resolve_tokenizer_path(name), batch_bytes=40)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=250, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    expected = list(map(library(name), texts))
    column = pa.array(["skipped", *texts])[1:]
    assert [ids.tolist() for ids in encoder(name).ids(column)] == expected
    assert encoder(name).lengths(column).to_pylist() == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_metaspace_is_not_split_from_following_whitespace(name):
    texts = ["▁ ", "a▁ b", "▁▁  ▁\n"]
    actual = encoder(name).ids(pa.array(texts))
    assert [ids.tolist() for ids in actual] == list(map(library(name), texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_texts_are_split(name):
    segments, _ = encoder(name)._segments(pa.array([generate_text(0, 1000)]))
    assert len(segments) >= 1000


def test_skips_segmentation_when_tokenizer_merges_across_words(tmp_path):
    vocabulary = {"?": 0, "f": 1, " ": 2, "f ": 3}
    model = tokenizers.models.BPE(vocabulary, [("f", " ")], unk_token="?")
    tokenizers.Tokenizer(model).save(path := os.fspath(tmp_path / "across.json"))
    assert Encoder(path).ids(pa.array(["f f f"]))[0].tolist() == [3, 3, 1]


def test_counts_tokens_for_edge_cases_long_texts_and_duplicates(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 40_000, "de"),
        "x" * 20_000,
        "twice",
        "twice",
    ]
    ids = [None, *range(len(texts) - 3), 0, 0]
    result_df = count_tokens(
        documents(spark, texts, ids),
        resolve_tokenizer_path(TOKENIZER_FILES[0]),
        batch_bytes=10_000,
    )
    assert row_multiset(result_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(library(TOKENIZER_FILES[0])(text or "")),
        )
        for doc_id, text in zip(ids, texts)
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    actual = count_tokens(
        documents(spark, [b"a \xff"]), resolve_tokenizer_path(TOKENIZER_FILES[1])
    ).first()
    assert actual == (0, 3, len(library(TOKENIZER_FILES[1])("a �")))


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match="ends in"):
        Encoder("vocabulary.txt")
