"""Loading the files of three tokenizer libraries. Only the one in use has to be installed."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import TYPE_CHECKING, NamedTuple

if TYPE_CHECKING:
    import tokenizers

# A trial text. A shortcut is taken only if it gives the library's own ids for this.
PROBE_TEXT = (
    " It's one of the  best.\n\nIn a 1 000,5 km\trun: \n  (é) \u0301ΟΔΟΣ 東京 , ?\r\nend, "
    "e.g.!! www.example.com;x#y$z%s&t*u?v\nMcDonald ÉTÉ Straße niñoGrande İstanbul unbelievably "
)

_PUNCTUATION = ".,!?;:#$%&*"
# The dotted capital I is left out, because its lower case is a letter and a mark.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180)))).replace("İ", "")
# The word pattern of byte-level BPE, for rank files, which do not carry one.
_RANK_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer(NamedTuple):
    """``encode`` gives the ids of some texts, provided that each whole text has the ``prefix``.

    No token joins a letter with a following character among the ``stops``.
    """

    encode: Callable[[list[str]], list[list[int]]]
    prefix: str = ""
    stops: str = ""


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def get_tokenizer_loader(path: str) -> Callable[[bytes], Tokenizer]:
    """The function that makes a tokenizer of this file's content."""
    loaders = {
        ".json": _load_json,
        ".model": _load_sentencepiece,
        ".tiktoken": _load_ranks,
    }
    if Path(path).suffix not in loaders:
        raise ValueError(
            f"a tokenizer file ends in one of {', '.join(loaders)}: {path}"
        )
    return loaders[Path(path).suffix]


def _load_json(content: bytes) -> Tokenizer:
    import tokenizers

    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    library = tokenizers.Tokenizer.from_buffer(content)
    library.no_truncation()
    library.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            found.ids
            for found in library.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return _with_word_fast_path(library, Tokenizer(encode))


def _with_word_fast_path(library: tokenizers.Tokenizer, plain: Tokenizer) -> Tokenizer:
    """Hand single words of Latin letters straight to the model, if that gives the same ids.

    Normalising and pre-tokenising take four fifths of the time, and only respell such a word.
    """
    is_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
    added = [token.content for token in library.get_added_tokens_decoder().values()]
    breakable = any(is_word(token) or set(token) & set(_PUNCTUATION) for token in added)
    if breakable or library.pre_tokenizer is None:
        return plain

    def respelled(text: str) -> str:
        normal = library.normalizer.normalize_str(text) if library.normalizer else text
        return "".join(
            piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(normal)
        )

    spelling = {ord(letter): respelled(letter) for letter in _LATIN_LETTERS}
    spelling[ord(" ")] = respelled(" a").removesuffix(respelled("a"))
    tokenize = library.model.tokenize

    def encode(texts: list[str]) -> list[list[int]]:
        direct = list(map(is_word, texts))
        others = iter(
            plain.encode([text for text, word in zip(texts, direct) if not word])
        )
        return [
            (
                [token.id for token in tokenize(text.translate(spelling))]
                if word
                else next(others)
            )
            for text, word in zip(texts, direct)
        ]

    trials = [
        *re.findall(r" ?\w+", PROBE_TEXT),
        _LATIN_LETTERS,
        f" {_LATIN_LETTERS[::-1]}",
    ]
    return (
        Tokenizer(encode, "", _PUNCTUATION)
        if encode(trials) == plain.encode(trials)
        else plain
    )


def _load_sentencepiece(content: bytes) -> Tokenizer:
    """Such a model puts a space before its input, which only a text's first segment should get.

    So texts bring their own space, and segments follow a line break whose ids are dropped.
    """
    from sentencepiece import SentencePieceProcessor

    plain = partial(SentencePieceProcessor(model_proto=content).encode, num_threads=1)
    dropped = len(plain("\n"))

    def encode(texts: list[str]) -> list[list[int]]:
        return [ids[dropped:] for ids in plain([f"\n{text}" for text in texts])]

    trials = [PROBE_TEXT, "a", " "]
    is_alike = encode([f" {text}" for text in trials]) == plain(trials)
    return Tokenizer(encode, " ") if is_alike else Tokenizer(plain)


def _load_ranks(content: bytes) -> Tokenizer:
    from tiktoken import Encoding

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    bpe = Encoding(
        "ranks", pat_str=_RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer(
        lambda texts: list(map(bpe.encode_ordinary, texts)), "", _PUNCTUATION
    )
