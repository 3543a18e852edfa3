"""Surface-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.arrays import (
    TextParts,
    factorize,
    sizes_to_offsets,
    map_text_batches,
    flatten_parts,
    make_struct_array,
    split_words,
)
from offerlens.llm.frames import sanitize_text

SYMBOLS = "#*$%&|<>"
COUNTS = {
    "n_words": "runs of characters other than space and U+0009 to U+000D",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that occurs twice or more, the first included",
    "n_lines": "lines with a word",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_exclamations": "exclamation and question marks",
    "n_short_words": "words of up to three characters, which most function words are",
    "n_plain_words": "words made of letters alone",
    "n_letterless_words": "words without a letter",
    "n_top_word": "occurrences of the most frequent word",
}


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id and full-text :data:`COUNTS`, all 0 for null or empty text."""
    counts = map_text_batches(
        _count, sanitize_text(), ", ".join(f"{name} bigint" for name in COUNTS)
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def rule_statistics() -> dict[str, Column]:
    """Return length-normalized ratios of the :data:`COUNTS`.

    Additive smoothing keeps very short texts from getting extreme values by chance.
    """
    smoothed_words = F.col("n_words") + 5
    smoothed_chars = F.col("word_chars") + 25
    return {
        "word_length": smoothed_chars / smoothed_words,
        "symbols": F.col("n_symbols") / smoothed_chars,
        "non_letters": (F.col("word_chars") - F.col("n_letters")) / smoothed_chars,
        "capitals": F.col("n_capitals") / smoothed_chars,
        "digits": F.col("n_digits") / smoothed_chars,
        "exclamations": F.col("n_exclamations") / smoothed_chars,
        "duplicate_lines": F.col("n_dup_lines") / (F.col("n_lines") + 1),
        "repeated_words": F.col("n_repeat_words") / smoothed_words,
        "top_word": F.greatest(F.col("n_top_word") - 1, F.lit(0)) / smoothed_words,
        "short_words": (F.col("n_short_words") + 2) / smoothed_words,
        "mixed_words": (F.col("n_words") - F.col("n_plain_words")) / smoothed_words,
        "letterless_words": F.col("n_letterless_words") / smoothed_words,
    }


def _count(texts: pa.Array) -> pa.Array:
    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    words = split_words(texts)
    lines = flatten_parts(pc.split_pattern(texts, "\n"))
    counts = {
        "n_words": count_per_text(words.owners),
        "n_lines": count_per_text(lines.owners),
    }
    offsets = sizes_to_offsets(counts["n_words"])
    for name, values in _word_counts(words.distinct).items():
        counts[name] = np.diff(sizes_to_offsets(values[words.codes])[offsets])
    counts["n_dup_lines"] = counts["n_lines"] - count_per_text(
        _encode_per_text(lines)[1]
    )
    word_codes, text_index_by_code = _encode_per_text(words)
    counts["n_top_word"] = np.zeros(len(texts), np.int64)
    np.maximum.at(counts["n_top_word"], text_index_by_code, np.bincount(word_codes))
    counts["n_repeat_words"] = count_per_text(
        words.owners[_repeated_trigram_mask(word_codes, words.owners)]
    )
    return make_struct_array(**{name: counts[name] for name in COUNTS})


def _word_counts(words: pa.Array) -> dict[str, np.ndarray]:
    """Return each distinct word's contribution to the metrics that are summed over words."""
    lengths = pc.utf8_length(words).to_numpy()
    offsets = sizes_to_offsets(lengths)
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    is_used = np.bincount(code_points) > 0
    alphabet = np.flatnonzero(is_used).astype("<u4").view("<U1")

    def count_per_word(alphabet_mask: np.ndarray) -> np.ndarray:
        code_point_mask = np.zeros(len(is_used), np.int32)
        code_point_mask[is_used] = alphabet_mask
        return np.add.reduceat(code_point_mask[code_points], offsets[:-1])

    def count_matching_chars(chars: str) -> np.ndarray:
        return count_per_word(np.isin(alphabet, list(chars)))

    n_letters = count_per_word(np.strings.isalpha(alphabet))
    return {
        "word_chars": lengths,
        "n_symbols": count_matching_chars(SYMBOLS),
        "n_letters": n_letters,
        "n_capitals": count_per_word(np.strings.isupper(alphabet)),
        "n_digits": count_per_word(np.strings.isdigit(alphabet)),
        "n_exclamations": count_matching_chars("!?"),
        "n_short_words": (lengths <= 3) & (n_letters > 0),
        "n_plain_words": n_letters == lengths,
        "n_letterless_words": n_letters == 0,
    }


def _encode_per_text(parts: TextParts) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode (text, part) pairs, returning the codes and each code's text index."""
    n_distinct = max(len(parts.distinct), 1)
    codes, keys = factorize(parts.owners * n_distinct + parts.codes)
    return codes, keys // n_distinct


def _repeated_trigram_mask(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_codes = codes[starts]
    for offset in (1, 2):
        ngram_codes, _ = factorize(ngram_codes * len(codes) + codes[starts + offset])
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
