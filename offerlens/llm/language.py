"""Language identification using character language models, with calibrated rejection.

Character n-grams are counted over all labelled documents to fit an interpolated Kneser-Ney model
per language. A text is assigned the language with the lowest cross-entropy (bits per character). It
is rejected if even that exceeds the cross-entropy of nearly all texts of that language and length,
as measured on a held-out calibration set.

Counts are never pruned. Small models are serialized with the tasks, so only counts are shuffled.
Larger models stay in Spark tables: tasks receive the surprisal of the most frequent n-grams, and
each text's remaining n-grams are joined with the tables, which gives the same totals.

Texts are lower-cased, and each run of non-letter ASCII characters is replaced with one space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.arrays import (
    BATCH_BYTES,
    balanced_ranges,
    slice_by_bytes,
    factorize,
    make_list_array,
    sizes_to_offsets,
    map_text_batches,
    iter_and_release_memory,
    expand_ranges,
    make_struct_array,
)
from offerlens.llm.frames import (
    assign_row_keys,
    stored,
    text_bytes,
    uniform,
    exclude_keys,
)
from offerlens.llm.kneser_ney import CharacterModel, SurprisalTable, hash_ngrams
from offerlens.llm.kneser_ney_tables import ModelTables

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_chars bigint, rejected boolean"
_PARTIAL_SUMS_SCHEMA = (
    "bits array<double>, n_chars bigint, rare array<struct<gram: string, n: bigint>>"
)
# Beyond roughly this length, cross-entropy varies more with topic than with sampling noise.
_STABLE_ENTROPY_CHARS = 200
# Widen the allowed excess by this factor, since its quantile depends on only a few texts.
_SAFETY_FACTOR = 1.25
# Floor when there are too few texts for that quantile: about four standard deviations of
# per-character surprisal.
_FALLBACK_EXCESS = 10.0


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for character n-gram models of the given ``order``.

    At most ``max_ngrams`` n-grams, across all languages, are sent to executors; this affects the
    query plan but never the result. A ``calibration_share`` of the texts is held out to set the
    thresholds, targeting a per-language false rejection rate of at most about ``false_rejections``.
    """

    order: int = 4
    max_ngrams: int = 2_000_000
    calibration_share: float = 0.2
    false_rejections: float = 0.002


@dataclass(frozen=True)
class LanguageModel:
    """Per-language models and rejection ``limits`` (median cross-entropy, allowed excess)."""

    order: int
    models: dict[str, CharacterModel | SurprisalTable]
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, lang_pred, score, cross_entropy (bits/character) and rejected.

        The score is the predicted language's probability among the trained languages; ties are
        broken alphabetically. A null text or one without letters is ``und``, scores 0 and is
        rejected. If no languages were trained, all other texts are also ``und`` but not rejected.
        Duplicate rows get identical predictions.
        """
        return self.judge(docs, "doc_id").select("doc_id", "verdict.*").drop("n_chars")

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the documents that :meth:`identify` does not reject, with all their columns."""
        predictions = self.judge(docs, F.struct("*").alias("row"))
        return predictions.filter(~F.col("verdict.rejected")).select("row.*")

    def judge(self, docs: DataFrame, column: Column | str) -> DataFrame:
        """Return ``column`` and each row's prediction (see :meth:`identify`) as struct ``verdict``."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return self._decide(
                *self._sums(_iter_ngram_batches(texts, self.order), len(texts))
            )

        return docs.select(
            column,
            map_text_batches(predict_batch, text_bytes(), _PREDICTION_SCHEMA).alias(
                "verdict"
            ),
        )

    def _sums(
        self, batches: Iterable[tuple], n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total surprisal by language and text, and each text's character count."""
        bits = np.zeros((len(self.models) or 1, n_texts))
        n_chars = np.zeros(n_texts, np.int64)
        for text_indices, lengths, codes, ngrams in batches:
            np.add.at(n_chars, text_indices, lengths)
            starts = sizes_to_offsets(lengths)[:-1]
            for lang_bits, model in zip(bits, self.models.values()):
                np.add.at(
                    lang_bits,
                    text_indices,
                    np.add.reduceat(model.bits(ngrams)[codes], starts),
                )
        return bits, n_chars

    def _decide(self, bits: np.ndarray, n_chars: np.ndarray) -> pa.Array:
        languages = list(self.models) or [UNDETERMINED]
        best_indices = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        entropy = min_bits / n_chars.clip(1)
        median, max_excess = np.array(
            [self.limits.get(lang, (np.inf, 0)) for lang in languages]
        )[best_indices].T
        is_unknown = (n_chars == 0) | (not self.models)
        return make_struct_array(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(
                np.where(is_unknown, len(languages), best_indices)
            ),
            score=np.where(is_unknown, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
            cross_entropy=pa.array(entropy, mask=is_unknown),
            n_chars=n_chars,
            rejected=(n_chars == 0)
            | (entropy > median + max_excess * _entropy_noise_scale(n_chars.clip(1))),
        )


@dataclass(frozen=True)
class _DistributedLanguageModel(LanguageModel):
    """A model backed by Spark ``tables``; all ``models`` cache the same frequent n-grams."""

    tables: ModelTables = field(kw_only=True)

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        keyed_docs = assign_row_keys(docs)
        predictions = self.judge(keyed_docs.select("key", "row.text"), "key")
        return exclude_keys(keyed_docs, predictions.filter("verdict.rejected"))

    def judge(self, docs: DataFrame, column: Column | str) -> DataFrame:
        partial_model = LanguageModel(self.order, self.models, self.limits)

        def predict_batch(bits: pa.Array, n_chars: pa.Array) -> pa.Array:
            bits_by_text = (
                bits.flatten().to_numpy().reshape(-1, len(partial_model.models))
            )
            return partial_model._decide(bits_by_text.T, n_chars.to_numpy())

        partial_sums = map_text_batches(
            partial(_compute_partial_sums, partial_model),
            text_bytes(),
            _PARTIAL_SUMS_SCHEMA,
        )
        sums_df = docs.select(F.struct(column).alias("row"), partial_sums.alias("sums"))
        sums_df = stored(
            sums_df.select(
                "row", "sums.*", F.monotonically_increasing_id().alias("key")
            )
        )
        rare_sums_df = self._rare_bits(sums_df.select("key", F.inline("rare")))
        total_bits = F.coalesce(
            F.zip_with("bits", "rest", lambda frequent, rare: frequent + rare), "bits"
        )
        prediction = F.arrow_udf(
            predict_batch, _PREDICTION_SCHEMA
        ).asNondeterministic()(total_bits, "n_chars")
        return sums_df.join(rare_sums_df, "key", "left").select(
            "row.*", prediction.alias("verdict")
        )

    def _rare_bits(self, rare_ngrams: DataFrame) -> DataFrame:
        """Sum the surprisal of each key's rare n-grams into ``rest``, with one value per language."""
        scored = rare_ngrams.join(self.tables.bits(rare_ngrams), "gram")
        scored = scored.select("key", "n", F.posexplode("bits").alias("place", "bits"))
        sums = scored.groupBy("key", "place").agg(
            F.sum(F.col("n") * F.col("bits")).alias("bits")
        )
        sorted_sums = F.sort_array(F.collect_list(F.struct("place", "bits")))
        return sums.groupBy("key").agg(sorted_sums["bits"].alias("rest"))


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows each count, and identical texts are never split between the training and
    calibration sets. A language missing from either set gets no rejection threshold.
    """
    labelled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"),
        text_bytes().alias("text"),
        (uniform("text") < config.calibration_share).alias("aside"),
    )
    counts = _count_ngrams(labelled, config.order)
    calibration_model = _model(counts, "n_rest", config)
    holdout = labelled.filter(
        F.col("aside") & F.col("lang").isin(list(calibration_model.models))
    )
    limits = _calibrate(calibration_model.judge(holdout, "lang"), config)
    return replace(_model(counts, "n", config), limits=limits)


def _entropy_noise_scale(n_chars: np.ndarray | Column) -> np.ndarray | Column:
    """Return the length-dependent scale factor for the standard deviation of cross-entropy."""
    return (1 / n_chars + 1 / _STABLE_ENTROPY_CHARS) ** 0.5


def _iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-grams ending at each character, in batches of bounded size.

    A batch holds each chunk's text index and length, a dictionary code per n-gram, and the distinct
    n-grams indexed by code. Long texts are split into chunks that overlap by the context length.
    """
    text_indices, chunks = [], []
    for text_index, data in enumerate(texts.to_pylist()):
        text = _normalize_text(data, order)
        for start in range(0, len(text) - order + 1, BATCH_BYTES):
            text_indices.append(text_index)
            chunks.append(text[start : start + BATCH_BYTES + order - 1])
    chunk_sizes = np.array(list(map(len, chunks)), np.int64)
    for batch_start, batch_end in balanced_ranges(chunk_sizes, BATCH_BYTES):
        code_points = np.frombuffer(
            "".join(chunks[batch_start:batch_end]).encode("utf-32-le"), "<u4"
        )
        windows = sliding_window_view(code_points, order)
        lengths = chunk_sizes[batch_start:batch_end] - order + 1
        positions = expand_ranges(
            sizes_to_offsets(chunk_sizes[batch_start:batch_end])[:-1], lengths
        )
        codes, unique_hashes = factorize(hash_ngrams(windows)[positions])
        position_by_code = np.empty(len(unique_hashes), np.int64)
        position_by_code[codes] = positions
        yield np.array(text_indices[batch_start:batch_end]), lengths, codes, windows[
            position_by_code
        ]


def _compute_partial_sums(excerpt: LanguageModel, texts: pa.Array) -> pa.Array:
    """Return each text's surprisal over ``excerpt`` n-grams, length and remaining ``rare`` n-grams."""
    frequent_table = next(iter(excerpt.models.values()))
    rare_batches = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, f"<U{excerpt.order}"),
            np.zeros(0, np.int64),
        )
    ]

    def iter_and_collect_rare() -> Iterator[tuple]:
        for text_indices, lengths, codes, ngrams in _iter_ngram_batches(
            texts, excerpt.order
        ):
            pairs = (np.repeat(text_indices, lengths) * len(ngrams) + codes)[
                frequent_table.lacks(ngrams)[codes]
            ]
            pairs, counts = np.unique(pairs, return_counts=True)
            rare_batches.append(
                (
                    pairs // len(ngrams),
                    _code_points_to_strings(ngrams)[pairs % len(ngrams)],
                    counts,
                )
            )
            yield text_indices, lengths, codes, ngrams

    bits, n_chars = excerpt._sums(iter_and_collect_rare(), len(texts))
    text_indices, ngrams, counts = map(np.concatenate, zip(*rare_batches))
    return make_struct_array(
        bits=make_list_array([len(bits)] * len(texts), bits.T.ravel()),
        n_chars=n_chars,
        rare=make_list_array(
            np.bincount(text_indices, minlength=len(texts)),
            _to_count_structs(ngrams, counts),
        ),
    )


def _to_count_structs(ngrams: np.ndarray, counts: np.ndarray) -> pa.Array:
    # Convert via a list: a large NumPy string array would produce a ChunkedArray.
    return make_struct_array(gram=pa.array(ngrams.tolist(), pa.string()), n=counts)


def _code_points_to_strings(ngrams: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(ngrams).view(f"<U{ngrams.shape[1]}").ravel()


def _strings_to_code_points(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    return np.array(ngrams.to_pylist(), f"<U{order}").view("<u4").reshape(-1, order)


def _normalize_text(data: bytes, order: int) -> str:
    """Return normalized text padded with spaces for context, or an empty string if no letters."""
    letters = data.translate(_LETTERS_ONLY).strip()
    while b"  " in letters:
        letters = letters.replace(b"  ", b" ")
    text = letters.decode(errors="replace").lower()
    return f"{' ' * (order - 1)}{text} " if any(map(str.isalpha, text)) else ""


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, in total (``n``) and excluding held-out texts (``n_rest``)."""
    partial_counts = labelled.mapInArrow(
        lambda batches: (
            part
            for batch in iter_and_release_memory(batches)
            for part in _count(batch, order)
        ),
        "lang string, aside boolean, gram string, n bigint",
    )
    n_train = F.when(F.col("aside"), 0).otherwise(F.col("n"))
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum(n_train).alias("n_rest")
    )
    return stored(counts)


def _count(batch: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    rows = pa.table(batch.drop_columns("text")).append_column(
        "row", [np.arange(len(batch))]
    )
    groups = rows.group_by(["lang", "aside"], use_threads=False).aggregate(
        [("row", "list")]
    )
    for group in groups.to_pylist():
        for texts in slice_by_bytes(batch["text"].take(group["row_list"]), BATCH_BYTES):
            for _, _, codes, ngrams in _iter_ngram_batches(texts, order):
                columns = {
                    name: pa.repeat(group[name], len(ngrams))
                    for name in ("lang", "aside")
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "gram": _code_points_to_strings(ngrams),
                        "n": np.bincount(codes),
                    }
                )


def _model(
    counts: DataFrame, count_col: str, config: LanguageTrainingConfig
) -> LanguageModel:
    """Build a model from ``count_col``: in memory if within ``max_ngrams``, otherwise distributed."""
    counts = counts.select("lang", "gram", F.col(count_col).alias("n")).filter("n > 0")
    n_languages, n_ngrams = counts.agg(F.count_distinct("lang"), F.count("*")).first()
    if n_languages > min(MAX_LANGUAGES, config.max_ngrams):
        raise ValueError(
            f"{n_languages} different values of lang are too many to be languages"
        )
    if n_ngrams > config.max_ngrams:
        return _build_distributed_model(counts, config)
    table, models = counts.toArrow(), {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.field("lang") == lang)
        ngrams = _strings_to_code_points(lang_counts["gram"], config.order)
        models[lang] = CharacterModel(ngrams, lang_counts["n"].to_numpy())
    return LanguageModel(config.order, models)


def _build_distributed_model(
    counts: DataFrame, config: LanguageTrainingConfig
) -> LanguageModel:
    languages = sorted(lang for (lang,) in counts.select("lang").distinct().collect())
    tables = ModelTables(counts, languages, config.order)
    ranked = (
        counts.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram")
    )
    frequent = tables.bits(ranked.limit(config.max_ngrams // len(languages))).toArrow()
    ngrams = _strings_to_code_points(frequent["gram"], config.order)
    hashes, sort_indices = np.unique(hash_ngrams(ngrams), return_index=True)
    bits = pc.list_flatten(frequent["bits"]).to_numpy().reshape(-1, len(languages))
    models = {
        lang: SurprisalTable(hashes, lang_bits[sort_indices])
        for lang, lang_bits in zip(languages, bits.T)
    }
    return _DistributedLanguageModel(config.order, models, tables=tables)


def _calibrate(
    predictions: DataFrame, config: LanguageTrainingConfig
) -> dict[str, tuple[float, float]]:
    """Estimate each language's median cross-entropy and allowed excess from correct predictions."""
    correct = predictions.select("lang", "verdict.*").filter(
        "lang_pred = lang AND n_chars > 0"
    )
    correct = stored(correct.select("lang", "cross_entropy", "n_chars").distinct())
    medians = correct.groupBy("lang").agg(
        F.percentile_approx("cross_entropy", 0.5).alias("usual")
    )
    excess = (F.col("cross_entropy") - F.col("usual")) / _entropy_noise_scale(
        F.col("n_chars")
    )
    too_few_samples = F.count("*") * config.false_rejections < 1
    allowed_excess = F.greatest(
        _SAFETY_FACTOR * F.percentile_approx(excess, 1 - config.false_rejections),
        F.when(too_few_samples, _FALLBACK_EXCESS),
    )
    # Safe to broadcast and collect: one row per language, at most MAX_LANGUAGES.
    limits = (
        correct.join(F.broadcast(medians), "lang")
        .groupBy("lang", "usual")
        .agg(allowed_excess)
    )
    return {lang: (median, max_excess) for lang, median, max_excess in limits.collect()}
