"""Per-language Kneser-Ney models as Spark tables, for counts too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.literals import array_literal
from offerlens.llm.frames import stored
from offerlens.llm.kneser_ney import BASE_PROBABILITY, MAX_DISCOUNT, MIN_DISCOUNT
from offerlens.operators.relational import broadcast_by_row_count, lookup


class ModelTables:
    """A distributed ``CharacterModel`` per language, built from ``counts`` of lang, gram and n.

    Each order has an n-gram table of discounted probabilities and a context table of backoff
    weights. Both store their values as maps keyed by language.
    """

    def __init__(self, counts: DataFrame, languages: list[str], order: int) -> None:
        self._languages = languages
        self._orders = [self._weights(counts)]
        for _ in range(order - 1):
            by_suffix = counts.groupBy("lang", _ngram_suffix().alias("gram"))
            counts = stored(by_suffix.agg(F.count("*").alias("n")))
            self._orders.insert(0, self._weights(counts))

    def bits(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with its last character's surprisal ``bits`` per language."""
        probs = self._chances(
            stored(ngrams.select("gram").distinct()), len(self._orders)
        )
        bits = F.transform("chances", lambda prob: -F.log2(prob))
        return stored(probs.select("gram", bits.alias("bits")))

    def _weights(self, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
        n_singletons = F.count_if(F.col("n") == 1)
        n_doubletons = F.count_if(F.col("n") == 2)
        discount = n_singletons / F.greatest(n_singletons + 2 * n_doubletons, F.lit(1))
        discount = F.least(
            F.greatest(discount, F.lit(MIN_DISCOUNT)), F.lit(MAX_DISCOUNT)
        )
        discounts = counts.groupBy("lang").agg(discount.alias("discount"))
        counts = counts.join(
            broadcast_by_row_count(discounts, len(self._languages)), "lang"
        )
        counts = counts.withColumn("context", _ngram_context())
        contexts = counts.groupBy("lang", "context").agg(
            F.sum("n").alias("total"),
            (F.sum("discount") / F.sum("n")).alias("left_over"),
        )
        ngrams = lookup(counts, contexts, ["lang", "context"])
        ngrams = ngrams.withColumn(
            "kept", (F.col("n") - F.col("discount")) / F.col("total")
        )
        return _collect_by_language(ngrams, "gram", "kept"), _collect_by_language(
            contexts, "context", "left_over"
        )

    def _chances(self, ngrams: DataFrame, order: int) -> DataFrame:
        """Interpolate probabilities recursively, computing lower orders once per distinct suffix."""
        if order == 1:
            uniform_probs = F.array_repeat(
                F.lit(BASE_PROBABILITY), len(self._languages)
            )
            df = ngrams.withColumn("lower", uniform_probs)
        else:
            lower_probs = self._chances(
                ngrams.select(_ngram_suffix().alias("gram")).distinct(), order - 1
            )
            df = ngrams.withColumn("shorter", _ngram_suffix())
            df = lookup(df, lower_probs.toDF("shorter", "lower"), "shorter")
        discounted_probs, backoff_weights = self._orders[order - 1]
        df = df.join(discounted_probs, "gram", "left").withColumn(
            "context", _ngram_context()
        )
        probs = F.zip_with(
            array_literal(self._languages, "string"), "lower", _interpolate_probability
        )
        return df.join(backoff_weights, "context", "left").select(
            "gram", probs.alias("chances")
        )


def _interpolate_probability(language: Column, lower: Column) -> Column:
    backoff_weight = F.coalesce(F.try_element_at("left_over", language), F.lit(1.0))
    return F.zeroifnull(F.try_element_at("kept", language)) + backoff_weight * lower


def _collect_by_language(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    language_map = F.map_from_entries(F.collect_list(F.struct("lang", value_col)))
    return stored(df.groupBy(key_col).agg(language_map.alias(value_col)))


def _ngram_suffix() -> Column:
    return F.substr("gram", F.lit(2))


def _ngram_context() -> Column:
    return F.left("gram", F.length("gram") - 1)
