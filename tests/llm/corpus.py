"""Small synthetic test corpora built from random syllables, unusual characters and invalid bytes."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er an in ed ing tion re st ly ou wh".split(),
    "de": "sch ein ung keit ü ö ß ch ver ge pf tz".split(),
    "ru": "про ст ов ен ный ка ли ще жи ть".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "É é\u00a0é\u2003é\x1cé",
    "12 345, 6.7 %",
    "a\x00b \x00",
    "東京は日本の首都です。😀",
    "a\n\na\n \na\r\na",
]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "key row size count score verdict spans kept shard slot hash first order quality".split()


def words(seed: object, num_words: int, lang: str = "en") -> list[str]:
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate ``num_words`` random words, grouped into ten-word sentences."""
    tokens = words(seed, num_words, lang)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Build a documents DataFrame with conflicting column names added. Texts may be raw bytes."""
    encoded_texts = [text.encode() if isinstance(text, str) else text for text in texts]
    columns = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array(encoded_texts, pa.binary()), **columns}
    )
    df = (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumn("text", F.col("text").cast("string"))
    )
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "a.b c")}
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples for order-insensitive comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))
