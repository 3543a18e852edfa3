"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``benchmark`` (item_id, text), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.decontamination import find_contamination
from offerlens.llm.jaccard import find_similar_groups
from offerlens.llm.language import train_language_model
from offerlens.llm.packing import pack_documents
from offerlens.llm.quality_classifier import classify_quality
from offerlens.llm.quality_rules import apply_rules
from offerlens.llm.repeats import remove_repeats
from offerlens.llm.sentence_spans import remove_repeated_spans
from offerlens.llm.sharding import assign_shards
from offerlens.llm.tokenizer_files import resolve_tokenizer_path
from offerlens.llm.tokens import count_tokens

GOOD_SCORE = 0.3
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the holdout set (20% of ids, plus null ids), whose labels are excluded from training."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return F.coalesce(bucket == 0, F.lit(True)).alias("held_out")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by 75% Jaccard similarity on five-word shingles."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, even with different numbers, names or units."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted class, trained on positive labels only."""
    trusted = read_table(spark, data_dir, "labels").filter(
        ~held_out() & (F.col("quality") == 1)
    )
    scores = classify_quality(read_table(spark, data_dir, "documents"), trusted).scores
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return scores.select("doc_id", held_out(), "score", predicted.alias("predicted"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return apply_rules(read_table(spark, data_dir, "documents"), labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag it as rejected if it fits that language poorly."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_model(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "cross_entropy", "rejected"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding the model's context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token training sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans across documents, keeping the first occurrence."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", "n_removed", F.size("spans").cast("long").alias("n_spans")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards balanced by byte size.

    Changing the shard count requires a full reshard, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
