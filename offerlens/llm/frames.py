"""DataFrame utilities shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.relational import lookup, bloom_prefilter
from offerlens.session import configured
from offerlens.sources.scratch import temporary_scratch, write_scratch

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is copied off-heap several times on its way to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 22),
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory, with shuffle file cleanup enabled."""
    with configured(rows.sparkSession, _MATERIALIZE_CONF):
        return write_scratch(rows)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it wrote."""
    outer_context = copy_context()
    with temporary_scratch():
        return outer_context.run(stored, build())


def assign_row_keys(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and assign a unique ``key`` in ``doc_id`` order.

    If all ids are unique and non-null, they are used as keys; checking this scans the id column.
    Otherwise, the table is sorted and materialized with surrogate keys.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("key"), F.struct("*").alias("row")
    )
    invalid_keys = (
        rows.groupBy("key").count().filter(F.isnull("key") | (F.col("count") > 1))
    )
    if invalid_keys.count() == 0:
        return rows
    sorted_rows = rows.orderBy(
        F.asc_nulls_last("key"), F.xxhash64("row.text"), F.rand(0)
    )
    return stored(sorted_rows.withColumn("key", F.monotonically_increasing_id()))


def join_with_prefilter(
    rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a materialized ``lookup_df`` on ``key``.

    A Bloom filter drops most unmatched rows before the shuffle, regardless of the join type.
    """
    return bloom_prefilter(rows, lookup_df.select("key")).join(lookup_df, "key", how)


def get_prefilter_rejects(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows that the Bloom filter in :func:`join_with_prefilter` drops during the scan."""
    return bloom_prefilter(rows, lookup_df.select("key"), how="anti")


def exclude_keys(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the given keys from :func:`assign_row_keys` output and restore the original columns."""
    keys = stored(exclusions.select("key"))
    return (
        join_with_prefilter(rows, keys, "anti")
        .unionByName(get_prefilter_rejects(rows, keys))
        .select("row.*")
    )


def with_quality(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each ``doc_id``'s ``quality`` label: 1, 0 (also for conflicting labels) or null."""
    grouped_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    return lookup(
        rows, grouped_labels.agg(F.min("quality").alias("quality")), "doc_id", "left"
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so the text can be decoded."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_bytes(text_col: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
