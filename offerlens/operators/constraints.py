"""Validate the core table constraints that a relational database would enforce on insert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.catalog import select_with_product_id
from offerlens.operators.relational import broadcast_if_small
from offerlens.sources.schemas import (
    ANOMALIES,
    PRICE_HISTORY,
    PRODUCTS,
    TEXT_LIMITS,
    Table,
)
from offerlens.sources.scratch import materialize

REQUIRED_COLUMNS = {
    PRODUCTS: ("id", "slug", "title", "category"),
    PRICE_HISTORY: ("id", "product_id", "price"),
    ANOMALIES: ("id",),
}


def with_rejection_reason(
    table: Table, df: DataFrame, products: DataFrame | None
) -> DataFrame:
    """Add a ``reason`` column with the first constraint each row violates, or null if it is valid.

    Among otherwise valid rows, one is accepted per id, then the lowest id per slug. Only keys are
    shuffled to find violations, which are usually few enough to broadcast.
    """
    df = df.withColumn("reason", _row_level_violation(table))
    if products is not None:
        referenced_ids = (
            _filter_valid(df)
            .filter("product_id IS NOT NULL")
            .groupBy("product_id")
            .count()
        )
        orphan_ids = referenced_ids.join(
            select_with_product_id(products), "product_id", "anti"
        )
        df = _mark_rejected(
            df, orphan_ids, "product_id", F.isnotnull("count"), "unknown_product"
        )
    df = _reject_duplicate_ids(df)
    if "slug" in table.columns:
        id_bounds = F.min("id").alias("owner"), F.max("id").alias("rival")
        duplicate_slugs = (
            _filter_valid(df).groupBy("slug").agg(*id_bounds).filter("owner < rival")
        )
        df = _mark_rejected(
            df, duplicate_slugs, "slug", F.col("id") > F.col("owner"), "repeated_slug"
        )
    return df


def _filter_valid(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NULL")


def _reject_duplicate_ids(df: DataFrame) -> DataFrame:
    """Reject all but one valid row per id. Rows may be identical, so a checkpointed row id breaks ties."""
    duplicate_ids = broadcast_if_small(
        _filter_valid(df).groupBy("id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return df
    with_counts = df.join(duplicate_ids, "id", "left")
    is_duplicate = F.isnotnull("count") & F.isnull("reason")
    duplicates = materialize(
        with_counts.filter(is_duplicate).withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    first_copies = duplicates.groupBy("id").agg(F.min("copy").alias("winner"))
    resolved = _mark_rejected(
        duplicates, first_copies, "id", F.col("copy") > F.col("winner"), "repeated_id"
    )
    return (
        with_counts.filter(~is_duplicate)
        .select(df.columns)
        .union(resolved.select(df.columns))
    )


def _row_level_violation(table: Table) -> Column:
    """Return a row's first NOT NULL or maximum length violation, or null if it has none."""
    missing = [
        F.when(F.isnull(name), f"missing_{name}") for name in REQUIRED_COLUMNS[table]
    ]
    too_long = [
        F.when(F.length(name) > limit, f"{name}_too_long")
        for name, limit in TEXT_LIMITS.items()
        if name in table.columns
    ]
    return F.coalesce(*missing, *too_long)


def _mark_rejected(
    df: DataFrame, violations: DataFrame, join_key: str, condition: Column, reason: str
) -> DataFrame:
    return (
        df.join(broadcast_if_small(violations), join_key, "left")
        .withColumn("reason", F.coalesce("reason", F.when(condition, reason)))
        .select(df.columns)
    )
