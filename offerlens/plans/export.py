"""Export the full price history with product details as sorted files partitioned by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.catalog import with_product
from offerlens.sources.folder import TableSource
from offerlens.sources.schemas import (
    HISTORY_EXPORT,
    PRICE_HISTORY,
    PRODUCTS,
    TEXT_LIMITS,
)
from offerlens.sources.warehouse import Warehouse


def _category_partition_key(category: Column) -> Column:
    """Build a partition key that gives each category a distinct directory on any file system.

    The category stays a data column because an empty partition value would be read back as null.
    """
    sanitized = F.regexp_replace(category, "[^a-z0-9-]", "_")
    return F.concat_ws(
        "-", F.substring(sanitized, 1, TEXT_LIMITS["category"]), F.md5(category)
    )


def export_history(source: TableSource, warehouse: Warehouse) -> None:
    """Overwrite the export. Large categories are split across tasks, each sorting its own file."""
    products = source.read(PRODUCTS).withColumn(
        "category_key", _category_partition_key(F.col("category"))
    )
    history = source.read(PRICE_HISTORY).withColumnRenamed("id", "history_id")
    sorted_history = (
        with_product(history, products, "title", "slug", "category", "category_key")
        .select(*HISTORY_EXPORT.columns)
        .hint("rebalance", "category_key")
        .sortWithinPartitions(
            "category_key", "product_id", F.asc_nulls_last("collected_at")
        )
    )
    with warehouse.change() as txn:
        folder = txn.new_folder(HISTORY_EXPORT)
        sorted_history.write.parquet(folder, partitionBy="category_key")
        txn.attach(HISTORY_EXPORT, folder)


def read_export(source: TableSource, category: str | None = None) -> DataFrame:
    """Read the export, pruning to a single partition if ``category`` is given."""
    df = source.read(HISTORY_EXPORT)
    if category is not None:
        df = df.filter(
            F.col("category_key") == _category_partition_key(F.lit(category))
        )
    return df.drop("category_key")
