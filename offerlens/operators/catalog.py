"""Merge collected pages into the product catalog by slug."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.pages import is_accepted
from offerlens.operators.relational import with_presorted_row_number, bloom_prefilter

_PAGE_ORDER = ("round_ts", "search_id", "capture_id")


def sightings(validated_pages: DataFrame) -> DataFrame:
    """Return each slug's earliest and latest accepted pages as ``first_page`` and ``last_page``."""
    return (
        validated_pages.filter(is_accepted())
        .groupBy("slug")
        .agg(
            F.min(F.struct(*_PAGE_ORDER, "category", "url", "thumbnail")).alias(
                "first_page"
            ),
            F.max(F.struct(*_PAGE_ORDER, "title")).alias("last_page"),
        )
    )


def get_max_id(rows: DataFrame) -> int:
    """Return a table's maximum ``id``, or 0 if it is empty. New ids start after this value."""
    return rows.agg(F.zeroifnull(F.max("id"))).first()[0]


def assign_new_product_ids(
    slugs: DataFrame, products: DataFrame, last_id: int
) -> DataFrame:
    """Assign a ``new_id`` after ``last_id`` to each slug missing from the catalog, in slug order."""
    new_slugs = slugs.select("slug").distinct().join(products, "slug", "anti")
    return with_presorted_row_number(new_slugs.orderBy("slug"), "new_id", after=last_id)


def merge_sightings(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the overall first page, last page and ``new_id`` for each slug in ``incoming``."""
    previous = bloom_prefilter(existing, incoming.select("slug")).select(
        "slug", F.struct("*").alias("before")
    )
    return incoming.join(previous, "slug", "left").select(
        "slug",
        F.coalesce("before.new_id", "new_id").alias("new_id"),
        F.least("before.first_page", "first_page").alias("first_page"),
        F.greatest("before.last_page", "last_page").alias("last_page"),
    )


def build_catalog_updates(
    products: DataFrame, merged_sightings: DataFrame
) -> DataFrame:
    """Build catalog upserts from :func:`merge_sightings` output, regardless of page arrival order.

    Title and update time come from the last page. Products added by the collector take their other
    fields from the first page. All other products keep their stored values, including nulls.
    """

    def resolve_first_write(column: str, page_field: str) -> Column:
        from_page = F.when(F.isnotnull("new_id"), F.col("first_page")[page_field])
        return from_page.otherwise(F.col(column)).alias(column)

    return merged_sightings.join(
        bloom_prefilter(products, merged_sightings.select("slug")), "slug", "left"
    ).select(
        F.coalesce("id", "new_id").alias("id"),
        "slug",
        "last_page.title",
        resolve_first_write("category", "category"),
        resolve_first_write("permalink", "url"),
        resolve_first_write("thumbnail", "thumbnail"),
        resolve_first_write("created_at", "round_ts"),
        F.col("last_page.round_ts").alias("updated_at"),
    )


def with_product(rows: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``rows`` to the catalog on ``product_id``, adding the given product columns.

    The catalog grows with the data, so no broadcast hint is used. When it is too large to
    broadcast, adaptive query execution splits the skewed partitions of promoted products.
    """
    return rows.join(select_with_product_id(products, *columns), "product_id")


def select_with_product_id(products: DataFrame, *columns: str | Column) -> DataFrame:
    """Select product columns with ``id`` aliased to ``product_id``, the join key in other tables."""
    return products.select(F.col("id").alias("product_id"), *columns)
