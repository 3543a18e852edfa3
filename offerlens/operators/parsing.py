"""Parse HTML in a single Python pass. All downstream stages work on narrow, typed rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.markup import HtmlPage, TagCache, listing_facts, product_facts
from offerlens.operators.batches import expand_column
from offerlens.settings import Site

MIN_HTTP_ERROR_STATUS = 400

_LISTING_FIELDS_SCHEMA = pa.schema([("hrefs", pa.list_(pa.string()))])
_PRODUCT_FIELDS_SCHEMA = pa.schema(
    [
        ("heading", pa.string()),
        ("picture", pa.string()),
        ("cards", pa.list_(pa.struct([("text", pa.string()), ("logo", pa.string())]))),
    ]
)


def is_fetched() -> Column:
    """Return whether a capture has a non-error HTTP status and a body. Never null."""
    status = F.col("http_status")
    return status.isNotNull() & (status < MIN_HTTP_ERROR_STATUS) & F.isnotnull("html")


def parse_listings(pages: DataFrame, site: Site) -> DataFrame:
    """Extract the card ``hrefs`` from each listing page delivery (null unless ``fetched``)."""
    key_cols = ["capture_id", "round_ts", "search_id", "page_no"]
    return _parse_pages(pages, site, key_cols, listing_facts, _LISTING_FIELDS_SCHEMA)


def parse_products(pages: DataFrame, site: Site) -> DataFrame:
    """Extract the raw ``heading``, ``picture`` and ``cards`` from each product page delivery."""
    key_cols = ["capture_id", "round_ts", "search_id", "url"]
    return _parse_pages(pages, site, key_cols, product_facts, _PRODUCT_FIELDS_SCHEMA)


def _parse_pages(
    pages: DataFrame,
    site: Site,
    key_cols: list[str],
    extract_fields: Callable[[HtmlPage], dict[str, object]],
    fields_schema: pa.Schema,
) -> DataFrame:
    """Parse pages without a shuffle. Deduplication happens downstream, once the HTML is dropped."""

    def parse_batch(bodies: pa.Array) -> list[dict[str, object]]:
        cache = TagCache(site)
        return [
            (
                extract_fields(HtmlPage(body.as_py().decode(errors="replace"), cache))
                if body.is_valid
                else {}
            )
            for body in bodies
        ]

    fetched = is_fetched()
    # Cast to binary so that a page with invalid encoding cannot fail the whole batch.
    body = F.when(fetched, F.col("html").cast("binary"))
    bodies = pages.select(*key_cols, fetched.alias("fetched"), body.alias("body"))
    return expand_column(bodies, "body", parse_batch, fields_schema)
