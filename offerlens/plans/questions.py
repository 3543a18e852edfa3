"""Single-request reports for a front end or the command line.

Slug and category filters are pushed down to the scans. An unknown product, or one missing the
required data, returns no rows. For batch requests, see :mod:`offerlens.operators.requests`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.literals import timestamp_ntz_literal
from offerlens.operators import market, outlook, overview
from offerlens.operators.relational import with_row_number
from offerlens.operators.requests import ROUTES, catalog_order
from offerlens.plans.counters import last_collection
from offerlens.sources.folder import TableSource
from offerlens.sources.schemas import (
    ANOMALIES,
    CORE_TABLES,
    PRICE_HISTORY,
    PRODUCTS,
    SAVED_MODELS,
)

# A top-k sort pulls all skipped rows into one partition, so larger offsets use row numbers.
SHALLOW_OFFSET = 10_000


def products(
    stored: TableSource,
    category: str | None = None,
    limit: int | None = None,
    offset: int | None = None,
) -> DataFrame:
    """Return a page of products, most recently updated first, optionally filtered by category."""
    limit = _validate_argument("products", "limit", limit)
    offset = _validate_argument("products", "offset", offset)
    products_df = stored.read(PRODUCTS)
    if category:
        products_df = products_df.filter(F.col("category") == category)
    if offset < SHALLOW_OFFSET:
        return products_df.orderBy(catalog_order()).offset(offset).limit(limit)
    return (
        with_row_number(products_df, [], catalog_order(), "position")
        .filter(F.col("position").between(offset + 1, offset + limit))
        .orderBy("position")
        .drop("position")
    )


def product(stored: TableSource, slug: str) -> DataFrame:
    """Return the product that matches ``slug`` exactly."""
    return stored.read(PRODUCTS).filter(F.col("slug") == slug)


def prices(stored: TableSource, slug: str, limit: int | None = None) -> DataFrame:
    """Return a product's cheapest offers across its full history."""
    sorted_offers = _read_product_offers(stored, slug).orderBy("price", "id")
    return sorted_offers.limit(_validate_argument("prices", "limit", limit)).select(
        market.OFFER_COLUMNS
    )


def compare(stored: TableSource, slug: str) -> DataFrame:
    """Return each store's latest offer for a product."""
    return market.compare_stores(
        _read_product_offers(stored, slug), product(stored, slug)
    )


def predict(
    stored: TableSource, slug: str, days: int | None = None, now: datetime | None = None
) -> DataFrame:
    """Return a product's price forecast over ``days`` days, with milestones and advice."""
    as_of = timestamp_ntz_literal(now or last_collection(stored))
    return outlook.build_prediction_report(
        market.get_current_market_prices(
            _read_product_offers(stored, slug), product(stored, slug)
        ),
        outlook.curves_as_of(stored.read(SAVED_MODELS), as_of),
        _validate_argument("predict", "days", days),
    )


def anomalies(stored: TableSource, limit: int | None = None) -> DataFrame:
    """Return the anomalies with the largest discounts relative to the market price."""
    limit = _validate_argument("anomalies", "limit", limit)
    return overview.top_anomalies(stored.read(ANOMALIES), stored.read(PRODUCTS), limit)


def stats(stored: TableSource) -> DataFrame:
    """Return system-wide summary statistics."""
    return overview.system_stats(*map(stored.read, CORE_TABLES))


def _validate_argument(route: str, name: str, value: int | None) -> int:
    bounds = ROUTES[route][name]
    if value is None:
        return bounds.default
    if not bounds.lowest <= value <= bounds.highest:
        raise ValueError(f"{name} must be between {bounds.lowest} and {bounds.highest}")
    return value


def _read_product_offers(stored: TableSource, slug: str) -> DataFrame:
    product_id = product(stored, slug).agg(F.min("id")).scalar()
    return stored.read(PRICE_HISTORY).filter(F.col("product_id") == product_id)
