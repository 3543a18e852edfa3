"""Queries for captured pages and the collector job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import listings, market, pages
from offerlens.plans import collector, quarantine, recovery
from offerlens.settings import DEFAULT_SITE
from offerlens.sources.folder import TableFolder
from offerlens.sources.schemas import (
    CATEGORY_SEARCHES,
    LISTING_PAGES,
    MARKET_STATS,
    PRICE_HISTORY,
    PRODUCT_PAGES,
    PRODUCTS,
)
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import create_scratch_warehouse

# Site settings with the HTML markers for the redesigned layout.
REDESIGNED_SITE = DEFAULT_SITE.with_markers(["result-tile"], ["Oferta_Bloco"])


def _load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_captures(TableFolder(spark, data_dir).read(PRODUCT_PAGES))


def _load_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = TableFolder(spark, data_dir)
    return listings.extract_product_links(
        folder.read(CATEGORY_SEARCHES), folder.read(LISTING_PAGES)
    )


def collection_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing URLs to fetch in a collection round, plus any unmapped searches."""
    return listings.build_collection_plan(
        TableFolder(spark, data_dir).read(CATEGORY_SEARCHES)
    )


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's distinct, unsponsored product links in display order."""
    return listings.rank_links(_load_product_links(spark, data_dir))


def missed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl backlog: listed product links with no successful fetch."""
    product_pages = TableFolder(spark, data_dir).read(PRODUCT_PAGES)
    return listings.find_unfetched_links(
        _load_product_links(spark, data_dir), product_pages
    )


def product_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slug, title and thumbnail of each fetched product page."""
    return pages.page_fields(_load_captures(spark, data_dir))


def offer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer card's store and price, and whether the price is valid."""
    return pages.offer_cards(_load_captures(spark, data_dir))


def page_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's distinct offers with their mean, minimum and maximum price."""
    return pages.market_stats(_load_captures(spark, data_dir))


def layout_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched pages without cards per round to detect changes in the site's markup."""
    listing_pages = TableFolder(spark, data_dir).read(LISTING_PAGES)
    return pages.layout_health(listing_pages, _load_captures(spark, data_dir))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each product page and quarantine the rejected ones."""
    folder = TableFolder(spark, data_dir)
    return collector.quarantine_pages(folder, create_scratch_warehouse(folder))


def round_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's link, product and offer counts per round and category."""
    links = materialize(_load_product_links(spark, data_dir))
    return pages.round_totals(
        links, pages.judge(_load_captures(spark, data_dir), links)
    )


def new_round_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price drops, price increases and first-seen offers in the captured rounds."""
    folder = TableFolder(spark, data_dir)
    offers = pages.accepted_offers(collector.validate_pages(folder))
    return market.detect_price_changes(
        offers, folder.read(PRICE_HISTORY), folder.read(PRODUCTS)
    )


def collect_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full collector job and return the offers appended to the price history."""
    folder = TableFolder(spark, data_dir)
    result = collector.collect(
        folder, create_scratch_warehouse(folder, PRODUCTS, PRICE_HISTORY)
    )
    return result.offers.select(
        "capture_id",
        "slug",
        "product_id",
        "store_name",
        "price",
        *MARKET_STATS,
        "collected_at",
    )


def collect_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the captured products into the catalog and return the outcome for each."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder, PRODUCTS)
    return collector.update_catalog(warehouse, collector.validate_pages(folder))


def collect_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the collector in its middle round; return table totals after each round."""
    folder = TableFolder(spark, data_dir)
    return recovery.simulate_restart(
        folder, create_scratch_warehouse(folder, PRODUCTS, PRICE_HISTORY)
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector, then replay quarantined pages with the redesigned layout's markers."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder, PRODUCTS, PRICE_HISTORY)
    collector.collect(folder, warehouse)
    return quarantine.replay(folder, warehouse, REDESIGNED_SITE)
