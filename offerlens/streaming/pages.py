"""Streaming ingestion of listing and product pages that may be late, duplicated or out of order.

A product page whose listing has not arrived stays pending in its job's unlisted tables with no
time limit; a stream-stream join would have to drop it at the watermark. These tables are
partitioned by day, and each batch reads only the partitions for its own crawl rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.operators import detector, features, listings, pages
from offerlens.operators.parsing import parse_listings
from offerlens.operators.relational import target_partition_count
from offerlens.plans import collector
from offerlens.plans.concurrency import side_by_side
from offerlens.settings import DEFAULT_SITE, Site
from offerlens.sources import schemas
from offerlens.sources.folder import TableSource
from offerlens.sources.schemas import (
    COLLECTED_OFFERS,
    PRODUCT_PAGES,
    SCORED_OFFERS,
    IntakeTables,
)
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import Transaction, Warehouse, distinct_periods
from offerlens.streaming.sink import start_job


@dataclass(frozen=True)
class CrawlStreams:
    """A site's listing and product page streams. Each batch reloads searches from ``inputs``."""

    listing_pages: DataFrame
    product_pages: DataFrame
    inputs: TableSource
    site: Site = DEFAULT_SITE


def collect_history(
    crawl: CrawlStreams, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the catalog and price history, so that models and reports see pages as they arrive."""

    def write_batch(txn: Transaction, validated_df: DataFrame) -> None:
        collection_batch = collector.build_collection_batch(validated_df, txn.base)
        collection_batch.write(txn, collection_batch.rounds)

    name = schemas.PRICE_HISTORY.name
    intake = schemas.HISTORY_INTAKE
    return _start(crawl, warehouse, name, intake, write_batch, every)


def collect_offers(
    crawl: CrawlStreams, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each accepted capture's offers exactly once, with their slug and category."""

    def write_batch(txn: Transaction, validated_df: DataFrame) -> None:
        txn.append(COLLECTED_OFFERS, pages.accepted_offers(validated_df, "category"))
        txn.append(schemas.OFFERS_INTAKE.judged, validated_df, rebalance=True)

    return _start(
        crawl,
        warehouse,
        COLLECTED_OFFERS.name,
        schemas.OFFERS_INTAKE,
        write_batch,
        every,
    )


def maintain_catalog(
    crawl: CrawlStreams, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert products as if their pages had arrived in order."""

    def write_batch(txn: Transaction, validated_df: DataFrame) -> None:
        txn.append(schemas.CATALOG_INTAKE.judged, validated_df, rebalance=True)
        collector.upsert_catalog(
            txn, validated_df, collector.new_products(validated_df, txn.base)
        )

    return _start(
        crawl,
        warehouse,
        schemas.SIGHTINGS.name,
        schemas.CATALOG_INTAKE,
        write_batch,
        every,
    )


def score_offers(
    crawl: CrawlStreams,
    model: detector.Detector,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Score the offers of accepted pages with a trained detector, once per capture."""

    def write_batch(txn: Transaction, validated_df: DataFrame) -> None:
        catalog_df = txn.base.read(schemas.PRODUCTS).selectExpr(
            "slug", "category AS stored_as"
        )
        features_df = features.extract_features(
            pages.accepted_offers(
                validated_df.join(catalog_df, "slug", "left"), "stored_as", "category"
            ),
            F.struct("capture_id", "store_name", "price", "slug", "collected_at").alias(
                "offer"
            ),
            F.coalesce("stored_as", "category").alias("category"),
        )
        txn.append(
            SCORED_OFFERS,
            detector.select_predictions(model.label(features_df), "offer.*"),
        )
        txn.append(schemas.SCORES_INTAKE.judged, validated_df, rebalance=True)

    return _start(
        crawl, warehouse, SCORED_OFFERS.name, schemas.SCORES_INTAKE, write_batch, every
    )


def _start(
    crawl: CrawlStreams,
    warehouse: Warehouse,
    name: str,
    intake: IntakeTables,
    write_batch: Callable[[Transaction, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes captures with a final validation result to ``write_batch``.

    ``write_batch`` must record them in ``intake.judged``.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated_df = _validate_batch(txn, batch_df, crawl, intake)
        if not validated_df.isEmpty():
            write_batch(txn, validated_df)

    valid_listings_df = listings.filter_valid_listings(crawl.listing_pages, crawl.site)
    combined_df = crawl.product_pages.unionByName(
        valid_listings_df, allowMissingColumns=True
    )
    return start_job(combined_df, warehouse, name, process_batch, every)


def _validate_batch(
    txn: Transaction, batch_df: DataFrame, crawl: CrawlStreams, intake: IntakeTables
) -> DataFrame:
    """Validate new and pending captures against known listings; return those no longer pending."""
    snapshot = txn.base
    days = distinct_periods(intake.judged, batch_df)
    site = crawl.site
    new_listings_df = batch_df.filter("page_no IS NOT NULL").repartition(
        target_partition_count(batch_df)
    )
    new_pages_df = batch_df.filter("page_no IS NULL").select(*PRODUCT_PAGES.columns)
    is_pending = F.col("verdict") == pages.UNLISTED
    pending_df = snapshot.read(intake.waiting_captures, days)
    new_captures_df = intake.waiting_captures.conform(
        pages.parse_captures(new_pages_df, site)
    )
    for existing_df in (
        snapshot.read(intake.judged, days).filter(~is_pending),
        pending_df,
    ):
        new_captures_df = new_captures_df.join(existing_df, "capture_id", "anti")
    new_cards_df, captures_df = side_by_side(
        snapshot.spark,
        lambda: materialize(parse_listings(new_listings_df, site).drop("fetched")),
        lambda: materialize(new_captures_df).unionByName(pending_df),
    )
    txn.append(intake.listings, new_cards_df, rebalance=True)

    cards_df = snapshot.read(intake.listings, days).unionByName(new_cards_df)
    searches_df = crawl.inputs.read(schemas.CATEGORY_SEARCHES)
    links_df = listings.links_from_cards(searches_df, cards_df, cards_df, site)
    validated_df = materialize(pages.judge(captures_df, links_df))
    txn.replace_periods(intake.waiting_captures, days, validated_df.filter(is_pending))

    raw_pages_df = (
        snapshot.read(intake.waiting_pages, days)
        .drop("verdict")
        .unionByName(new_pages_df)
    )
    rejected_df = materialize(pages.rejected_pages(validated_df, raw_pages_df))
    txn.replace_periods(intake.waiting_pages, days, rejected_df.filter(is_pending))
    quarantined_df = snapshot.read(intake.quarantine, days)
    new_rejected_df = rejected_df.join(
        quarantined_df, ["capture_id", "verdict"], "anti"
    )
    txn.append(intake.quarantine, new_rejected_df.filter(~is_pending), rebalance=True)
    return validated_df.filter(~is_pending)
