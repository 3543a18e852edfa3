"""Ingest captured pages into the product catalog and the price history.

Each validated capture is recorded in the same commit as its offers, so a new run processes only
what is missing: new rounds, an interrupted round, and late-arriving pages.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.literals import timestamp_ntz_literal
from offerlens.operators import catalog, listings, pages
from offerlens.operators.relational import lookup, with_presorted_row_number
from offerlens.plans import counters
from offerlens.plans.concurrency import side_by_side
from offerlens.session import small_tasks
from offerlens.settings import DEFAULT_SITE, Site
from offerlens.sources.folder import TableSource
from offerlens.sources.schemas import (
    CATEGORY_SEARCHES,
    JUDGED_CAPTURES,
    LISTING_PAGES,
    PRICE_HISTORY,
    PRODUCT_PAGES,
    PRODUCTS,
    QUARANTINE,
    SIGHTINGS,
)
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    distinct_periods,
)

log = logging.getLogger(__name__)

_ROUND_STEP = "round "


class NewProducts(NamedTuple):
    """New catalog slugs with their assigned ``new_id``, and the resulting maximum product id."""

    ids: DataFrame
    last_id: int


@dataclass(frozen=True)
class CollectionBatch:
    """Validated captures not yet in the warehouse, with ids assigned to new products and offers.

    ``offers`` holds the new history rows with their capture and slug, and ``rejected`` the raw
    pages to quarantine. ``fruitful_rounds`` is the subset of ``rounds`` that produced offers.
    """

    rounds: list[datetime]
    fruitful_rounds: set[datetime]
    products_saved: int
    offers_saved: int
    pages_rejected: int
    last_offer_id: int
    collected_before: datetime | None
    judged: DataFrame = field(repr=False)
    offers: DataFrame = field(repr=False)
    new_products: NewProducts = field(repr=False)
    rejected: DataFrame | None = field(default=None, repr=False)
    unmapped_searches: int = 0

    def write(self, txn: Transaction, rounds: Sequence[datetime]) -> None:
        """Write the given rounds of this batch. Rounds can be written in any order."""
        in_rounds = _in_rounds(rounds)
        validated = self.judged.filter(in_rounds)
        txn.append(
            PRICE_HISTORY, self.offers.filter(_in_rounds(rounds, "collected_at"))
        )
        txn.append(JUDGED_CAPTURES, validated, rebalance=True)
        if self.rejected is not None:
            txn.append(QUARANTINE, self.rejected.filter(in_rounds))
        upsert_catalog(txn, validated, self.new_products)
        txn.counters[counters.LAST_ID[PRICE_HISTORY]] = self.last_offer_id
        previous_times = self.collected_before, counters.noted_time(
            txn.base, counters.LAST_COLLECTION
        )
        rounds_with_offers = self.fruitful_rounds.intersection(rounds)
        counters.note_latest(
            txn, counters.LAST_COLLECTION, *previous_times, *rounds_with_offers
        )
        txn.steps.update(_ROUND_STEP + round_ts.isoformat() for round_ts in rounds)


def collect(
    captures: TableSource,
    warehouse: Warehouse,
    site: Site = DEFAULT_SITE,
    round_by_round: bool = False,
    retry_unlisted: bool = False,
) -> CollectionBatch:
    """Ingest all unprocessed captures and return the batch as the run report.

    Parsing and id assignment run once. Rounds are then committed together, or one at a time with
    ``round_by_round`` for a large backlog. Either way, each round is committed atomically.

    Pages are validated against the listings received so far. If listings arrive late, use
    ``retry_unlisted`` to revalidate pages that were rejected for a missing listing.
    """
    snapshot = warehouse.snapshot()
    with small_tasks(warehouse.spark):
        batch = prepare_collection(captures, snapshot, site, retry_unlisted)
        commits = (
            [[round_ts] for round_ts in batch.rounds]
            if round_by_round
            else [batch.rounds]
        )
        for rounds in filter(None, commits):
            with warehouse.change(snapshot) as txn:
                batch.write(txn, rounds)
            snapshot = txn.result
    log.info(
        "saved %d products and %d offers, rejected %d pages and skipped %d unmapped searches",
        batch.products_saved,
        batch.offers_saved,
        batch.pages_rejected,
        batch.unmapped_searches,
    )
    return batch


def prepare_collection(
    captures: TableSource,
    snapshot: Snapshot,
    site: Site = DEFAULT_SITE,
    retry_unlisted: bool = False,
) -> CollectionBatch:
    """Build a batch from unprocessed captures without writing it to the warehouse."""
    raw_pages = captures.read(PRODUCT_PAGES)
    verdicts = _read_stored_verdicts(raw_pages, snapshot)
    processed = (
        verdicts.filter(F.col("verdict") != pages.UNLISTED)
        if retry_unlisted
        else verdicts
    )
    rounds, unmapped_count = side_by_side(
        snapshot.spark,
        lambda: _pending_rounds(raw_pages, processed),
        listings.unmapped_searches(captures.read(CATEGORY_SEARCHES)).count,
    )
    in_rounds = _in_rounds(rounds)
    validated = validate_pages(captures, site, rounds).join(
        processed.filter(in_rounds), "capture_id", "anti"
    )
    if retry_unlisted:
        validated = validated.join(verdicts, ["capture_id", "verdict"], "anti")
    validated = materialize(validated)
    batch, rejected = side_by_side(
        snapshot.spark,
        lambda: build_collection_batch(validated, snapshot),
        lambda: materialize(
            pages.rejected_pages(validated, raw_pages.filter(in_rounds))
        ),
    )
    return replace(batch, rejected=rejected, unmapped_searches=unmapped_count)


def build_collection_batch(validated: DataFrame, snapshot: Snapshot) -> CollectionBatch:
    """Assign product and offer ids for checkpointed captures. The batch has no quarantine rows.

    Offer ids follow round, capture and page order, so they do not depend on how files are split.
    """
    is_accepted = pages.is_accepted()
    per_round = validated.groupBy("round_ts").agg(
        F.count_if(is_accepted).alias("products"),
        F.zeroifnull(F.sum(F.when(is_accepted, F.col("num_stores")))).alias("offers"),
        F.count_if(~is_accepted).alias("rejected"),
    )
    added_products, last_id, collected_before, totals = side_by_side(
        snapshot.spark,
        lambda: new_products(validated, snapshot),
        lambda: counters.last_id(snapshot, PRICE_HISTORY),
        lambda: counters.last_collection(snapshot),
        per_round.collect,
    )
    all_products = (
        snapshot.read(PRODUCTS)
        .select("slug", "id")
        .union(added_products.ids.select("slug", "new_id"))
    )
    product_ids = all_products.groupBy("slug").agg(F.min("id").alias("product_id"))
    sorted_pages = lookup(validated.filter(is_accepted), product_ids, "slug").orderBy(
        "round_ts", "capture_id"
    )
    offers_saved = sum(row.offers for row in totals)
    return CollectionBatch(
        rounds=sorted(row.round_ts for row in totals),
        fruitful_rounds={row.round_ts for row in totals if row.offers},
        products_saved=sum(row.products for row in totals),
        offers_saved=offers_saved,
        pages_rejected=sum(row.rejected for row in totals),
        last_offer_id=last_id + offers_saved,
        collected_before=collected_before,
        judged=validated,
        offers=with_presorted_row_number(
            pages.accepted_offers(sorted_pages, "product_id"), "id", last_id
        ),
        new_products=added_products,
    )


def new_products(validated: DataFrame, snapshot: Snapshot) -> NewProducts:
    """Assign ids to slugs from accepted pages that are not yet in the catalog."""
    last_id = counters.last_id(snapshot, PRODUCTS)
    accepted = validated.filter(pages.is_accepted())
    ids = catalog.assign_new_product_ids(accepted, snapshot.read(PRODUCTS), last_id)
    return NewProducts(ids, last_id + ids.count())


def upsert_catalog(
    txn: Transaction, validated: DataFrame, added_products: NewProducts
) -> DataFrame:
    """Upsert products from accepted pages as if they arrived in order, and return their sightings.

    The earliest and latest page are tracked per slug, so a late-arriving page can correct a row
    that the collector inserted but can never overwrite a newer title.
    """
    sightings = materialize(
        catalog.sightings(validated).join(added_products.ids, "slug", "left")
    )
    if txn.base.has(SIGHTINGS):
        sightings = materialize(
            catalog.merge_sightings(sightings, txn.base.read(SIGHTINGS))
        )
    txn.upsert(SIGHTINGS, sightings)
    txn.upsert(
        PRODUCTS, catalog.build_catalog_updates(txn.base.read(PRODUCTS), sightings)
    )
    txn.counters[counters.LAST_ID[PRODUCTS]] = added_products.last_id
    return sightings


def validate_pages(
    captures: TableSource,
    site: Site = DEFAULT_SITE,
    rounds: Sequence[datetime] | None = None,
) -> DataFrame:
    """Return each product page's verdict, fields and offers, optionally filtered to ``rounds``."""
    listing_pages = captures.read(LISTING_PAGES)
    product_pages = captures.read(PRODUCT_PAGES)
    if rounds is not None:
        in_rounds = _in_rounds(rounds)
        listing_pages = listing_pages.filter(in_rounds)
        product_pages = product_pages.filter(in_rounds)
    links = listings.extract_product_links(
        captures.read(CATEGORY_SEARCHES), listing_pages, site
    )
    return pages.judge(pages.parse_captures(product_pages, site), links)


def quarantine_pages(
    captures: TableSource, warehouse: Warehouse, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Validate all pages without ingesting them, quarantine rejects and return every verdict."""
    validated = validate_pages(captures, site)
    verdicts = materialize(
        validated.select("capture_id", *listings.LINK_KEY, "deliveries", "verdict")
    )
    with warehouse.change() as txn:
        txn.append(
            QUARANTINE, pages.rejected_pages(verdicts, captures.read(PRODUCT_PAGES))
        )
    return verdicts


def update_catalog(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Upsert accepted pages into the catalog only, and return each product with its ``outcome``."""
    with warehouse.change() as txn:
        accepted = materialize(validated.filter(pages.is_accepted()).drop("offers"))
        sightings = upsert_catalog(txn, accepted, new_products(accepted, txn.base))
    outcome = (
        F.when(F.isnull("new_id"), "updated").otherwise("inserted").alias("outcome")
    )
    merged = txn.result.read(PRODUCTS).join(
        sightings.select("slug", outcome), "slug", "left"
    )
    return merged.fillna({"outcome": "untouched"})


def committed_rounds(snapshot: Snapshot) -> set[datetime]:
    """Return the rounds committed by the collector as of a snapshot."""
    return {
        datetime.fromisoformat(step.removeprefix(_ROUND_STEP))
        for step in snapshot.steps
        if step.startswith(_ROUND_STEP)
    }


def _read_stored_verdicts(raw_pages: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Read stored verdicts, scanning only the daily partitions that ``raw_pages`` covers."""
    days = (
        distinct_periods(JUDGED_CAPTURES, raw_pages)
        if snapshot.has(JUDGED_CAPTURES)
        else set()
    )
    return snapshot.read(JUDGED_CAPTURES, days)


def _pending_rounds(raw_pages: DataFrame, processed: DataFrame) -> list[datetime]:
    """Return rounds with unprocessed captures without reading HTML. A day has only four rounds."""
    unprocessed = raw_pages.join(processed, "capture_id", "anti")
    return sorted(
        row.round_ts for row in unprocessed.select("round_ts").distinct().collect()
    )


def _in_rounds(rounds: Sequence[datetime], column: str = "round_ts") -> Column:
    return F.col(column).isin([timestamp_ntz_literal(round_ts) for round_ts in rounds])
