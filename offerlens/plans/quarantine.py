"""Reprocess quarantined pages, for example after the site changes its card markup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators import listings, pages
from offerlens.operators.catalog import with_product
from offerlens.plans.collector import build_collection_batch
from offerlens.settings import Site
from offerlens.sources.folder import TableSource
from offerlens.sources.schemas import (
    CATEGORY_SEARCHES,
    JUDGED_CAPTURES,
    LISTING_PAGES,
    PRICE_HISTORY,
    PRODUCTS,
    QUARANTINE,
    RECOVERED_OFFERS,
)
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import Snapshot, Warehouse, distinct_periods


def replay(captures: TableSource, warehouse: Warehouse, site: Site) -> DataFrame:
    """Revalidate all quarantined pages against reparsed listings and return a per-page report.

    Pages that now pass are ingested under their original round and removed from quarantine; the
    rest remain with their new verdict. A replay is one commit, so it is safe to interrupt or rerun.
    """
    with warehouse.change() as txn:
        snapshot = txn.base
        quarantined = snapshot.read(QUARANTINE)
        verdicts = snapshot.read(
            JUDGED_CAPTURES, distinct_periods(QUARANTINE, quarantined)
        )
        # A page quarantined as unlisted may have been accepted since.
        old_verdicts = quarantined.join(
            verdicts.filter(pages.is_accepted()), "capture_id", "anti"
        )
        old_verdicts = materialize(
            old_verdicts.groupBy("capture_id").agg(F.min("verdict").alias("verdict"))
        )
        listing_pages = captures.read(LISTING_PAGES)
        links = listings.extract_product_links(
            captures.read(CATEGORY_SEARCHES), listing_pages, site
        )
        validated = pages.judge(pages.parse_captures(quarantined, site), links)
        validated = materialize(
            validated.join(old_verdicts.toDF("capture_id", "old_verdict"), "capture_id")
        )
        changed = validated.filter("verdict != old_verdict")
        if days := distinct_periods(QUARANTINE, changed):
            still_rejected = pages.rejected_pages(
                validated, snapshot.read(QUARANTINE, days).drop("verdict")
            )
            txn.replace_periods(QUARANTINE, days, still_rejected)
            batch = build_collection_batch(changed, snapshot)
            batch.write(txn, batch.rounds)
            txn.append(RECOVERED_OFFERS, batch.offers)
    return _build_replay_report(validated, snapshot, txn.result)


def _build_replay_report(
    validated: DataFrame, before: Snapshot, after: Snapshot
) -> DataFrame:
    """Return each page's old and new verdict with its stored offer totals and product details."""
    totals = (
        after.read_added(PRICE_HISTORY, before)
        .join(after.read_added(RECOVERED_OFFERS, before), "id")
        .groupBy("capture_id", "product_id")
        .agg(F.count("*").alias("offer_rows"), F.sum("price").alias("price_sum"))
    )
    product_columns = ["slug", "title", "category", "created_at", "updated_at"]
    recovered = with_product(totals, after.read(PRODUCTS), *product_columns)
    verdicts = validated.select("capture_id", "old_verdict", "verdict")
    return verdicts.join(recovered, "capture_id", "left").select(
        "capture_id",
        "old_verdict",
        F.col("verdict").alias("new_verdict"),
        F.zeroifnull("offer_rows").alias("offer_rows"),
        "price_sum",
        *product_columns,
    )
