"""CLI command implementations.

Each command takes the warehouse as its first parameter, and the remaining parameters become its
CLI options. A command may return a small DataFrame, which is printed as a report.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from offerlens.operators import audits
from offerlens.operators.curves import FORECAST_DAYS
from offerlens.plans import (
    alerts,
    answers,
    collector,
    cycle,
    exchange,
    export,
    loading,
    lookup,
    models,
    quarantine,
    upkeep,
)
from offerlens.settings import DEFAULT_FOREST, DEFAULT_SITE, ForestSettings, Site
from offerlens.sources import schemas
from offerlens.sources.database import Database
from offerlens.sources.folder import TableFolder, read_table_stream
from offerlens.sources.schemas import Table
from offerlens.sources.warehouse import Warehouse
from offerlens.streaming import anomalies, offers, pages
from offerlens.streaming.sink import run_job

LIVE_TABLES = {
    "daily-series": offers.maintain_daily_series,
    "offer-counts": offers.maintain_offer_counts,
    "latest-offers": offers.maintain_latest_offers,
    "deal-board": offers.maintain_deal_board,
}


def load(warehouse: Warehouse, inputs: str) -> DataFrame:
    """Create the product, history and anomaly tables from Parquet files."""
    loading.create_tables(TableFolder(warehouse.spark, inputs), warehouse)
    return loading.load_report(warehouse.snapshot())


def collect(
    warehouse: Warehouse,
    inputs: str,
    site: Site = DEFAULT_SITE,
    round_by_round: bool = False,
    retry_unlisted: bool = False,
) -> None:
    """Incrementally ingest products and offers from captured pages."""
    captures = TableFolder(warehouse.spark, inputs)
    collector.collect(captures, warehouse, site, round_by_round, retry_unlisted)


def replay_quarantine(
    warehouse: Warehouse,
    inputs: str,
    site: Site = DEFAULT_SITE,
    product_card: Sequence[str] = (),
    offer_card: Sequence[str] = (),
) -> DataFrame:
    """Revalidate quarantined pages with additional card markers and ingest those that pass."""
    captures = TableFolder(warehouse.spark, inputs)
    report = quarantine.replay(
        captures, warehouse, site.with_markers(product_card, offer_card)
    )
    return report.groupBy("old_verdict", "new_verdict").count()


def refresh_lookup(warehouse: Warehouse, inputs: str, name: str) -> None:
    """Merge a batch of price history rows into the market prices that serve lookups."""
    lookup.refresh(
        warehouse, _read_input(warehouse, inputs, schemas.PRICE_HISTORY), name
    )


def train(
    warehouse: Warehouse,
    forest: ForestSettings = DEFAULT_FOREST,
    remember_sent: bool = False,
) -> DataFrame | None:
    """Train isolation forests and forecast curves on price history and overwrite the anomalies."""
    report = models.run_models(warehouse, forest, remember_sent=remember_sent)
    return report.categories if report else None


def forecast(warehouse: Warehouse, days: int = FORECAST_DAYS) -> None:
    """Write daily forecasts from the saved curves."""
    with warehouse.change() as txn:
        models.write_forecasts(txn, txn.base.read(schemas.SAVED_MODELS), days)


def alert(
    warehouse: Warehouse, inputs: str, name: str, now: datetime | None = None
) -> None:
    """Write one cycle of alerts to the outbox."""
    alerts.run_alerts(
        warehouse, _read_input(warehouse, inputs, schemas.ALERT_CHANNELS), name, now
    )


def run_cycle(
    warehouse: Warehouse,
    inputs: str,
    name: str,
    site: Site = DEFAULT_SITE,
    forest: ForestSettings = DEFAULT_FOREST,
    now: datetime | None = None,
    remember_sent: bool = False,
) -> DataFrame:
    """Run the collect, train and alert stages, resuming at the first unfinished stage."""
    settings = cycle.Cycle(name, site, forest, now, remember_sent)
    return cycle.run_cycle(TableFolder(warehouse.spark, inputs), warehouse, settings)


def summary(
    warehouse: Warehouse, inputs: str, now: datetime | None = None
) -> DataFrame:
    """Write the daily summary to the outbox."""
    channels = _read_input(warehouse, inputs, schemas.ALERT_CHANNELS)
    return alerts.send_daily_summary(warehouse, channels, now)


def answer(
    warehouse: Warehouse, inputs: str, out: str, now: datetime | None = None
) -> None:
    """Write the status and response for each queued report request."""
    requests = _read_input(warehouse, inputs, schemas.API_REQUESTS)
    answers.write_answers(requests, warehouse.snapshot(), out, now)


def audit(warehouse: Warehouse) -> DataFrame:
    """Count orphaned, invalid and duplicate rows in the core tables."""
    return audits.audit_integrity(*map(warehouse.snapshot().read, schemas.CORE_TABLES))


def compact(warehouse: Warehouse) -> None:
    """Compact the small files written by job runs and micro-batches."""
    for table in (*schemas.KEYED_TABLES, *schemas.APPENDED_TABLES):
        upkeep.compact(warehouse, table)


def expire(warehouse: Warehouse, hours: int = 24) -> DataFrame:
    """Delete this run's unused output and list unreferenced folders from earlier runs."""
    upkeep.reclaim(warehouse)
    folders = list(upkeep.expired_folders(warehouse, timedelta(hours=hours)))
    return warehouse.spark.createDataFrame(
        folders, "table_name string, path string, bytes bigint"
    )


def export_table(warehouse: Warehouse, table: Table, out: str) -> None:
    """Export a warehouse table to a plain Parquet folder."""
    upkeep.export_table(warehouse, table, TableFolder(warehouse.spark, out))


def export_history(warehouse: Warehouse) -> None:
    """Export price history joined with products as sorted files partitioned by category."""
    export.export_history(warehouse.snapshot(), warehouse)


def import_database(warehouse: Warehouse, connection: Path) -> None:
    """Import the three core tables from a relational database."""
    exchange.import_tables(_create_database(warehouse, connection), warehouse)


def export_anomalies(warehouse: Warehouse, connection: Path) -> None:
    """Overwrite the anomalies in a relational database with those from the warehouse."""
    exchange.export_anomalies(warehouse, _create_database(warehouse, connection))


def stream_offers(
    warehouse: Warehouse, live_table: str, inbox: str, every: str | None = None
) -> None:
    """Update a live table from the price history stream."""
    job = LIVE_TABLES[live_table]
    stream = _read_inbox(
        warehouse, inbox, schemas.PRICE_HISTORY, offers.BYTES_PER_BATCH.get(job)
    )
    run_job(warehouse.spark, lambda: job(stream, warehouse, every))


def stream_alerts(
    warehouse: Warehouse, inbox: str, inputs: str, every: str | None = None
) -> None:
    """Route each incoming anomaly to its outbox exactly once."""
    stream = _read_inbox(warehouse, inbox, schemas.ANOMALIES)
    channels = _read_input(warehouse, inputs, schemas.ALERT_CHANNELS)
    run_job(
        warehouse.spark,
        lambda: anomalies.stream_anomaly_alerts(stream, channels, warehouse, every),
    )


def stream_history(
    warehouse: Warehouse,
    inbox: str,
    inputs: str,
    site: Site = DEFAULT_SITE,
    every: str | None = None,
) -> None:
    """Ingest the product page stream into the catalog and price history."""
    crawl = _build_crawl(warehouse, inbox, inputs, site)
    run_job(warehouse.spark, lambda: pages.collect_history(crawl, warehouse, every))


def stream_collect(
    warehouse: Warehouse,
    inbox: str,
    inputs: str,
    site: Site = DEFAULT_SITE,
    every: str | None = None,
) -> None:
    """Join the listing and product page streams and append their offers."""
    crawl = _build_crawl(warehouse, inbox, inputs, site)
    run_job(warehouse.spark, lambda: pages.collect_offers(crawl, warehouse, every))


def stream_catalog(
    warehouse: Warehouse,
    inbox: str,
    inputs: str,
    site: Site = DEFAULT_SITE,
    every: str | None = None,
) -> None:
    """Upsert products from the product page stream into the catalog."""
    crawl = _build_crawl(warehouse, inbox, inputs, site)
    run_job(warehouse.spark, lambda: pages.maintain_catalog(crawl, warehouse, every))


def stream_scores(
    warehouse: Warehouse,
    inbox: str,
    inputs: str,
    site: Site = DEFAULT_SITE,
    every: str | None = None,
) -> None:
    """Score offers from the product page stream with the saved isolation forests."""
    crawl = _build_crawl(warehouse, inbox, inputs, site)
    detector = models.load_detector(warehouse.snapshot())
    run_job(
        warehouse.spark, lambda: pages.score_offers(crawl, detector, warehouse, every)
    )


JOBS = (
    load,
    collect,
    replay_quarantine,
    refresh_lookup,
    train,
    forecast,
    alert,
    run_cycle,
    summary,
    answer,
    audit,
    compact,
    expire,
    export_table,
    export_history,
    import_database,
    export_anomalies,
    stream_offers,
    stream_alerts,
    stream_history,
    stream_collect,
    stream_catalog,
    stream_scores,
)


def _read_input(warehouse: Warehouse, inputs: str, table: Table) -> DataFrame:
    return TableFolder(warehouse.spark, inputs).read(table)


def _read_inbox(
    warehouse: Warehouse, inbox: str, table: Table, bytes_per_batch: int | None = None
) -> DataFrame:
    folder = f"{inbox}/{table.name}"
    return read_table_stream(
        warehouse.spark, folder, table, bytes_per_batch=bytes_per_batch
    )


def _build_crawl(
    warehouse: Warehouse, inbox: str, inputs: str, site: Site
) -> pages.CrawlStreams:
    """Stream product pages from ``inbox`` and listing pages from both ``inbox`` and ``inputs``."""
    folder = TableFolder(warehouse.spark, inputs)
    listings = _read_inbox(warehouse, inbox, schemas.LISTING_PAGES)
    product_pages = _read_inbox(warehouse, inbox, schemas.PRODUCT_PAGES)
    return pages.CrawlStreams(
        listings.union(folder.follow(schemas.LISTING_PAGES)),
        product_pages,
        folder,
        site,
    )


def _create_database(warehouse: Warehouse, connection: Path) -> Database:
    properties = json.loads(connection.read_text(encoding="utf-8"))
    return Database(warehouse.spark, properties.pop("url"), properties)
