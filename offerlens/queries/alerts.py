"""Queries for alert routing, cards and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import messages, routing
from offerlens.plans import alerts, cycle
from offerlens.sources.folder import TableFolder, read_tables
from offerlens.sources.schemas import (
    ALERT_CHANNELS,
    ANOMALIES,
    CORE_TABLES,
    OUTBOX,
    PRODUCTS,
    SAVED_MODELS,
    SENT_ALERTS,
)
from offerlens.sources.warehouse import Warehouse, create_scratch_warehouse

TRIAL_CYCLE = "trial"
_CARD_HEADER_COLUMNS = ("headline", "url", "thumbnail")


def _build_alert_queue(spark: SparkSession, data_dir: str) -> alerts.AlertQueue:
    folder = TableFolder(spark, data_dir)
    return alerts.AlertQueue(folder, folder.read(ALERT_CHANNELS))


def _run_trial_cycle(spark: SparkSession, data_dir: str) -> Warehouse:
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder, *CORE_TABLES, SAVED_MODELS)
    alerts.run_alerts(warehouse, folder.read(ALERT_CHANNELS), TRIAL_CYCLE)
    return warehouse


def channel_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing table that maps categories to enabled channels."""
    return routing.channel_routes(*read_tables(spark, data_dir, ALERT_CHANNELS))


def best_pending_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most discounted pending anomaly and its target channel."""
    anomalies, products = read_tables(spark, data_dir, ANOMALIES, PRODUCTS)
    top_anomalies = routing.top_pending_anomalies(
        anomalies, products, channel_routes(spark, data_dir)
    )
    keys = ["product_id", "anomaly_id", "slug", "category"]
    return top_anomalies.select(
        *keys, *routing.ANOMALY_DETAILS, "pending_count", "channel"
    )


def quiet_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's categories that have no pending anomalies, with product counts."""
    (products,) = read_tables(spark, data_dir, PRODUCTS)
    routes = channel_routes(spark, data_dir)
    top_anomalies = best_pending_anomalies(spark, data_dir)
    return (
        routing.routes_without_anomalies(routes, top_anomalies)
        .join(products.groupBy("category").count(), "category", "left")
        .select("channel", "category", F.zeroifnull("count").alias("product_count"))
    )


def anomaly_alert_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a card per routed anomaly, with prices in BRL, discount level, color and insight."""
    queue = _build_alert_queue(spark, data_dir)
    return queue.with_insights(queue.anomaly_cards()).select(
        "channel",
        "product_id",
        "anomaly_id",
        *_CARD_HEADER_COLUMNS,
        *messages.ANOMALY_FIELDS.values(),
        "color",
        "insight",
    )


def best_offer_alert_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current deal cards per subscribed channel for categories with no pending anomalies."""
    queue = _build_alert_queue(spark, data_dir)
    return queue.with_insights(queue.offer_cards()).select(
        "channel",
        "product_id",
        *_CARD_HEADER_COLUMNS,
        *messages.OFFER_FIELDS.values(),
        "color",
        "insight",
    )


def alert_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one alert cycle and return each sent alert with its message batch and slot."""
    return _run_trial_cycle(spark, data_dir).read(SENT_ALERTS).drop("cycle", "category")


def alert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one alert cycle and return the JSON payloads written to the outbox."""
    return _run_trial_cycle(spark, data_dir).read(OUTBOX).drop("cycle")


def mark_notified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the anomalies handled by one cycle as notified, and report which flags changed."""
    with create_scratch_warehouse(
        TableFolder(spark, data_dir), ANOMALIES
    ).change() as txn:
        alerts.mark_handled(txn, _build_alert_queue(spark, data_dir), TRIAL_CYCLE)
    before = txn.base.read(ANOMALIES).select(
        "id", F.col("notified").alias("was_notified")
    )
    has_changed = ~F.col("notified").eqNullSafe(F.col("was_notified"))
    return (
        txn.result.read(ANOMALIES)
        .join(before, "id")
        .select("id", "product_id", "notified", has_changed.alias("changed"))
    )


def alert_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle and message batch for each pending anomaly as the backlog drains."""
    anomalies, products = read_tables(spark, data_dir, ANOMALIES, PRODUCTS)
    return routing.backlog_schedule(
        anomalies, products, channel_routes(spark, data_dir)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary for every enabled channel, as of the last collection."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder, *CORE_TABLES)
    return alerts.send_daily_summary(warehouse, folder.read(ALERT_CHANNELS))


def full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector, model job and alerts in sequence, and return a per-category report."""
    folder = TableFolder(spark, data_dir)
    return cycle.run_cycle(
        folder, create_scratch_warehouse(folder, *CORE_TABLES), cycle.Cycle(TRIAL_CYCLE)
    )
