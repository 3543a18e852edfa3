"""Alert and daily summary jobs. Both write to the outbox table and never call a webhook."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.literals import timestamp_ntz_literal
from offerlens.operators import market, messages, outlook, overview, routing
from offerlens.operators.relational import bloom_prefilter
from offerlens.plans.counters import LAST_COLLECTION, last_collection, noted_time
from offerlens.session import small_tasks
from offerlens.sources.folder import TableSource
from offerlens.sources.schemas import (
    ANOMALIES,
    OUTBOX,
    PRICE_HISTORY,
    PRODUCTS,
    SAVED_MODELS,
    SENT_ALERTS,
)
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


class AlertQueue:
    """The alerts to send in one cycle, derived from the stored tables and channel settings.

    ``chosen`` holds each product's most discounted pending anomaly, and ``quiet`` holds the routes
    of categories without one. Insights are forecast from ``now`` (default: the last collection).
    """

    def __init__(
        self, source: TableSource, channels: DataFrame, now: datetime | None = None
    ) -> None:
        self._stored, self._now = source, now
        self._products = source.read(PRODUCTS)
        self._history = source.read(PRICE_HISTORY)
        routes = routing.channel_routes(channels)
        anomalies = source.read(ANOMALIES)
        self.chosen = materialize(
            routing.top_pending_anomalies(anomalies, self._products, routes)
        )
        self.quiet = routing.routes_without_anomalies(routes, self.chosen)
        self._quiet_products = routing.subscribed_products(self._products, self.quiet)

    def is_active(self) -> bool:
        """Return whether any channel has an anomaly to send or at least one candidate offer."""
        if not self.chosen.filter("channel IS NOT NULL").isEmpty():
            return True
        products_with_offers = self._history.select("product_id").distinct()
        return not products_with_offers.join(
            self._quiet_products, "product_id"
        ).isEmpty()

    def anomaly_cards(self) -> DataFrame:
        """Build alert cards for the selected anomalies that have a channel."""
        return messages.anomaly_cards(self.chosen)

    def offer_cards(self) -> DataFrame:
        """Build alert cards for the current deals in categories with no pending anomaly."""
        best_offers = market.get_best_offers(
            bloom_prefilter(self._history, self._quiet_products)
        )
        return messages.offer_cards(best_offers, self._products, self.quiet)

    def with_insights(self, cards: DataFrame) -> DataFrame:
        """Add the trend summary to the cards of products that have a recent forecast curve."""
        now = market.resolve_as_of_time(self._now, self._history)
        curves = outlook.curves_as_of(self._stored.read(SAVED_MODELS), now)
        return outlook.with_insight(cards, curves)


def enqueue_alerts(txn: Transaction, queue: AlertQueue, cycle: str) -> None:
    """Append a cycle's alerts, if any, to the sent alerts log and their messages to the outbox."""
    cards = queue.anomaly_cards().unionByName(
        queue.offer_cards(), allowMissingColumns=True
    )
    cards = materialize(queue.with_insights(cards))
    alert_count = cards.count()
    log.info("cycle %s has %d alerts", cycle, alert_count)
    if alert_count:
        alerts = messages.assign_message_batches(cards)
        txn.append(SENT_ALERTS, alerts.withColumn("cycle", F.lit(cycle)))
        txn.append(
            OUTBOX,
            messages.build_alert_messages(alerts).withColumn("cycle", F.lit(cycle)),
        )


def mark_handled(txn: Transaction, queue: AlertQueue, cycle: str) -> None:
    """Mark an active cycle's selected anomalies as notified, even if unrouted, once per cycle."""
    if txn.begin(f"{cycle}: mark") and queue.is_active():
        txn.replace(
            ANOMALIES, routing.mark_notified(txn.base.read(ANOMALIES), queue.chosen)
        )


def run_alerts(
    warehouse: Warehouse, channels: DataFrame, cycle: str, now: datetime | None = None
) -> None:
    """Run the named alert cycle, skipping it if it has already run.

    The ``notified`` flags are written after the outbox and committed atomically with it, so a
    failure cannot leave a message without its flag or a flag without its message.
    """
    with small_tasks(warehouse.spark), warehouse.change() as txn:
        if txn.begin(f"{cycle}: announce"):
            now = now or noted_time(txn.base, LAST_COLLECTION)
            queue = AlertQueue(txn.base, channels, now)
            enqueue_alerts(txn, queue, cycle)
            mark_handled(txn, queue, cycle)


def send_daily_summary(
    warehouse: Warehouse, channels: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Idempotently enqueue and return the summary for ``as_of`` (default: the last collection)."""
    with warehouse.change() as txn:
        snapshot = txn.base
        history = snapshot.read(PRICE_HISTORY)
        as_of = as_of or last_collection(snapshot)
        if as_of is not None:
            history = snapshot.read_from(
                PRICE_HISTORY, as_of.date() - timedelta(days=1)
            )
        metrics = overview.summary_metrics(
            snapshot.read(PRODUCTS),
            history,
            snapshot.read(ANOMALIES),
            timestamp_ntz_literal(as_of),
        )
        summaries = materialize(messages.build_summary_messages(metrics, channels))
        cycle = f"summary {as_of}"
        if txn.begin(cycle):
            metadata = dict(
                cycle=cycle, batch_no=1, alert_count=0, product_ids=[], mention=None
            )
            columns = {name: F.lit(value) for name, value in metadata.items()}
            txn.append(OUTBOX, summaries.withColumns(columns))
    return summaries
