"""Route anomalies to alert channels and schedule their delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.money import is_finite
from offerlens.functions.text import null_if_empty, trimmed
from offerlens.operators.catalog import select_with_product_id, with_product
from offerlens.operators.relational import lookup, with_row_number

# Placeholder for the webhook URL in an unedited configuration template.
WEBHOOK_PLACEHOLDER = "COLE_O_WEBHOOK"
ALERTS_PER_MESSAGE = 5
CYCLE_HOURS = 6

ANOMALY_DETAILS = ["title", "store_name", "price", "avg_price", "discount_pct"]


def enabled_channels(channels: DataFrame) -> DataFrame:
    """Return the channels whose webhook is set and is not the placeholder."""
    webhook = F.col("webhook")
    return channels.filter((webhook != "") & ~webhook.contains(WEBHOOK_PLACEHOLDER))


def channel_routes(channels: DataFrame) -> DataFrame:
    """Return one row per enabled channel and category. Anomalies go to the ``is_first`` route."""
    categories = F.array_except(
        F.transform(F.split("categories", ","), trimmed), F.lit([""])
    )
    priority_window = Window.partitionBy("category").orderBy("list_order", "channel")
    return (
        enabled_channels(channels)
        .select(
            "channel",
            F.explode(categories).alias("category"),
            "list_order",
            null_if_empty("role_id").alias("role_id"),
        )
        .withColumn("is_first", F.row_number().over(priority_window) == 1)
    )


def _with_first_channel(df: DataFrame, routes: DataFrame, how: str) -> DataFrame:
    first_channels = routes.filter("is_first").select("category", "channel", "role_id")
    return lookup(df, first_channels, "category", how)


def pending_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return the unnotified anomalies that have all fields required for an alert card."""
    unnotified = anomalies.filter(~F.col("notified") & is_finite("discount_pct"))
    return unnotified.dropna(subset=["title", "price", "avg_price"])


def route_anomalies(
    anomalies: DataFrame, products: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return all pending anomalies that have a destination channel, keyed by ``anomaly_id``."""
    pending = pending_anomalies(anomalies).withColumnRenamed("id", "anomaly_id")
    return _with_first_channel(
        with_product(pending, products, "category"), routes, "inner"
    )


def top_pending_anomalies(
    anomalies: DataFrame, products: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return each product's most discounted pending anomaly and ``channel`` (null if unrouted)."""
    details = F.struct(F.col("id").alias("anomaly_id"), *ANOMALY_DETAILS)
    top_per_product = (
        pending_anomalies(anomalies)
        .groupBy("product_id")
        .agg(
            F.min_by(details, F.struct("discount_pct", "id")).alias("best"),
            F.count("*").alias("pending_count"),
        )
        .select("product_id", "best.*", "pending_count")
    )
    enriched = with_product(
        top_per_product, products, "slug", "category", "permalink", "thumbnail"
    )
    return _with_first_channel(enriched, routes, "left")


def routes_without_anomalies(routes: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the routes whose category has none of the ``selected`` anomalies."""
    return routes.join(selected.select("category").distinct(), "category", "anti")


def subscribed_products(products: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the ``product_id`` of each product whose category appears in ``routes``."""
    return select_with_product_id(lookup(products, routes, "category", "semi"))


def mark_notified(anomalies: DataFrame, selected: DataFrame) -> DataFrame:
    """Set ``notified`` on the ``selected`` anomalies, leaving all other rows unchanged."""
    updates = selected.select(
        F.col("anomaly_id").alias("id"), F.lit(True).alias("handled")
    )
    return (
        anomalies.join(updates, "id", "left")
        .withColumn("notified", F.coalesce("handled", "notified"))
        .drop("handled")
    )


def batch_no(position: Column) -> Column:
    """Return the message batch number for an alert's ``position`` in its channel (both 1-based)."""
    return F.ceil(position / ALERTS_PER_MESSAGE)


def backlog_schedule(
    anomalies: DataFrame, products: DataFrame, routes: DataFrame
) -> DataFrame:
    """Assign each pending anomaly a cycle and message batch, assuming no new anomalies arrive.

    Each cycle sends the most discounted anomaly per product, so an anomaly's cycle number equals
    its rank within its product and can be computed without running any cycles.
    """
    keys = ["anomaly_id", "product_id", "channel"]
    queue = route_anomalies(anomalies, products, routes).select(*keys, "discount_pct")
    ranked = with_row_number(
        queue, ["product_id"], ["discount_pct", "anomaly_id"], "cycle_no"
    )
    return with_row_number(
        ranked, ["channel", "cycle_no"], ["product_id"], "turn"
    ).select(
        *keys,
        "cycle_no",
        batch_no(F.col("turn")).alias("batch_no"),
        ((F.col("cycle_no") - 1) * CYCLE_HOURS).alias("wait_hours"),
    )
