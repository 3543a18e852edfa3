"""Build alert cards and their JSON chat payloads. Delivery is handled elsewhere."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.levels import level_color, level_text
from offerlens.functions.money import format_fixed_point, format_brl
from offerlens.operators.catalog import with_product
from offerlens.operators.relational import lookup, with_row_number
from offerlens.operators.routing import ALERTS_PER_MESSAGE, batch_no, enabled_channels

SENDER_NAME = "OfferLens"
HEADLINE_LENGTH = 80
OFFER_COLOR = 3066993
SUMMARY_COLOR = 3447003

# Alert kinds and their headline icons.
ANOMALY, OFFER = "anomaly", "offer"
ICONS = {ANOMALY: "💰", OFFER: "🛒"}

# User-facing field labels mapped to their source columns.
ANOMALY_FIELDS = {
    "Preço": "price_text",
    "Média mercado": "avg_text",
    "Desconto": "discount_text",
    "Nível": "level_text",
}
OFFER_FIELDS = {
    "Menor preço": "price_text",
    "Média mercado": "avg_text",
    "Diferença": "diff_text",
    "Lojas": "stores_text",
}
INSIGHT_FIELDS = {"Previsão": "insight"}
SUMMARY_FIELDS = {
    "Produtos acompanhados": "product_count",
    "Ofertas nas últimas 24 h": "offers_24h",
    "Anomalias em aberto": "anomaly_count",
}
SUMMARY_TITLE = "Balanço do dia"


def anomaly_cards(best_anomalies: DataFrame) -> DataFrame:
    """Build a card for each product's best pending anomaly that has a channel."""
    return _build_cards(
        best_anomalies.filter("channel IS NOT NULL"),
        ANOMALY,
        F.col("anomaly_id"),
        _format_percent("discount_pct").alias("discount_text"),
        level_text().alias("level_text"),
        level_color().alias("color"),
    )


def offer_cards(
    best_offers: DataFrame, products: DataFrame, quiet_categories: DataFrame
) -> DataFrame:
    """Build a card for each current deal in ``quiet_categories`` and each subscribed channel."""
    product_cols = ["slug", "title", "category", "permalink", "thumbnail"]
    deals = with_product(best_offers.filter("is_deal"), products, *product_cols)
    return _build_cards(
        lookup(deals, quiet_categories, "category"),
        OFFER,
        _format_percent("diff_pct").alias("diff_text"),
        F.coalesce(F.col("num_stores").cast("string"), F.lit("None")).alias(
            "stores_text"
        ),
        F.lit(OFFER_COLOR).alias("color"),
    )


def _build_cards(df: DataFrame, kind: str, *extra_cols: Column) -> DataFrame:
    title = F.substring("title", 1, HEADLINE_LENGTH)
    return df.select(
        "channel",
        "role_id",
        "product_id",
        F.lit(kind).alias("kind"),
        "slug",
        "category",
        "price",
        "avg_price",
        F.concat_ws(" ", F.lit(ICONS[kind]), title).alias("headline"),
        F.coalesce("permalink", F.lit("")).alias("url"),
        F.coalesce("thumbnail", F.lit("")).alias("thumbnail"),
        format_brl("price").alias("price_text"),
        format_brl("avg_price").alias("avg_text"),
        *extra_cols,
    )


def _format_percent(column: str) -> Column:
    return F.concat(format_fixed_point(column, 1), F.lit("%"))


def assign_message_batches(cards: DataFrame) -> DataFrame:
    """Assign each card a batch and slot within its channel, ordering anomalies before offers.

    Only a channel's first message keeps the ``role_id`` to mention.
    """
    row_number = F.col("turn")
    batch_cols = {
        "batch_no": batch_no(row_number),
        "slot": ((row_number - 1) % ALERTS_PER_MESSAGE + 1).cast("int"),
        "role_id": F.when(row_number <= ALERTS_PER_MESSAGE, F.col("role_id")),
    }
    order_by = [F.col("kind") != ANOMALY, "product_id"]
    return (
        with_row_number(cards, ["channel"], order_by, "turn")
        .withColumns(batch_cols)
        .drop("turn")
    )


def build_alert_messages(alerts: DataFrame) -> DataFrame:
    """Build one ready-to-send message per channel and batch."""
    is_anomaly = F.col("kind") == ANOMALY
    metric_fields = F.when(is_anomaly, _fields(ANOMALY_FIELDS)).otherwise(
        _fields(OFFER_FIELDS)
    )
    insight_fields = F.filter(
        _fields(INSIGHT_FIELDS, inline=False), lambda field: field.value.isNotNull()
    )
    embed = F.struct(
        F.col("headline").alias("title"),
        "url",
        "color",
        F.struct(F.col("thumbnail").alias("url")).alias("thumbnail"),
        F.concat(metric_fields, insight_fields).alias("fields"),
    )
    slots = F.sort_array(
        F.collect_list(F.struct("slot", "product_id", embed.alias("embed")))
    )
    mention = F.concat(F.lit("<@&"), F.max("role_id"), F.lit(">"))
    return (
        alerts.groupBy("channel", "batch_no")
        .agg(slots.alias("slots"), mention.alias("mention"))
        .select(
            "channel",
            "batch_no",
            F.array_size("slots").alias("alert_count"),
            F.col("slots.product_id").alias("product_ids"),
            "mention",
            _build_payload(content=F.col("mention"), embeds=F.col("slots.embed")),
        )
    )


def build_summary_messages(metrics: DataFrame, channels: DataFrame) -> DataFrame:
    """Attach the single row of daily metrics and its message payload to every enabled channel."""
    embed = F.struct(
        F.lit(SUMMARY_TITLE).alias("title"),
        F.lit(SUMMARY_COLOR).alias("color"),
        _fields(SUMMARY_FIELDS).alias("fields"),
    )
    return (
        enabled_channels(channels)
        .withColumn("figures", metrics.select(F.struct("*")).scalar())
        .select("channel", "figures.*")
        .select("*", _build_payload(embeds=F.array(embed)))
    )


def _fields(columns_by_label: Mapping[str, str], inline: bool = True) -> Column:
    fields = [
        F.struct(
            F.lit(label).alias("name"),
            F.col(column).cast("string").alias("value"),
            F.lit(inline).alias("inline"),
        )
        for label, column in columns_by_label.items()
    ]
    return F.array(fields)


def _build_payload(**fields: Column) -> Column:
    aliased_fields = (field.alias(name) for name, field in fields.items())
    message = F.struct(F.lit(SENDER_NAME).alias("username"), *aliased_fields)
    return F.to_json(message, {"ignoreNullFields": "true"}).alias("payload")
