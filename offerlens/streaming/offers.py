"""Incrementally maintain tables from the stream of stored offers.

Offers may arrive arbitrarily late, so there is no watermark. Aggregates per product or store are
kept in Spark's state store, which scales with the catalog, and each batch writes only updated keys.
Daily and hourly aggregates would cause unbounded state growth, so they are merged into the stored
table instead, rewriting only the partitions that a batch affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.operators import market, overview
from offerlens.operators.catalog import with_product
from offerlens.plans.series import add_offers
from offerlens.sources.schemas import (
    DAILY_SERIES,
    DEAL_BOARD,
    LATEST_STORE_OFFERS,
    OFFERS_24H,
    PRODUCTS,
)
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import Transaction, Warehouse, distinct_periods
from offerlens.streaming.sink import start_job


def maintain_daily_series(
    offers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each product's daily mean price; late offers update the day they were collected."""
    projected_df = offers.select("product_id", "avg_price", "collected_at")
    return start_job(projected_df, warehouse, DAILY_SERIES.name, add_offers, every)


def maintain_offer_counts(
    offers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain offer counts over sliding 24-hour windows, including open windows."""

    def merge_counts(txn: Transaction, batch_df: DataFrame) -> None:
        counts_df = materialize(
            overview.window_counts(batch_df, txn.base.read(PRODUCTS))
        )
        if months := distinct_periods(OFFERS_24H, counts_df):
            combined_df = txn.base.read(OFFERS_24H, months).unionByName(counts_df)
            txn.replace_periods(
                OFFERS_24H, months, overview.merge_window_counts(combined_df)
            )

    projected_df = offers.select("product_id", "collected_at")
    return start_job(projected_df, warehouse, OFFERS_24H.name, merge_counts, every)


def maintain_latest_offers(
    offers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest offer for each product and store."""

    def upsert(txn: Transaction, updates_df: DataFrame) -> None:
        txn.upsert(LATEST_STORE_OFFERS, updates_df)

    latest_df = market.latest_store_offers(
        offers, F.col("id").alias("history_id"), "collected_at"
    )
    return start_job(
        latest_df, warehouse, LATEST_STORE_OFFERS.name, upsert, every, stateful=True
    )


def maintain_deal_board(
    offers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of products whose best offer is a deal.

    State also tracks best offers that are not deals, so late data cannot restore a stale deal.
    """

    def update_board(txn: Transaction, updates_df: DataFrame) -> None:
        enriched_df = with_product(updates_df, txn.base.read(PRODUCTS), "category")
        txn.upsert(DEAL_BOARD, enriched_df, removed=~F.col("is_deal").eqNullSafe(True))

    best_offers_df = market.get_best_offers(offers).drop("diff_pct")
    return start_job(
        best_offers_df, warehouse, DEAL_BOARD.name, update_board, every, stateful=True
    )


# The number of state partitions is fixed, so these jobs split a backlog into several batches.
BYTES_PER_BATCH = {maintain_latest_offers: 1 << 30, maintain_deal_board: 1 << 30}
