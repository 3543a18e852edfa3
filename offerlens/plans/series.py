"""Incrementally update the stored daily price series without rescanning old offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.series import daily_means, daily_totals
from offerlens.session import shuffles_sized_for, small_tasks
from offerlens.sources.schemas import DAILY_SERIES, PRODUCTS
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    distinct_periods,
)


def add_offers(change: Transaction, offers: DataFrame) -> None:
    """Merge new offers into the daily totals, rewriting only the affected weekly partitions.

    Shuffle parallelism scales with the size of the offers and the affected weeks, even if the
    session is configured with fewer partitions.
    """
    with shuffles_sized_for(offers):
        totals = materialize(daily_totals(offers, change.base.read(PRODUCTS)))
    weeks = distinct_periods(DAILY_SERIES, totals)
    if not weeks:
        return
    version = F.lit(change.base.version + 1)
    new_totals = totals.withColumns({"first_version": version, "last_version": version})
    combined = new_totals.unionByName(change.base.read(DAILY_SERIES, weeks))
    merged = combined.groupBy("slug", "ds").agg(
        F.sum("price_sum").alias("price_sum"),
        F.sum("offer_rows").alias("offer_rows"),
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
    )
    with shuffles_sized_for(combined):
        change.replace_periods(DAILY_SERIES, weeks, merged)
        # The write runs in another thread, so keep the shuffle setting until it finishes.
        change.written()


def merge_load(warehouse: Warehouse, offers: DataFrame, load_id: str) -> None:
    """Merge offers into the series, skipping the load if ``load_id`` was already merged."""
    with small_tasks(warehouse.spark), warehouse.change() as txn:
        if txn.begin(f"series load {load_id}"):
            add_offers(txn, offers)


def read_series(snapshot: Snapshot) -> DataFrame:
    """Read the stored series as daily mean prices."""
    return daily_means(snapshot.read(DAILY_SERIES))


def series_changes(snapshot: Snapshot, since: Snapshot) -> DataFrame:
    """Return the series with each day marked inserted, updated or untouched after ``since``."""
    outcome = (
        F.when(F.col("first_version") > since.version, "inserted")
        .when(F.col("last_version") > since.version, "updated")
        .otherwise("untouched")
    )
    return daily_means(snapshot.read(DAILY_SERIES), outcome.alias("outcome"))
