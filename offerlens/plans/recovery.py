"""Simulate a collector crash and restart to verify that no data is lost on a storage backend."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.literals import timestamp_ntz_literal
from offerlens.plans.collector import collect, committed_rounds, prepare_collection
from offerlens.settings import DEFAULT_SITE, Site
from offerlens.sources.folder import TableSource
from offerlens.sources.schemas import MONEY_SUM, PRICE_HISTORY, PRODUCTS
from offerlens.sources.warehouse import Snapshot, Warehouse


def simulate_restart(
    captures: TableSource, warehouse: Warehouse, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Collect round by round, interrupt the middle round, restart, and return totals per commit.

    The two runs share no state other than what is in storage.
    """
    interrupted_round = _collect_until_midpoint(captures, warehouse, site)
    collect(captures, warehouse, site, round_by_round=True)
    after_restart = F.col("round_ts") >= timestamp_ntz_literal(interrupted_round)
    return totals_by_round(warehouse).withColumn("after_restart", after_restart)


def _collect_until_midpoint(
    captures: TableSource, warehouse: Warehouse, site: Site
) -> datetime | None:
    """Commit the rounds before the midpoint, then write the middle round without committing it."""
    batch = prepare_collection(captures, warehouse.snapshot(), site)
    if not batch.rounds:
        return None
    *rounds_to_commit, interrupted_round = batch.rounds[: (len(batch.rounds) + 1) // 2]
    for round_ts in rounds_to_commit:
        with warehouse.change() as txn:
            batch.write(txn, [round_ts])
    with warehouse.draft() as txn:
        batch.write(txn, [interrupted_round])
    return interrupted_round


def totals_by_round(warehouse: Warehouse) -> DataFrame:
    """Return history and catalog totals after each collector commit, keyed by its latest round.

    The history is append-only, so each file is read once and totals are running sums over commits.
    """
    previous = warehouse.snapshot(0)
    commit_dfs = [_commit_count_rows(previous, previous, None)]
    for version in range(1, warehouse.snapshot().version + 1):
        snapshot = warehouse.snapshot(version)
        if new_rounds := committed_rounds(snapshot) - committed_rounds(previous):
            commit_dfs.append(_commit_count_rows(snapshot, previous, max(new_rounds)))
            previous = snapshot
    is_offer = F.col("is_offer")
    cumulative_window = Window.orderBy("version")
    return (
        reduce(DataFrame.union, commit_dfs)
        .groupBy("version", "round_ts")
        .agg(
            F.sum(F.count_if(is_offer)).over(cumulative_window).alias("history_rows"),
            F.zeroifnull(F.sum(F.sum("price")).over(cumulative_window))
            .cast(MONEY_SUM)
            .alias("price_sum"),
            F.count_if(~is_offer).alias("product_rows"),
        )
        .drop("version")
    )


def _commit_count_rows(
    snapshot: Snapshot, previous: Snapshot, round_ts: datetime | None
) -> DataFrame:
    """Return one row per offer added since ``previous`` and one per product in ``snapshot``."""
    offers = snapshot.read_added(PRICE_HISTORY, previous).selectExpr(
        "true AS is_offer", "price"
    )
    products = snapshot.read(PRODUCTS).selectExpr("false AS is_offer", "NULL AS price")
    commit_columns = {
        "version": F.lit(snapshot.version),
        "round_ts": timestamp_ntz_literal(round_ts),
    }
    return offers.union(products).withColumns(commit_columns)
