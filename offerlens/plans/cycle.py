"""The six-hourly cycle: collect, train, alert. Each stage reads the previous stage's commit."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from offerlens.operators import messages
from offerlens.operators.catalog import select_with_product_id
from offerlens.operators.series import series_day
from offerlens.plans.alerts import run_alerts
from offerlens.plans.collector import collect
from offerlens.plans.counters import last_id
from offerlens.plans.models import run_models
from offerlens.settings import DEFAULT_FOREST, DEFAULT_SITE, ForestSettings, Site
from offerlens.sources.folder import TableSource
from offerlens.sources.schemas import (
    ALERT_CHANNELS,
    ANOMALIES,
    PRICE_HISTORY,
    PRODUCTS,
    SENT_ALERTS,
)
from offerlens.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class Cycle:
    """Configuration for one cycle run. Restarting with the same ``name`` resumes the run.

    With ``remember_sent``, an offer that already triggered an alert does not trigger another when
    the retrained models flag it again.
    """

    name: str
    site: Site = DEFAULT_SITE
    forest: ForestSettings = DEFAULT_FOREST
    now: datetime | None = None
    remember_sent: bool = False

    def __post_init__(self) -> None:
        if not self.name.strip():
            raise ValueError(
                "a cycle needs a name, such as the time it was scheduled for"
            )
        if self.now is not None and self.now.tzinfo is not None:
            raise ValueError("times have no zone and mean UTC")


def run_cycle(inputs: TableSource, warehouse: Warehouse, cycle: Cycle) -> DataFrame:
    """Run any unfinished stages and return a per-category report of the cycle."""
    start_step = f"{cycle.name}: start"
    with warehouse.change() as txn:
        if txn.begin(start_step):
            txn.counters[start_step] = txn.base.version
    before = warehouse.snapshot(txn.result.counters[start_step])

    with warehouse.change() as txn:
        if txn.begin(f"{cycle.name}: collect"):
            collect(inputs, warehouse, cycle.site)
    run_models(warehouse, cycle.forest, f"{cycle.name}: models", cycle.remember_sent)
    run_alerts(warehouse, inputs.read(ALERT_CHANNELS), cycle.name, cycle.now)
    return cycle_report(before, warehouse.snapshot(), cycle.name)


def cycle_report(before: Snapshot, after: Snapshot, cycle_name: str) -> DataFrame:
    """Count products, offers, anomalies and alerts per category. All joins are at product grain."""

    def group_by_product(df: DataFrame) -> GroupedData:
        return df.groupBy("product_id")

    count = F.count("*")
    day = series_day()
    kind = F.col("kind")
    products = select_with_product_id(after.read(PRODUCTS), "category")
    for metrics in (
        select_with_product_id(before.read(PRODUCTS), F.lit(True).alias("was_stored")),
        group_by_product(after.read(PRICE_HISTORY)).agg(
            count.alias("offers"),
            F.count_if(F.col("id") > last_id(before, PRICE_HISTORY)).alias("appended"),
            (F.min(day) < F.max(day)).alias("trainable"),
        ),
        group_by_product(after.read(ANOMALIES)).agg(count.alias("anomalies")),
        group_by_product(
            after.read(SENT_ALERTS).filter(F.col("cycle") == cycle_name)
        ).agg(
            F.count_if(kind == messages.ANOMALY).alias("as_anomaly"),
            F.count_if(kind == messages.OFFER).alias("as_offer"),
        ),
    ):
        products = products.join(metrics, "product_id", "left")
    per_category = products.groupBy("category").agg(
        count.alias("product_count"),
        F.count_if(F.isnull("was_stored")).alias("new_products"),
        F.sum("appended").alias("appended_offers"),
        F.sum("offers").alias("history_rows"),
        F.count_if("trainable").alias("trainable_count"),
        F.sum("anomalies").alias("anomaly_count"),
        F.sum("as_anomaly").alias("anomaly_alerts"),
        F.sum("as_offer").alias("offer_alerts"),
    )
    return per_category.fillna(0)
