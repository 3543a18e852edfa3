"""Emit an alert exactly once for each anomaly in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.functions.levels import level_color
from offerlens.operators import routing
from offerlens.sources.schemas import ANOMALY_OUTBOX, PRODUCTS
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import Transaction, Warehouse
from offerlens.streaming.sink import start_job


def stream_anomaly_alerts(
    anomalies: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Route pending anomalies to the outbox, dropping duplicate deliveries.

    Deduplicating against the outbox needs no streaming state and handles replays of any age.
    """
    routes = routing.channel_routes(channels)

    def append_new_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        alerts_df = materialize(
            routing.route_anomalies(batch_df, txn.base.read(PRODUCTS), routes)
            .withColumn("color", level_color())
            .select(*ANOMALY_OUTBOX.columns)
            .dropDuplicates(["anomaly_id"])
        )
        min_id, max_id = alerts_df.agg(F.min("anomaly_id"), F.max("anomaly_id")).first()
        if min_id is not None:
            # IDs increase over time, so Parquet statistics let the scan skip most of the outbox.
            in_range = F.col("anomaly_id").between(min_id, max_id)
            existing_df = txn.base.read(ANOMALY_OUTBOX).filter(in_range)
            txn.append(
                ANOMALY_OUTBOX, alerts_df.join(existing_df, "anomaly_id", "anti")
            )

    return start_job(
        anomalies, warehouse, ANOMALY_OUTBOX.name, append_new_alerts, every
    )
