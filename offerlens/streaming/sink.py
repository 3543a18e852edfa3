"""Commit each micro-batch of a stream to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerlens.session import min_shuffle_partitions_conf, configured, small_tasks
from offerlens.sources.schemas import PRODUCTS
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import Transaction, Warehouse

# State grows with the catalog, so store it off-heap in RocksDB with changelog checkpointing.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Bounds the sort in each stateful task, which gets one row per key from every input split.
PRODUCTS_PER_PARTITION = 10_000


def start_job(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in one transaction per non-empty micro-batch.

    The query fires every ``trigger_interval`` or, by default, processes the available data and
    stops. A ``stateful`` stream uses update mode, so it emits only changed rows.

    Spark replays a batch if it stops between the warehouse commit and its own checkpoint commit.
    The batch ID is committed with the data, so replays are detected and skipped. The checkpoint
    is stored inside the warehouse because the two must stay consistent.
    """
    spark = warehouse.spark
    last_batch_key = f"{job_name}: last batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if stateful:
            # Evaluating the batch commits its state, so do it once and in full, even on replay.
            batch_df = materialize(batch_df)
        with warehouse.change() as txn:
            if (
                batch_id > txn.base.counters.get(last_batch_key, -1)
                and not batch_df.isEmpty()
            ):
                process_batch(txn, batch_df)
                txn.counters[last_batch_key] = batch_id

    writer = (
        stream_df.writeStream.outputMode("update" if stateful else "append")
        .option("checkpointLocation", f"{warehouse.root}/progress/{job_name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(commit_batch)
    )
    with small_tasks(spark), configured(
        spark, _state_settings(warehouse) if stateful else {}
    ):
        return writer.start()


def _state_settings(warehouse: Warehouse) -> dict[str, str]:
    """Return the state store config, sizing partitions by catalog as the first batch fixes them."""
    num_partitions = ceil(warehouse.read(PRODUCTS).count() / PRODUCTS_PER_PARTITION)
    return ROCKSDB_STATE_STORE_CONF | min_shuffle_partitions_conf(
        warehouse.spark, num_partitions
    )


def run_job(
    spark: SparkSession, start_query: Callable[[], StreamingQuery]
) -> StreamingQuery:
    """Start a streaming query and await termination, processing any backlog in small tasks.

    A query captures most settings at startup, but file splits use the session's settings at the
    time each batch is planned. The overrides therefore stay in place until the query ends.
    """
    with small_tasks(spark):
        query = start_query()
        query.awaitTermination()
    return query
