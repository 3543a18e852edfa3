"""Spark session setup and configuration helpers for this package's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Split join partitions skewed by promoted products, even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs checkpoint intermediate results in every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Pages and offers compress 20x, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # A pipeline cycle or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Spark sizes partitions by compressed bytes. An offer takes 12 bytes on disk but about 170 in a
# sort or hash table, so a default 128 MB split would need about 2 GB of memory.
PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}
# Rows are several times larger in a shuffle than in the input files.
PARTITIONS_PER_SPLIT = 4


def build_session(
    app_name: str = "offerlens", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and checkpoint directory to the cluster."""
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap partition sizes for jobs run or started in the block, so task count scales with data.

    Session settings already within the ``PARTITION_SIZE_CONF`` limits are left unchanged.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    keys_to_cap = [
        key
        for key, limit in PARTITION_SIZE_CONF.items()
        if parse_bytes(spark.conf.get(key)) > limit
    ]
    with configured(spark, {key: str(PARTITION_SIZE_CONF[key]) for key in keys_to_cap}):
        yield


def min_shuffle_partitions_conf(
    spark: SparkSession, min_partitions: int
) -> dict[str, str]:
    """Return the override, if needed, to use at least ``min_partitions`` shuffle partitions."""
    key = "spark.sql.shuffle.partitions"
    return (
        {key: str(min_partitions)} if min_partitions > int(spark.conf.get(key)) else {}
    )


@contextmanager
def shuffles_sized_for(scan: DataFrame) -> Iterator[None]:
    """Temporarily scale up the shuffle partition count with the number of splits in ``scan``.

    Adaptive execution coalesces small aggregation partitions but never splits large ones.
    """
    spark = scan.sparkSession
    min_partitions = PARTITIONS_PER_SPLIT * scan.rdd.getNumPartitions()
    with configured(spark, min_shuffle_partitions_conf(spark, min_partitions)):
        yield
