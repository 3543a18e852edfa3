"""Join, ranking and row numbering helpers that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.literals import array_literal
from offerlens.sources.scratch import materialize

# Broadcast threshold: this many narrow rows take a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# 64 million bits: with ten million keys, the false positive rate is about one in seven.
MAX_BLOOM_FILTER_WORDS = 1_000_000
NUM_SALT_BUCKETS = 64
# Groups with more rows than this are treated as skewed and split across tasks.
SKEW_THRESHOLD_ROWS = 1_000_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. The lookup table is therefore rebalanced, discarding its existing partitioning.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and mark it for broadcast unless it exceeds ``max_rows``."""
    df = materialize(df)
    return broadcast_by_row_count(df, df.count(), max_rows)


def broadcast_by_row_count(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a DataFrame whose ``row_count`` is already known."""
    if row_count == 0:
        # The optimizer eliminates a join if it can tell that one side is empty.
        return df.limit(0)
    return F.broadcast(df) if row_count <= max_rows else df


def bloom_prefilter(
    df: DataFrame,
    keys: DataFrame,
    max_words: int = MAX_BLOOM_FILTER_WORDS,
    how: str = "semi",
) -> DataFrame:
    """Filter out most rows with no match in ``keys`` at scan time. Matching is null-safe.

    Each key sets one bit in a Bloom filter of at most ``max_words`` 64-bit words, so the broadcast
    size is bounded regardless of the number of keys. False positives pass, more often as the filter
    fills, so the result must still be joined to the keys downstream. ``how="anti"`` returns the
    filtered-out rows instead, which are guaranteed to have no match.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), max_words)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    masks = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit).alias("_mask"))
    is_set = (word_index == F.col("_word")) & (bit.bitwiseAND(F.col("_mask")) != 0)
    return df.join(F.broadcast(masks), is_set, how)


def target_partition_count(df: DataFrame) -> int:
    """Return a partition count for compute-heavy work that AQE would underestimate from its size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive work; leave large scans as is."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 2 * df.rdd.getNumPartitions() <= num_cores
    return df.repartition(num_cores, *keys) if is_underpartitioned else df


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str | Column],
    limit: int,
    row_id: str,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return each group's top ``limit`` rows by ``order_by``, with a 1-based rank in ``place``.

    Groups are counted first. Only skewed groups are salted and pre-reduced to the top rows of each
    of ``NUM_SALT_BUCKETS`` buckets, because salting the others would prevent Spark from dropping
    their rows before the shuffle.
    """

    def take_top_rows(
        candidates: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", rank).filter(F.col("place") <= limit)

    group_sizes = df.groupBy(F.col(group_col).alias("_hot")).count()
    hot_keys = materialize(
        group_sizes.filter(F.col("count") > skew_threshold).select("_hot")
    )
    if hot_key_count := hot_keys.count():
        hot_keys = broadcast_by_row_count(hot_keys, hot_key_count)
        is_hot = F.col(group_col).eqNullSafe(F.col("_hot"))
        salted_top = take_top_rows(
            df.join(hot_keys, is_hot, "semi"),
            group_col,
            F.pmod(F.xxhash64(row_id), NUM_SALT_BUCKETS),
        )
        df = df.join(hot_keys, is_hot, "anti").union(salted_top.select(df.columns))
    return take_top_rows(df, group_col)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a ``row_number`` per group (or globally) without moving a whole group into one task.

    A range-partitioned sort spreads each group over as many partitions as it needs. Rows are
    numbered globally in that order, and then each group is offset to start at 1.
    """
    numbered = with_presorted_row_number(df.orderBy(*group_cols, *order_by), output_col)
    if not group_cols:
        return numbered
    keyed = numbered.withColumn("_group", F.struct(*group_cols))
    group_starts = keyed.groupBy("_group").agg(F.min(output_col).alias("_start"))
    return (
        keyed.join(broadcast_if_small(group_starts), "_group")
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_group", "_start")
    )


def with_presorted_row_number(
    df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers to an already sorted DataFrame, starting at ``after + 1``.

    A row's number is its position within its partition plus the row count of preceding partitions;
    one count per partition is collected to the driver. The checkpoint pins the sampled range
    partition bounds, on which both the positions and the counts depend.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(position_cols))
    partition_stats = sorted(
        indexed.groupBy("_partition").agg(F.count("*"), F.max(output_col)).collect()
    )
    offsets = [0] * (partition_stats[-1]["_partition"] + 1 if partition_stats else 0)
    for partition_id, row_count, last_position in partition_stats:
        after += row_count
        offsets[partition_id] = after - last_position
    offset = array_literal(offsets, "bigint")[F.col("_partition")]
    return indexed.withColumn(output_col, F.col(output_col) + offset).drop("_partition")
