"""Exact quantiles of groups that are too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.relational import broadcast_by_row_count
from offerlens.sources.scratch import materialize

MAX_PERCENTILE_ROWS = 200_000
NUM_BUCKETS = 4096


def exact_quantile(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantile: float,
    output_col: str,
    max_group_rows: int = MAX_PERCENTILE_ROWS,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Compute each group's linearly interpolated quantile of finite doubles, ignoring nulls.

    Spark's ``percentile`` holds all of a group's values in one task, so it is used only if no group
    exceeds ``max_group_rows``. Otherwise, histograms narrow the range around the target rank by a
    factor of ``num_buckets`` per pass. Each pass rescans ``df``, so it should be cheap to re-read.
    """
    values = df.select(group_col, F.col(value_col).alias("value")).filter(
        "value IS NOT NULL"
    )
    group_stats = _range_stats(values, group_col)
    if group_stats.filter(F.col("size") > max_group_rows).isEmpty():
        return values.groupBy(group_col).agg(
            F.percentile("value", quantile).alias(output_col)
        )

    # A bracket holds ``size`` values from ``low`` to ``high``; ``above`` is the next value up.
    # The quantile is interpolated by ``weight`` between the bracket's value at ``rank`` and the next.
    position = (F.col("size") - 1) * quantile
    brackets = group_stats.withColumns(
        {"rank": F.floor(position), "weight": position % 1, "above": F.col("high")}
    )
    while True:
        brackets = materialize(brackets)
        count, unconverged_count = brackets.selectExpr(
            "count(*)", "count_if(low < high)"
        ).first()
        if not unconverged_count:
            break
        brackets = _narrow_brackets(
            values, broadcast_by_row_count(brackets, count), group_col, num_buckets
        )

    lower = F.col("low")
    upper = F.when(F.col("rank") + 1 < F.col("size"), lower).otherwise(F.col("above"))
    return brackets.select(
        group_col, (lower + (upper - lower) * F.col("weight")).alias(output_col)
    )


def _range_stats(values: DataFrame, *group_cols: str) -> DataFrame:
    return values.groupBy(*group_cols).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, group_col: str, num_buckets: int
) -> DataFrame:
    """Narrow each bracket to the bucket containing its rank. Small ones use a bucket per value."""
    bucket = F.when(F.col("size") <= num_buckets, F.col("value")).otherwise(
        F.width_bucket("value", "low", "high", num_buckets).cast("double")
    )
    in_range = values.join(brackets, group_col).filter("value BETWEEN low AND high")
    histogram = _range_stats(
        in_range.withColumn("cell", bucket),
        group_col,
        "rank",
        "weight",
        "above",
        "cell",
    )
    window = Window.partitionBy(group_col).orderBy("low")
    preceding_count = F.sum("size").over(window) - F.col("size")
    return (
        histogram.withColumns(
            {
                "rank": F.col("rank") - preceding_count,
                "above": F.coalesce(F.lead("low").over(window), "above"),
            }
        )
        .filter("0 <= rank AND rank < size")
        .drop("cell")
    )
