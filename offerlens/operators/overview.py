"""Dataset-wide metrics: totals, daily summaries, coverage and discount distribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.levels import tier
from offerlens.functions.money import discount_pct
from offerlens.functions.text import format_timestamp
from offerlens.operators.catalog import with_product
from offerlens.sources.schemas import ANOMALIES, TIME

SUMMARY_TIME = timedelta(hours=9)
SUMMARY_HOURS = 24
WEEK_DAYS = 7

# 2^13 hashes per sketch: exact up to that many values, and within about 1% beyond.
SKETCH_LG_NOM_ENTRIES = 13

# Report windows are end-inclusive, so subtract this from timestamps before bucketing.
_ONE_MICROSECOND = timedelta(microseconds=1)


def _product_count(products: DataFrame) -> Column:
    return products.agg(F.count_distinct("slug")).scalar().alias("product_count")


def _anomaly_count(anomalies: DataFrame) -> Column:
    return anomalies.agg(F.count("*")).scalar().alias("anomaly_count")


def system_stats(
    products: DataFrame, history: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return one row with the product, offer and anomaly counts and the last collection time."""
    totals = history.agg(
        F.count("*").alias("offer_count"), F.max("collected_at").alias("last")
    )
    return totals.select(
        _product_count(products),
        "offer_count",
        _anomaly_count(anomalies),
        format_timestamp(F.col("last")).alias("last_collection"),
    )


def summary_metrics(
    products: DataFrame, history: DataFrame, anomalies: DataFrame, as_of: Column
) -> DataFrame:
    """Return one row counting products, anomalies, and the last 24 hours of offers at ``as_of``."""
    collected_at = F.col("collected_at")
    recent = history.filter(
        (collected_at > as_of - timedelta(hours=SUMMARY_HOURS))
        & (collected_at <= as_of)
    )
    return recent.agg(F.count("*").alias("offers_24h")).select(
        as_of.alias("as_of"),
        _product_count(products),
        "offers_24h",
        _anomaly_count(anomalies),
    )


def summary_backfill(
    products: DataFrame, history: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Backfill the morning summary metrics for every day in the history.

    Each table is pre-aggregated by day, so the running totals only process one row per day.
    """

    def aggregate_by_summary_day(
        df: DataFrame, timestamp_col: str, **metrics: Column
    ) -> DataFrame:
        summary_day = (
            F.to_date(F.col(timestamp_col) - (SUMMARY_TIME + _ONE_MICROSECOND)) + 1
        )
        agg_exprs = (metric.alias(name) for name, metric in metrics.items())
        return df.groupBy(summary_day.alias("day")).agg(*agg_exprs)

    date_range = F.sequence(
        F.to_date(F.min("collected_at")), F.to_date(F.max("collected_at")) + 1
    )
    days = history.select(F.explode(date_range).alias("day")).withColumn(
        "in_span", F.lit(1)
    )
    row_count = F.count("*")
    for daily_metrics in (
        aggregate_by_summary_day(
            history,
            "collected_at",
            offers=row_count,
            seen=F.count_distinct("product_id"),
        ),
        aggregate_by_summary_day(products, "created_at", created=row_count),
        aggregate_by_summary_day(anomalies, "detected_at", detected=row_count),
    ):
        days = days.unionByName(daily_metrics, allowMissingColumns=True)

    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in days.columns if name != "day"
    )
    cumulative_window = Window.orderBy(F.asc_nulls_first("day"))
    return (
        days.groupBy("day")
        .agg(*totals)
        .withColumn("product_count", F.sum("created").over(cumulative_window))
        .withColumn("anomaly_count", F.sum("detected").over(cumulative_window))
        .filter("in_span = 1")
        .select(
            (F.col("day").cast(TIME) + SUMMARY_TIME).alias("as_of"),
            F.col("offers").alias("offers_24h"),
            F.col("seen").alias("products_seen"),
            "product_count",
            "anomaly_count",
        )
    )


def window_counts(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Count offers per category in end-inclusive 24-hour sliding windows ending on each hour.

    Offers are pre-aggregated by hour, so only the counts are exploded into their 24 windows.
    """
    shifted_ts = F.col("collected_at") - _ONE_MICROSECOND
    hour_end = F.timestamp_add(
        "HOUR", F.hour(shifted_ts) + 1, F.to_date(shifted_ts).cast(TIME)
    )
    hourly = (
        with_product(offers.filter("collected_at IS NOT NULL"), products, "category")
        .groupBy("category", hour_end.alias("hour_end"))
        .agg(
            F.count("*").alias("offer_rows"),
            F.max("collected_at").alias("last_collected_at"),
        )
    )
    exploded = hourly.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.lit(SUMMARY_HOURS - 1)))
    )
    window_end = F.timestamp_add("HOUR", "later", "hour_end")
    return merge_window_counts(exploded.withColumn("window_end", window_end))


def merge_window_counts(counts: DataFrame) -> DataFrame:
    """Merge partial :func:`window_counts` results by window and category."""
    return counts.groupBy("window_end", "category").agg(
        F.sum("offer_rows").alias("offer_rows"),
        F.max("last_collected_at").alias("last_collected_at"),
    )


def top_anomalies(anomalies: DataFrame, products: DataFrame, limit: int) -> DataFrame:
    """Return the anomalies furthest below market. Each task emits only its top ``limit`` rows."""
    order_by = [F.asc_nulls_last("discount_pct"), F.asc("id")]
    rank = F.row_number().over(Window.orderBy(order_by))
    return (
        with_product(anomalies, products, "permalink", "thumbnail")
        .orderBy(order_by)
        .limit(limit)
        .select(rank.alias("place"), *ANOMALIES.columns, "permalink", "thumbnail")
    )


def discount_tier_mix(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the distribution of offers across discount tiers per category and week."""
    week_start = F.trunc(F.to_date("collected_at"), "week")
    per_product = (
        history.filter("collected_at IS NOT NULL")
        .withColumn("discount_pct", discount_pct())
        .groupBy("product_id", week_start.alias("week_start"), tier().alias("tier"))
        .count()
    )
    weekly_total = F.sum("offer_rows").over(
        Window.partitionBy("category", "week_start")
    )
    return (
        with_product(per_product, products, "category")
        .groupBy("category", "week_start", "tier")
        .agg(F.sum("count").alias("offer_rows"), F.count("*").alias("product_count"))
        .withColumn("share", F.col("offer_rows") / weekly_total)
    )


def daily_coverage(history: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct products and stores per category for each day and its trailing week.

    One scan of the history builds daily theta sketches, which are unioned into weeks. Unlike
    HyperLogLog's running estimate, the theta estimate does not depend on row order.
    """
    # Sketches skip empty strings, so add a prefix to count an empty name as a store.
    prefixed_store = F.concat(F.lit(":"), "store_name")
    daily = (
        with_product(history.filter("collected_at IS NOT NULL"), products, "category")
        .groupBy("category", F.to_date("collected_at").alias("day"))
        .agg(
            F.count("*").alias("offers"),
            F.theta_sketch_agg("product_id", SKETCH_LG_NOM_ENTRIES).alias("products"),
            F.theta_sketch_agg(prefixed_store, SKETCH_LG_NOM_ENTRIES).alias("stores"),
        )
    )

    def mask_to_lookback(days: int, column: str) -> Column:
        return F.when(F.col("age") < days, F.col(column))

    def estimate_distinct(days: int, sketch_col: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(mask_to_lookback(days, sketch_col), SKETCH_LG_NOM_ENTRIES)
        )

    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1))))
        .groupBy("category", F.date_add("day", "age").alias("ds"))
        .agg(
            F.sum(mask_to_lookback(1, "offers")).alias("offer_rows"),
            estimate_distinct(1, "products").alias("products_day"),
            estimate_distinct(1, "stores").alias("stores_day"),
            estimate_distinct(WEEK_DAYS, "products").alias("products_week"),
            estimate_distinct(WEEK_DAYS, "stores").alias("stores_week"),
        )
        .filter("offer_rows IS NOT NULL")
    )
