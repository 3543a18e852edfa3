"""Build the time series of daily mean market prices used to train each product's curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.trend import MIN_DAYS, MIN_DAYS_FOR_WEEKLY
from offerlens.operators.catalog import with_product


def series_day() -> Column:
    """Return an offer's collection date, or null without a timestamp or positive ``avg_price``."""
    return F.when(F.col("avg_price") > 0, F.to_date("collected_at"))


def daily_totals(history: DataFrame, products: DataFrame) -> DataFrame:
    """Return exact sums and counts of ``avg_price`` per slug and day, additive across loads.

    Offers are aggregated before the catalog join, so even a promoted product has one row per day.
    """
    totals = (
        history.filter("avg_price > 0 AND collected_at IS NOT NULL")
        .groupBy("product_id", F.to_date("collected_at").alias("ds"))
        .agg(F.sum("avg_price").alias("price_sum"), F.count("*").alias("offer_rows"))
    )
    return with_product(totals, products, "slug").select(
        "slug", "ds", "price_sum", "offer_rows"
    )


def daily_means(totals: DataFrame, *extra_cols: Column) -> DataFrame:
    """Compute the daily mean ``y`` from the output of :func:`daily_totals`."""
    mean = F.col("price_sum").cast("double") / F.col("offer_rows")
    return totals.select("slug", "ds", mean.alias("y"), "offer_rows", *extra_cols)


def daily_series(history: DataFrame, products: DataFrame) -> DataFrame:
    """Return the mean ``avg_price`` per slug and day as ``y``, weighting captures by offer count."""
    return daily_means(daily_totals(history, products))


def trainable_products(history: DataFrame, products: DataFrame) -> DataFrame:
    """Flag whether each product with history has enough days for a curve and weekly seasonality."""
    day_stats = (
        history.select("product_id", series_day().alias("ds"))
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count("ds").cast("int").alias("day_count"),
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
        )
    )
    return with_product(day_stats, products, "slug", "title", "category").select(
        "slug",
        "product_id",
        "title",
        "category",
        "day_count",
        "first_day",
        "last_day",
        (F.col("day_count") >= MIN_DAYS).alias("trainable"),
        (F.col("day_count") >= MIN_DAYS_FOR_WEEKLY).alias("has_weekly"),
    )
