"""Evaluate the accuracy and freshness of the price models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.money import percent_change
from offerlens.operators import curves
from offerlens.operators.pages import is_accepted
from offerlens.operators.series import series_day
from offerlens.sources.scratch import materialize

HELD_OUT_DAYS = 14


def backtest(series: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Forecast the last ``held_out_days`` from earlier data, alongside a naive last-price baseline."""
    series = materialize(series.select("slug", "ds", "y"))
    cutoff = series.agg(F.date_sub(F.max("ds"), held_out_days)).scalar()
    training = series.filter(F.col("ds") <= cutoff)
    held_out = series.filter(F.col("ds") > cutoff)
    baseline = training.groupBy("slug").agg(F.max_by("y", "ds").alias("naive"))
    models = curves.fit_price_models(training).join(baseline, "slug")
    return curves.with_interval(curves.join_forecasts(held_out, models)).select(
        "slug",
        "ds",
        F.col("day_count").alias("train_days"),
        F.col("y").alias("actual"),
        "naive",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )


def evaluate_forecasts_on_pages(
    validated_pages: DataFrame, models: DataFrame
) -> DataFrame:
    """Compare forecasts from saved models with daily market prices from newly accepted pages."""
    price_sum = F.sum(F.col("avg_price") * F.col("num_stores"))
    observed = (
        validated_pages.filter(is_accepted())
        .groupBy("slug", F.to_date("round_ts").alias("ds"))
        .agg((price_sum.cast("double") / F.sum("num_stores")).alias("actual"))
    )
    return (
        curves.join_forecasts(observed, models)
        .filter(F.col("step") <= curves.MAX_HORIZON_DAYS)
        .select("slug", "ds", "step", "actual", "yhat")
        .withColumn("error_pct", percent_change("yhat", "actual"))
    )


def model_coverage(
    history: DataFrame, products: DataFrame, models: DataFrame
) -> DataFrame:
    """Count trainable products and valid, missing and outdated models per category."""
    day = series_day()
    history_stats = history.groupBy(F.col("product_id").alias("id")).agg(
        F.lit(True).alias("has_history"),
        (F.min(day) < F.max(day)).alias("trainable"),
        F.max(day).alias("last_seen"),
    )
    trainable = F.col("trainable")
    last_training_day = F.col("last_day")
    return (
        products.join(history_stats, "id", "left")
        .join(curves.filter_valid_models(models), "slug", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("product_count"),
            F.count("has_history").alias("with_history"),
            F.count_if(trainable).alias("trainable_count"),
            F.count(last_training_day).alias("usable_models"),
            F.count_if(trainable & last_training_day.isNull()).alias("missing_models"),
            F.count_if(last_training_day < F.col("last_seen")).alias("outdated_models"),
        )
    )
